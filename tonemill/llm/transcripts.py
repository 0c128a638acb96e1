"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

A hidden Markov model has two states per role: a line either starts a turn or continues one. The
observations are each line's speaker marker and layout. Viterbi decoding combines these with the
role transition probabilities, so it can assign a role to an unseen speaker, detect a turn with no
marker, and treat a line such as ``Note: ...`` as part of the current turn.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import apply_block_udf, map_batches
from tonemill.llm.corpus import encode_utf8

ROLES = ("system", "user", "assistant")
TURNS_SCHEMA = "array<struct<role: string, content: string>>"
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Feature values are hashed into this many symbols, which keeps the model size fixed.
NUM_SYMBOLS = 4_096
# Weight of the background distribution in each state's emissions, to avoid zero probabilities.
SMOOTHING = 1e-4

_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w.-]{0,23}(?: [\w.-]{1,24})?"
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
# Matches an optional timestamp followed by **Name:**, [Name], <Name>, <|name|>, ### Name or Name:.
_SPEAKER_MARKER_RE = re.compile(
    rf"{_TIMESTAMP_PATTERN}(?:\*\*({_SPEAKER_NAME_PATTERN}):?\*\*:?|\[({_SPEAKER_NAME_PATTERN})\]:?|<\|?({_SPEAKER_NAME_PATTERN})\|?>"
    rf"|#{{1,6}} ({_SPEAKER_NAME_PATTERN})(?::|$)|({_SPEAKER_NAME_PATTERN}):)(?: |$)"
)
_LINE_END_RE = re.compile(r"\r?\n")
_CODE_FENCE = "```"
# This many speakers get a distinct index by order of appearance; all later speakers share one.
_LEADING_SPEAKERS = 3
_FEATURE_COUNT = 6
_TRANSITION_FEATURE = _FEATURE_COUNT
_TURNS_ARROW_TYPE = pa.list_(
    pa.struct([("role", pa.string()), ("content", pa.string())])
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 r`` starts a turn of role ``r``; ``2 r + 1`` continues it.

    ``steps[a, b]`` scores the transition from ``a`` to ``b``, with the initial state distribution
    in the last row. ``emissions[feature, symbol, state]`` scores a line's observed features.
    """

    roles: Sequence[str]
    steps: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        turns_column: str = "turns",
        roles: Sequence[str] = ROLES,
    ) -> "TranscriptModel":
        """Fit the model by counting transitions and emissions in labelled transcripts.

        ``turns_column`` holds an array of structs with a ``role`` and the turn's raw ``text``,
        including its marker; joining the texts with newlines gives the transcript. Null arrays,
        null turns and lines with an unknown or null role are not counted. Null text is treated as
        empty, and rows are not deduplicated. With no examples, the model parses a transcript as a
        single user turn, falling back to the first role if ``roles`` has no ``user``.
        """
        counts_df = map_batches(
            examples_df.select(F.col(turns_column).alias("turns")),
            partial(_count_events, tuple(roles)),
            "feature long, symbol long, state long, seen long",
        )
        totals = (
            counts_df.groupBy("feature", "symbol", "state").agg(F.sum("seen")).toArrow()
        )
        *indices, frequencies = (column.to_numpy() for column in totals.columns)
        counts = np.zeros((_FEATURE_COUNT + 1, NUM_SYMBOLS, 2 * len(roles)))
        counts[tuple(indices)] = frequencies
        return cls(
            tuple(roles),
            _log_transitions(counts[_TRANSITION_FEATURE], roles),
            _log_emissions(counts[:_TRANSITION_FEATURE]),
        )

    def parse(self, transcript: Column | str) -> Column:
        """Parse a transcript into ``TURNS_SCHEMA``, stripping markers and surrounding whitespace.

        A null or blank transcript has no turns. Ties between paths are broken by lowest state
        index. Each row is parsed independently of ids, duplicate rows and other columns.
        """
        parse = partial(_parse_transcript, self.roles, self.steps, self.emissions)

        def parse_block(transcripts: pa.Array) -> pa.Array:
            texts = (data.decode(errors="replace") for data in transcripts.to_pylist())
            return pa.array(list(map(parse, texts)), _TURNS_ARROW_TYPE)

        return apply_block_udf(
            lambda: parse_block, TURNS_SCHEMA, encode_utf8(transcript)
        )


def render_turns(turns: Column | str) -> Column:
    """Render a ``TURNS_SCHEMA`` column as ChatML.

    Null input returns null, and a null role or content is treated as empty. Delimiters inside a
    turn are escaped with a space after the ``<`` so that content cannot inject a turn.
    """

    def render_turn(turn: Column) -> Column:
        role, content = (
            F.coalesce(turn[name], F.lit("")) for name in ("role", "content")
        )
        body = F.regexp_replace(
            F.concat_ws("\n", role, content), r"<(?=\|im_(start|end)\|>)", "< "
        )
        return F.concat(F.lit(TURN_START), body, F.lit(f"{TURN_END}\n"))

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(steps: np.ndarray, log_likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given each line's log likelihood in each state."""
    scores = steps[-1] + log_likelihoods[0]
    transitions = steps[:-1]
    backpointers = np.zeros(log_likelihoods.shape, np.int16)
    for line_index in range(1, len(log_likelihoods)):
        candidates = scores[:, None] + transitions
        backpointers[line_index] = candidates.argmax(axis=0)
        scores = candidates.max(axis=0) + log_likelihoods[line_index]
    path = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1]:
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _extract_observations(lines: Sequence[str]) -> tuple[np.ndarray, list[int]]:
    """Return each line's hashed features and the end offset of its speaker marker.

    Speaker features cover the name, order of first appearance and whether the speaker has appeared
    before. The other features are the line's layout, length, and first and last character classes.
    """
    symbols, marker_ends, speaker_indices = [], [], {}
    first_style = None
    has_blank_separators = False
    prev_line = None
    for line, in_code in zip(lines, _code_block_mask(lines)):
        marker = None if in_code else _SPEAKER_MARKER_RE.match(line)
        marker_ends.append(marker.end() if marker else 0)
        content = line[marker_ends[-1] :].strip()
        follows_blank = prev_line == "" and not in_code
        speaker_symbols = [0, 0]
        line_type = "plain" if content else "blank"
        if marker:
            speaker = marker[marker.lastindex]
            style = re.sub(r"\d+", "0", marker[0].replace(speaker, "")).strip()
            first_style = first_style or style
            line_type = "marker" if style == first_style else "foreign marker"
            seen_before = speaker in speaker_indices
            speaker_index = speaker_indices.setdefault(
                speaker, min(len(speaker_indices), _LEADING_SPEAKERS)
            )
            speaker_symbols = [
                _hash_to_symbol(speaker.lower()),
                _hash_to_symbol((speaker_index, seen_before)),
            ]
        layout = (line_type, prev_line is None, follows_blank, has_blank_separators)
        features = (
            layout,
            len(content).bit_length(),
            _character_class(content[:1]),
            _character_class(content[-1:]),
        )
        symbols.append([*speaker_symbols, *map(_hash_to_symbol, features)])
        has_blank_separators |= bool(marker) and follows_blank
        prev_line = line.strip()
    return np.array(symbols).reshape(-1, _FEATURE_COUNT), marker_ends


def _code_block_mask(lines: Sequence[str]) -> list[bool]:
    """Flag the lines inside fenced code blocks, excluding the opening fence.

    A block counts only if the next fence is a bare closing fence. This prevents a response
    truncated mid-block from causing later turns to be treated as code.
    """
    mask, block_start = [False] * len(lines), None
    for line_index, line in enumerate(lines):
        if line.count(_CODE_FENCE) != 1:
            continue
        marker = _SPEAKER_MARKER_RE.match(line)
        if block_start is not None and line.strip() == _CODE_FENCE:
            mask[block_start + 1 : line_index + 1] = [True] * (line_index - block_start)
            block_start = None
        elif line[marker.end() if marker else 0 :].lstrip().startswith(_CODE_FENCE):
            block_start = line_index
    return mask


def _character_class(character: str) -> str:
    return (
        "letter"
        if character.isalpha()
        else "digit" if character.isdigit() else character
    )


def _hash_to_symbol(value: object) -> int:
    return 1 + crc32(repr(value).encode()) % (NUM_SYMBOLS - 1)


def _count_events(
    roles: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count emissions and transitions, encoding the previous state as an extra feature."""
    counts = Counter()
    for batch in batches:
        for turns in batch["turns"].to_pylist():
            lines, states = _lines_and_states(turns or [], roles)
            prev_states = [2 * len(roles), *states]
            for symbols, prev_state, state in zip(
                _extract_observations(lines)[0].tolist(), prev_states, states
            ):
                events = enumerate(
                    symbols if prev_state is None else [*symbols, prev_state]
                )
                counts.update((*event, state) for event in events if state is not None)
    rows = np.array(
        [(*event, count) for event, count in counts.items()], np.int64
    ).reshape(-1, 4)
    yield pa.record_batch(list(rows.T), ["feature", "symbol", "state", "seen"])


def _lines_and_states(turns: list[dict], roles: Sequence[str]) -> tuple[list, list]:
    lines, states = [], []
    for turn in filter(None, turns):
        turn_lines = _LINE_END_RE.split(turn["text"] or "")
        lines += turn_lines
        if turn["role"] in roles:
            start_state = 2 * roles.index(turn["role"])
            states += [start_state] + [start_state + 1] * (len(turn_lines) - 1)
        else:
            states += [None] * len(turn_lines)
    return lines, states


def _log_transitions(counts: np.ndarray, roles: Sequence[str]) -> np.ndarray:
    """Compute smoothed transition log probabilities.

    A turn can start after any state, but a continuation must follow a state of the same role.
    """
    state_count = 2 * len(roles)
    prior = np.zeros((state_count + 1, state_count))
    prior[:, ::2] = 0.1
    prior[np.arange(state_count), np.arange(state_count) | 1] = 1
    prior[state_count, 2 * roles.index("user") if "user" in roles else 0] = 1
    weights = counts[: state_count + 1] + prior
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum(axis=1, keepdims=True))


def _log_emissions(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed emission log probabilities.

    Symbol 0 (no speaker) and unseen symbols score equally in every state.
    """
    counts[:, 0] = 0
    pooled = counts.sum(axis=2, keepdims=True)
    state_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1)
    return np.log(
        np.where(pooled > 0, (1 - SMOOTHING) * state_probs + SMOOTHING * background, 1)
    )


def _parse_transcript(
    roles: Sequence[str], steps: np.ndarray, emissions: np.ndarray, text: str
) -> list:
    if not text.strip():
        return []
    lines = _LINE_END_RE.split(text.strip())
    symbols, marker_ends = _extract_observations(lines)
    log_likelihoods = emissions[np.arange(_FEATURE_COUNT), symbols].sum(axis=1)
    turns = []
    for state, line, marker_end in zip(
        viterbi(steps, log_likelihoods), lines, marker_ends
    ):
        if state % 2 == 0:
            turns.append((roles[state // 2], [line[marker_end:]]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(content).strip()) for role, content in turns]
