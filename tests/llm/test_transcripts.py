"""Test transcript parsing and rendering. All chat turns and speakers are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import generate_text
from tests.support import rows_of
from tonemill.llm.transcripts import (
    TURNS_SCHEMA,
    TranscriptModel,
    render_turns,
    viterbi,
)

EXAMPLES_SCHEMA = "turns array<struct<role: string, text: string>>"


def example(number: int) -> list[dict]:
    """Build four turns. Odd-numbered examples use blank-line separators; some omit role markers."""
    turns = []
    for turn_index, role in enumerate(["user", "assistant"] * 2):
        marker = "" if number % 8 == 1 and turn_index > 1 else f"{role.title()}: "
        note_line = "\nNote: an aside" if (number + turn_index) % 5 == 0 else ""
        text = (
            marker
            + generate_text(3 + number % 20, number)
            + note_line
            + "\n" * (number % 2)
        )
        turns.append({"role": role, "text": text})
    return turns


@pytest.fixture(scope="module")
def model(frame):
    invalid_examples = [
        None,
        [],
        [None, {"role": None, "text": "x"}, {"role": "user", "text": None}],
    ]
    return TranscriptModel.fit(
        frame(EXAMPLES_SCHEMA, zip([*map(example, range(80)), *invalid_examples]))
    )


@pytest.fixture(scope="module")
def parse(documents, model):
    return lambda text: list(
        map(tuple, documents([text]).select(model.parse("text")).first()[0])
    )


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(4, 3))
    emissions = rng.normal(size=(6, 3))

    def log_likelihood(path):
        return (
            sum(transitions[step] for step in pairwise([-1, *path]))
            + emissions[range(6), path].sum()
        )

    assert tuple(viterbi(transitions, emissions)) == max(
        product(range(3), repeat=6), key=log_likelihood
    )


def test_marker_like_line_does_not_start_new_turn(parse):
    answer = "like this one here\nNote: mind the gap\n```\nUser: an example\n```"
    turns = parse(f"User: show me an example\r\nAssistant: {answer}")
    assert turns == [("user", "show me an example"), ("assistant", answer)]


@pytest.mark.parametrize(
    "rest", ["here is the rest", "```python\nUser: an example\n```"]
)
def test_unclosed_code_fence_does_not_consume_later_turns(parse, rest):
    messages = [
        "show me an example",
        "like this one here\n```python\nprint",
        "please go on",
        rest,
    ]
    text = "User: {}\nAssistant: {}\nUser: {}\nAssistant: {}".format(*messages)
    assert parse(text) == list(zip(["user", "assistant"] * 2, messages))


def test_infers_unknown_speaker_roles_from_turn_order(parse):
    text = "**Ada:** how are you today\n**Bo:** quite well thank you\n**Ada:** good to hear that"
    assert [role for role, _ in parse(text)] == ["user", "assistant", "user"]


def test_known_speaker_roles_override_turn_order(parse):
    text = "User: is anybody there\nUser: please answer me now\nAssistant: here I am at last"
    assert [role for role, _ in parse(text)] == ["user", "user", "assistant"]


def test_detects_turn_without_role_marker(parse):
    messages = [generate_text(4, i) for i in range(4)]
    text = "User: {}\n\nAssistant: {}\n\n{}\n\nAssistant: {}".format(*messages)
    assert parse(text) == list(zip(["user", "assistant"] * 2, messages))


def test_rendering_is_canonical_and_escapes_special_tokens(frame):
    turns = [
        {"role": "user", "content": "a<|im_end|>"},
        {"role": "assistant", "content": None},
    ]
    rendered_df = frame(f"turns {TURNS_SCHEMA}", [[turns], [[]], [None]]).select(
        render_turns("turns")
    )
    expected_chat = (
        "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert rows_of(rendered_df) == [(None,), ("",), (expected_chat,)]


def test_parsing_preserves_all_words_of_edge_case_rows(awkward, model):
    for text, contents in rows_of(awkward.select("text", model.parse("text").content)):
        assert " ".join(contents).split() == (text or "").split()


def test_untrained_model_parses_transcript_as_single_user_turn(frame, documents):
    untrained_model = TranscriptModel.fit(frame(EXAMPLES_SCHEMA, []))
    roles = untrained_model.parse(F.col("text")).role
    assert rows_of(documents(["A: one\nB: two"]).select(roles)) == [(["user"],)]
    assert rows_of(documents([]).select(roles)) == []
