"""Plain Python reference implementations of the corpus operators. Texts must be in corpus order."""

import base64
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import tiktoken
from tokenizers import Tokenizer

from tonemill.llm.fragments import PRE_TOKENIZER_PATTERN, resolve_tokenizer_path
from tonemill.llm.jobs import MULTILINGUAL_RANKS_FILE, STORE_TOKENIZER_FILE

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def flags_to_spans(flags) -> list[dict]:
    """Return a half-open span for each maximal run of true flags."""
    spans, position = [], 0
    for flag, run in groupby(map(bool, flags)):
        length = len(list(run))
        if flag:
            spans.append({"start": position, "end": position + length})
        position += length
    return spans


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_roots(texts: list, width: int, min_percent: int = 80) -> list[int]:
    """Return the lowest index in each text's connected component of near-duplicates."""
    shingle_sets = [shingles(text, width) for text in texts]
    postings = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            postings[shingle].append(index)
    overlaps = Counter(
        pair for group in postings.values() for pair in combinations(group, 2)
    )
    roots = list(range(len(texts)))
    for (left, right), intersection_size in overlaps.items():
        low, high = sorted((roots[left], roots[right]))
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if low < high and 100 * intersection_size >= min_percent * union_size:
            roots = [low if root == high else root for root in roots]
    return roots


def repeated_bytes(texts: list, length: int) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((flags_to_spans(removal_mask), remaining))
    return results


def repeated_lines(
    texts: list, min_lines: int, min_chars: int
) -> list[tuple[list[dict], str]]:
    """Return the removed line spans and cleaned text for each text."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(string.whitespace)
        ]
        duplicates = set()
        for position, line_index in enumerate(nonblank_indices):
            for length in {
                min_lines,
                1 if len(lines[line_index]) >= min_chars else min_lines,
            }:
                run = tuple(
                    lines[i] for i in nonblank_indices[position : position + length]
                )
                if len(run) == length:
                    duplicates.update(
                        range(position, position + length) if run in seen else []
                    )
                    seen.add(run)
        removal_mask = [False] * len(lines)
        for position in duplicates:
            start = nonblank_indices[position]
            end = (
                nonblank_indices[position + 1]
                if position + 1 in duplicates
                else start + 1
            )
            removal_mask[start:end] = [True] * (end - start)
        cleaned = "\n".join(
            line for line, is_removed in zip(lines, removal_mask) if not is_removed
        )
        results.append((flags_to_spans(removal_mask), text and cleaned))
    return results


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def benchmark_hits(
    texts: list, items: list[tuple], width: int
) -> list[tuple[int, list, list]]:
    """Return the word count, matched spans and matched benchmark item ids for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(benchmark_words, texts):
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids
        results.append(
            (len(words), flags_to_spans(match_mask), sorted(matched_ids - {None}))
        )
    return results


def encode_with_tokenizers(texts: list, end_id: int = 0) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(STORE_TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def encode_with_tiktoken(texts: list) -> list[list[int]]:
    """Encode each full text with the tiktoken library."""
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]
