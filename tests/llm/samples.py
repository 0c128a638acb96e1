"""Synthetic texts and tables for the corpus tests."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Extra columns whose names conflict with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "data",
    "score",
    "spans",
    "shard",
    "root",
    "row",
    "_metadata",
    "a.b c",
]


def generate_text(n_words: int, seed: int = 0, per_line: int = 12) -> str:
    """Generate random words, varied enough that short n-grams do not repeat by chance."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefgéñ", k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


# Listed in corpus order: by id with nulls last, then by text.
EDGE_CASE_ROWS = [
    (-(2**63), generate_text(60, 1)),
    (-1, None),
    (0, ""),
    (1, " \t\r\n\n"),
    (2, "one"),
    (3, "ONE"),
    (4, "A " + generate_text(40, 2)),
    (4, "B " + generate_text(40, 3)),
    (5, generate_text(50, 4)),
    (5, generate_text(50, 4)),
    (6, generate_text(30_000, 5) + "\n" + generate_text(60, 1)),
    (7, "\x00é😀  <|endoftext|> it's\x1c\x85 12 " * 20),
    (2**63 - 1, generate_text(60, 1) + " more"),
    (None, None),
    (None, generate_text(50, 4)),
]
AWKWARD_IDS, AWKWARD_TEXTS = map(list, zip(*EDGE_CASE_ROWS))


def as_multiset(rows) -> list[str]:
    """Normalize DataFrame rows or tuples for order-insensitive comparison."""
    if hasattr(rows, "toArrow"):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return sorted(repr(tuple(row)) for row in rows)


def with_conflicting_columns(rows) -> list[tuple]:
    """Append the ``awkward`` fixture's values for ``CONFLICTING_COLUMNS`` to each row."""
    return [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows]
