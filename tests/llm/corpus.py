"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Names that collide with the operators' internal columns or require special quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row_key",
    "content",
    "words",
    "count",
    "start",
    "key",
    "label",
    "_salt",
    "_given0",
    "a.b",
    "x`y",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Ünï\u00a0cödé 😀 a\x00b",
    "\n\n",
)


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
    return " ".join(words)


def numbered(texts) -> list[tuple]:
    return list(enumerate(texts))


def with_duplicate_and_null_ids(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus a duplicate of the first, the second with the third's id, and the fourth with a null id."""
    return [*rows, rows[0], (rows[2][0], *rows[1][1:]), (None, *rows[3][1:])]


def table(spark, rows, names=("doc_id", "text")):
    """Build a multi-partition DataFrame from rows of an id and text fields, adding all ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], "string" if i else "int64")
        for i, name in enumerate(names)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), "string") for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def collect_and_check_passthrough(df) -> list[dict]:
    """Collect a DataFrame's rows and assert that the conflicting columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
