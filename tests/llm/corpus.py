"""Small test corpora. All text in this module is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta ri vo pe da zu ön é ba chi".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, grouped into sentences and paragraphs."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for remaining in reversed(range(num_words)):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
            if remaining
            else "."
        )
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts)


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct lowercase shingles of ``width`` words. Shorter non-empty text yields a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


LONG_TEXT = generate_text(7, 200_000)

# Null and empty texts; null, negative and duplicate ids; a duplicate row; special characters; and a very long text.
EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\v\f "),
    (None, generate_text(1, 80)),
    (None, None),
    (-5, "one"),
    (9004, generate_text(2, 70)),
    (9004, generate_text(2, 70)),
    (9004, generate_text(3, 70)),
    (
        9005,
        "İSTANBUL Straße ǅ 😀😀 漢字かな\u00a0e\u0301 \x00 \ufeff<|endoftext|> <|ENDOFTEXT|>\r\n\r\nend\n",
    ),
    (9006, "a" * 3000),
    (2**40, LONG_TEXT),
]

# Column names that conflict with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "spans",
    "carried",
    "text_hash",
    "n_words",
    "ids",
    "label",
    "length",
    "c0",
    "odd.name",
)


def table(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with null ``lang`` and :data:`CONFLICTING_COLUMN_NAMES`."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)
