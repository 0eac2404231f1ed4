"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa

# Null ids and texts, blank and very long texts, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (None, None),
    (
        None,
        "a text without an id, which is long enough to have some windows of fifty bytes",
    ),
    (-(2**63), ""),
    (9001, None),
    (9002, " \t\r\n\v\f "),
    (
        9003,
        "this row is in the table twice, word for word, and has the same id both times",
    ),
    (
        9003,
        "this row is in the table twice, word for word, and has the same id both times",
    ),
    (9004, "one of two different texts that share an id"),
    (
        9004,
        "the other text, \x00 with a null byte, caf\xe9, \u6f22\u5b57\xa0and \U0001f600",
    ),
    (9005, "a" * 70_000),
    (9006, " ".join(f"w{number % 5003}" for number in range(40_000))),
    (2**63 - 1, "12 34 !!"),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "text_key",
    "_subject",
    "row",
    "shard",
    "node",
    "count",
    "score",
    "kept",
    "words",
)


def make_documents_df(spark, records, columns=("doc_id", "text"), n_partitions=3):
    """Build a DataFrame from the records, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    values_by_column = (
        dict(zip(columns, zip(*records))) if records else dict.fromkeys(columns, ())
    )
    arrays = {
        name: pa.array(values, pa.int64() if name.endswith("_id") else pa.string())
        for name, values in values_by_column.items()
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(records), pa.string())
    )
    return spark.createDataFrame(pa.table({**arrays, **extra_columns})).repartition(
        n_partitions
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren su ta vo ne"
) -> str:
    """Generate random words of one to three syllables, favoring syllables listed earlier."""
    syllable_list = syllables.split()
    weights = [1 / rank for rank in range(1, len(syllable_list) + 1)]
    words = (
        "".join(rng.choices(syllable_list, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def run_sql(query, **tables):
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(query))
