"""Synthetic documents and shared test helpers."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """doc_key text_key row stays nth kept keep_id digest length start end size score grade toxic severity
    found secrets content n_tokens shingles label similarity data offset sequence_id piece item_id""".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` after ``n_edits`` random word substitutions, deletions or insertions."""
    rng, tokens = random.Random(seed), text.split()
    for new_word in words(n_edits, f"edit {seed}"):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, tokens[index]]]
        )
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(60, "repeated")),
    (6, generate_text(60, "repeated")),
    (7, generate_text(60, "first")),
    (7, generate_text(60, "second")),
    (None, generate_text(60, "repeated")),
    (None, generate_text(60, "nameless")),
    (None, None),
    (
        -8,
        "Ünïcödé 日本語のテキスト 😀 a\u00a0b \x00 <|endoftext|> it's  é,é. e\u0301 "
        * 4,
    ),
    (2**62, generate_text(60_000, "long")),
]


def create_documents_df(
    spark, rows, add_conflicting_columns=True, id_column="doc_id", partitions=3
):
    """Create a DataFrame from (ID, text) pairs, by default adding columns that test operators for name collisions."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table({id_column: pa.array(ids, "int64"), "text": pa.array(texts, "string")})
    )
    extra_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
        if add_conflicting_columns and name != id_column
    }
    return df.repartition(partitions).withColumns(extra_columns)


def collect_row_counts(df, *columns):
    """Collect rows into a Counter for order-independent comparison that preserves duplicate counts."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def sql_row_counts(sql: str, data_dir: str) -> Counter:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return Counter(connection.sql(sql).fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
