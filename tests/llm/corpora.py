"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.corpus import SCHEMAS

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size label turn place salt owner version spans shard draw stack position step page node "
    "weight tie height a.b"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ga hi".split()


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    suffixes = rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1], k=num_words)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + suffix
        for suffix in suffixes
    ]
    return " ".join(words).replace("\n ", "\n")


LONG_TEXT = generate_text(100_000, seed=0)

# Covers nulls in every column, empty and very long texts, duplicate texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", None, 6),
    (4, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (5, generate_text(40, seed=5), "de", "b", 1),
    (5, generate_text(40, seed=5), "de", "b", 1),
    (6, generate_text(40, seed=5), None, "b", 1),
    (7, "İß 漢字\x00 \N{GRINNING FACE}\N{NO-BREAK SPACE}É", "fr", "", 1),
    (None, generate_text(30, seed=8), "en", "a", 1),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, assigning ids from 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_labelled_dfs(
    spark: SparkSession, examples: Sequence[tuple]
) -> tuple[DataFrame, DataFrame]:
    """Build the documents and labels DataFrames from (text, label) pairs."""
    label_type = "string" if examples and isinstance(examples[0][1], str) else "int"
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labelled_df = table(spark, f"doc_id long, text string, label {label_type}", rows)
    return labelled_df.drop("label"), labelled_df.drop("text")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, SCHEMAS["documents"], EDGE_CASE_ROWS))


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return table(spark, SCHEMAS["documents"], [])


def to_sorted_records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``sort_key``, nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in to_sorted_records(df)]


def assert_input_columns_preserved(rows: list[dict]) -> None:
    """Assert that ``rows`` match ``make_edge_case_documents`` in every input column."""
    assert [tuple(row.values())[:5] for row in rows] == EDGE_CASE_ROWS
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return pa.table(conn.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sliding_windows(symbols: Sequence, length: int) -> list[Sequence]:
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def ngram_hash(ngram: Sequence[int]) -> int:
    """Compute the 32-bit hash of one n-gram (pure-Python reference implementation)."""
    half = 1 << (len(ngram) - 1).bit_length() >> 1
    hash_value = (
        31 * ngram_hash(ngram[:half]) + ngram_hash(ngram[-half:])
        if half
        else ngram[0] + 1
    )
    hash_value = hash_value * 0x9E3779B9 % 2**32
    return hash_value ^ hash_value >> 16
