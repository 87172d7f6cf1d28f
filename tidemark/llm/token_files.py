"""Parquet storage for a tokenized corpus, supporting reads of tokens or token counts only.

Documents are sorted by ``doc_id`` across numbered shards, with token ids in a list column. Sorted
ids and page indexes let readers skip to the pages of the requested documents, and a query that
prunes ``token_ids`` reads only a few bytes per document.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import corpus_bytes, limit_batch_size
from tidemark.llm.tokenizing import TOKEN_SCHEMA, tokenize_in_order
from tidemark.sources.files import Folder, claim_output
from tidemark.sources.parquet import save

# Limits the size of the shard table, which readers broadcast.
MAX_SHARDS = 1_000_000

# Encoding a batch of texts uses about ten times its size in memory.
_BATCH_MEGABYTES = 4
_SHARD_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, longest long, "
    "shard_start long"
)


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and encoding options for token files.

    A shard holds about ``shard_text_bytes`` of text. Token ids use ``dictionary`` or ``delta``
    encoding; document ids, offsets and counts are always delta-encoded. A page is limited by
    ``page_bytes`` and ``page_rows``, and is the smallest unit that a reader has to decode.
    """

    encoding: str = "dictionary"
    shard_text_bytes: int = 128 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")

    @property
    def writer_options(self) -> dict[str, str | int | bool]:
        """Parquet writer options; format version 2 delta-encodes non-dictionary integer columns."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Write ``tokens`` and then the small ``shards`` metadata table to ``folder``.

    Completed output is never overwritten, but partial output from an interrupted run is.
    ``tokenizer_file`` is a ``tokenizers`` library definition and is read only on the driver.
    Every document ends with ``eos_id``, the only token of a null or empty text. Null ids sort
    first, and rows with the same id are ordered deterministically by a hash of their text.

    Texts are not truncated, duplicate rows are preserved, and empty input produces an empty but
    readable dataset. Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    num_shards = math.ceil(corpus_bytes(docs) / layout.shard_text_bytes)
    num_shards = min(max(num_shards, spark.sparkContext.defaultParallelism), MAX_SHARDS)
    # Salt with the source partition id so duplicates of one row can spread over several shards.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumns({"tie": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(num_shards, "doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
    )
    tokens = tokenize_in_order(sorted_docs, tokenizer_file, eos_id)
    tokens_dir = claim_output(spark, folder, "tokens")
    mode = "errorifexists" if has_token_files(spark, folder) else "overwrite"
    with limit_batch_size(spark, _BATCH_MEGABYTES):
        tokens.write.options(**layout.writer_options).parquet(tokens_dir, mode)

    by_shard = _read_tokens(spark, folder).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    save(shard_stats.withColumn("shard_start", shard_start), folder, "shards")


def has_token_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_token_files`` has completed in ``folder``."""
    return Folder(spark, folder).has_finished("shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    return _with_global_offsets(
        _read_tokens(spark, folder), read_shard_table(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Like ``read_token_files``, but sliced to the token positions in ``[start, end)``.

    The shard table maps the range to filters on stored columns, so only relevant pages are decoded.
    """
    shards = read_shard_table(spark, folder)
    shard_start = F.col("shard_start")
    shards = shards.where(
        (shard_start < end) & (shard_start + F.col("n_tokens") > start)
    )
    bounds = [
        agg_func(name)
        for name in ("shard", "shard_start")
        for agg_func in (F.min, F.max)
    ]
    stats = shards.agg(*bounds, F.max("longest")).first()
    first_shard, last_shard, first_start, last_start, max_tokens = (
        value or 0 for value in stats
    )

    shard = F.col("shard")
    offset = F.col("shard_offset")
    candidates = _read_tokens(spark, folder).where(
        shard.between(first_shard, last_shard)
        & ((shard > first_shard) | (offset > start - first_start - max_tokens))
        & ((shard < last_shard) | (offset < end - last_start))
    )
    slice_start = F.greatest("start", F.lit(start))
    count = F.greatest(
        F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start, F.lit(0)
    )
    ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), count.cast("int")
    )
    sliced_columns = {"start": slice_start, "n_tokens": count, "token_ids": ids}
    return (
        _with_global_offsets(candidates, shards)
        .where(count > 0)
        .withColumns(sliced_columns)
    )


def read_shard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-shard metadata: id range, size, maximum document length and global token offset."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def token_checksum(token_ids: Column | str) -> Column:
    """Return the CRC-32 of a list of ids, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array([crc32(ids[start:end]) for start, end in bounds], pa.int64())

    return checksum_udf(token_ids)


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(f"{folder}/tokens")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    joined = tokens.join(F.broadcast(shards.select("shard", "shard_start")), "shard")
    return joined.select("doc_id", start, "n_tokens", "token_ids")
