"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.llm.hamming_join import TRIE_SIZE, link_similar_fingerprints
from tidemark.llm.texts import chunks, apply_text_udf
from tidemark.operators.skew import join_salted
from tidemark.sources.parquet import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_MAX_BROADCAST_BLOCKS = 1_000_000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    A shingle is a space-joined word n-gram with ASCII letters lowercased. Repeated shingles all
    count, and tied bits are zero. A text with fewer than ``shingle_words`` words is one shingle,
    and a null text or one with no words has fingerprint zero. Long texts are hashed in chunks, so
    memory use stays close to the size of the text.
    """
    return apply_text_udf(partial(_compute_simhash, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. Duplicate rows are preserved.
    Rows with a null ID create no links and get a null component. Fingerprints are deduplicated
    before the search, so exact copies cost no more than the same number of distinct documents.

    Texts are hashed in full; null and empty texts have fingerprint zero and are linked as usual.
    Empty input produces empty output, and other columns are ignored regardless of their names.
    """
    doc_id = F.col("doc_id").cast("long")
    fingerprints = stage(
        docs.select(doc_id, fingerprint(shingle_words).alias("fingerprint"))
    )
    nodes = stage(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        link_similar_fingerprints(nodes, max_distance, trie_size)
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return join_salted(
        fingerprints, components, ["fingerprint"], salt_by=["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        F.when(F.isnotnull("doc_id"), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each group of ``near_duplicate_groups``.

    If several rows share that ID, the one whose text sorts first is kept. Null and empty texts are
    duplicates of each other. Rows with a null ID are always kept.

    The IDs to drop are packed into bitmaps, one per block of 64 consecutive IDs. Up to a million
    blocks are broadcast to avoid shuffling the texts; above that, the texts are shuffled by ID.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).dropna()
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_flags = stage(
        groups.groupBy("doc_id").agg(is_canonical, (F.count("*") > 1).alias("repeats"))
    )
    bitmaps = stage(_build_id_bitmaps(id_flags))
    num_blocks, has_duplicate_ids = bitmaps.agg(
        F.count("*"), F.bit_or("repeated")
    ).first()

    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    if num_blocks > _MAX_BROADCAST_BLOCKS:
        deduplicated = _deduplicate_by_id(rows).join(
            id_flags.where("leads"), "doc_id", "left_semi"
        )
        return deduplicated.select("row.*").union(docs.where(F.isnull("doc_id")))

    joined = rows.withColumn("block", _id_block()).join(
        F.broadcast(bitmaps), "block", "left"
    )
    deduplicated = joined.where(
        ~_is_id_in_bitmap("dropped") & ~_is_id_in_bitmap("repeated")
    )
    if has_duplicate_ids:
        deduplicated = deduplicated.union(
            _deduplicate_by_id(joined.where(_is_id_in_bitmap("repeated")))
        )
    return deduplicated.select("row.*")


def _build_id_bitmaps(id_flags: DataFrame) -> DataFrame:
    """Build bitmaps of ``dropped`` IDs and kept ``repeated`` IDs for each ``block`` with either."""
    is_canonical = F.col("leads")
    return (
        id_flags.where(~is_canonical | F.col("repeats"))
        .groupBy(_id_block().alias("block"))
        .agg(
            F.bit_or(F.when(~is_canonical, _id_bit())).alias("dropped"),
            F.bit_or(F.when(is_canonical, _id_bit())).alias("repeated"),
        )
    )


def _id_block() -> Column:
    return F.shiftright("doc_id", 6)


def _id_bit() -> Column:
    return F.expr("shiftleft(1L, int(doc_id & 63))")


def _is_id_in_bitmap(bitmap_col: str) -> Column:
    return F.zeroifnull(F.col(bitmap_col).bitwiseAND(_id_bit())) != 0


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per ID. Spark also applies the limit map-side, so hot IDs cause no skew."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return df.withColumn("place", row_number).where(F.col("place") == 1).drop("place")


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(bit_counts > num_shingles // 2), signed=True)


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk of the text."""
    words, is_short = [], True
    for chunk in chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if is_short and words:
        yield [b" ".join(words)]
