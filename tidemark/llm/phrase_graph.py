"""Frequent phrase counts, derived from the weighted de Bruijn graph of the longest n-grams.

Each maximum-length n-gram is an edge, weighted by its count, from its prefix node to its suffix
node. Only edges and segment endings are extracted from the texts: every occurrence of a shorter
phrase either starts an edge or ends a segment, so its count is its outgoing weight plus the number
of segments it ends. The nodes then become the edges of the next lower-order graph, down to the
empty phrase, whose weight is the total word count.

Infrequent edges only contribute their weight, which is propagated immediately. Frequent edges form
the retained graph, with unary paths compacted so that a passage shared by many texts is one row.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.gram_tallies import (
    SLAB_BYTES,
    plan_shuffle_buckets,
    from_packets,
    aggregate_packets,
    to_packets,
    count_ngram_packets,
)
from tidemark.llm.texts import corpus_bytes
from tidemark.operators.series import stack
from tidemark.sources.parquet import stage

UNKNOWN_LANGUAGE = "und"

_JOINS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class PhraseGraph:
    """Phrase statistics per ``lang``, as three DataFrames.

    ``paths`` holds each maximal unary path as a ``phrase``, with the ``count`` of its edges.
    ``phrases`` holds each frequent ``phrase`` and its ``count``; for maximum-length phrases,
    ``path_words`` is the length of the containing path, which helps detect boilerplate. ``totals``
    holds the total number of ``words``.
    """

    paths: DataFrame
    phrases: DataFrame
    totals: DataFrame


def build_phrase_graph(
    docs: DataFrame, max_words: int, min_count: int, slab_bytes: int = SLAB_BYTES
) -> PhraseGraph:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased. Texts are split into segments on punctuation (``.,;:!?``) and line
    breaks, and segments into words on spaces and tabs. Phrases never cross a segment boundary, and
    overlapping occurrences are all counted.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "an edge needs two words, and a frequent phrase one occurrence"
        )
    texts = docs.select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.make_valid_utf8("text").alias("text"),
    ).dropna()
    num_slabs = (
        corpus_bytes(docs) // slab_bytes
        + docs.sparkSession.sparkContext.defaultParallelism
    )
    buckets, splits = plan_shuffle_buckets(docs.sparkSession, num_slabs)

    ngram_packets = count_ngram_packets(texts, max_words, buckets, slab_bytes)
    edges, residual = aggregate_packets(
        ngram_packets, max_words, min_count, buckets, splits
    )
    paths = compact_paths(edges, max_words - 1)
    levels = [_explode_path_edges(paths, max_words)]
    for n in range(max_words - 1, 0, -1):
        outflow = to_packets(levels[-1].withColumn("phrase", _source_node(n)), buckets)
        nodes, residual = aggregate_packets(
            residual.unionByName(outflow), n, min_count, buckets, splits
        )
        levels.append(nodes.withColumn("path_words", F.lit(None).cast("long")))
    word_counts = from_packets(residual).unionByName(levels[-1].drop("path_words"))
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("words"))
    return PhraseGraph(paths, stack(levels), totals)


def compact_paths(edges: DataFrame, node_words: int) -> DataFrame:
    """Merge ``edges`` (``lang``, ``phrase``, ``count``) into maximal unary paths.

    A node is unary if it has one incoming and one outgoing edge of equal weight. A cycle of unary
    nodes is broken at one of them. Each iteration reduces the number of paths by about a third, and
    completed paths are excluded from further iterations at each checkpoint.
    """
    paths = stage(_with_unary_flags(edges, node_words))
    completed = []
    is_open = F.col("open_start") | F.col("open_end")
    for first_iteration in count(0, _JOINS_PER_CHECKPOINT):
        completed.append(paths.where(~is_open).select(*edges.columns))
        paths = paths.where(is_open)
        if paths.isEmpty():
            return stack(completed)
        for iteration in range(
            first_iteration, first_iteration + _JOINS_PER_CHECKPOINT
        ):
            paths = _merge_adjacent_paths(paths, node_words, iteration)
        paths = stage(paths)


def _source_node(node_words: int) -> Column:
    return F.substring_index("phrase", " ", node_words)


def _target_node(node_words: int) -> Column:
    return F.substring_index("phrase", " ", -node_words)


def _with_unary_flags(edges: DataFrame, node_words: int) -> DataFrame:
    """Add ``open_start`` and ``open_end``: whether an edge's source and target nodes are unary.

    Nodes are aggregated map-side, and each unary node emits a flag keyed by the phrase of each of
    its two edges. This avoids skew, as a high-degree node's edges are never shuffled to one task.
    """
    phrase = F.col("phrase")
    is_outgoing = F.col("leaves")
    endpoints = F.stack(
        F.lit(2),
        _source_node(node_words),
        F.lit(True),
        _target_node(node_words),
        F.lit(False),
    )
    has_unit_degrees = (F.count_if(is_outgoing) == 1) & (F.count_if(~is_outgoing) == 1)
    unary_endpoints = (
        edges.select("*", endpoints.alias("node", "leaves"))
        .groupBy("lang", "node")
        .agg(
            (has_unit_degrees & (F.min("count") == F.max("count"))).alias("is_unary"),
            F.array(
                F.max(F.when(is_outgoing, phrase)), F.max(F.when(~is_outgoing, phrase))
            ).alias("edges"),
        )
        .where("is_unary")
        .select("lang", F.posexplode("edges").alias("end", "phrase"))
    )
    return (
        edges.unionByName(unary_endpoints, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.max("count").alias("count"),
            (F.count_if(F.col("end") == 0) > 0).alias("open_start"),
            (F.count_if(F.col("end") == 1) > 0).alias("open_end"),
        )
    )


def _merge_adjacent_paths(
    paths: DataFrame, node_words: int, iteration: int
) -> DataFrame:
    """Key each path by a pseudorandomly chosen open endpoint and merge pairs that share a key."""
    source = _source_node(node_words)
    target = _target_node(node_words)
    prefers_end = F.xxhash64(target, F.lit(iteration)) < F.xxhash64(
        source, F.lit(iteration)
    )
    merges_at_end = F.col("open_end") & (prefers_end | ~F.col("open_start"))
    merge_key = (
        F.when(merges_at_end, target)
        .when(F.col("open_start"), source)
        .otherwise(F.col("phrase"))
    )
    path = F.struct("phrase", "open_start", "open_end")
    pairs = paths.groupBy("lang", "count", merge_key.alias("place")).agg(
        F.max(F.when(merges_at_end, path)).alias("head"),
        F.max(F.when(~merges_at_end, path)).alias("tail"),
    )
    merged_phrase = F.concat(
        "head.phrase", F.substr("tail.phrase", F.length("place") + 1)
    )
    merged = pairs.withColumn(
        "phrase", F.coalesce(merged_phrase, "head.phrase", "tail.phrase")
    )
    is_cycle = source == target
    return merged.select(
        "lang",
        "phrase",
        "count",
        (F.coalesce("head.open_start", "tail.open_start") & ~is_cycle).alias(
            "open_start"
        ),
        (F.coalesce("tail.open_end", "head.open_end") & ~is_cycle).alias("open_end"),
    )


def _explode_path_edges(paths: DataFrame, edge_words: int) -> DataFrame:
    words = F.col("words")

    def edge_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(edge_words)]
        )

    edges = F.transform(F.sequence(F.lit(0), F.size(words) - edge_words), edge_at)
    path_edges = paths.withColumn("words", F.split("phrase", " ")).select(
        "lang",
        edges.alias("phrase"),
        "count",
        F.size(words).cast("long").alias("path_words"),
    )
    return path_edges.withColumn("phrase", F.explode("phrase"))
