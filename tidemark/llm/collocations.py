"""Collocation mining: find phrases whose parts rarely occur outside the phrase."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.phrase_graph import PhraseGraph, build_phrase_graph
from tidemark.operators.skew import join_salted

SCORE_SCALE = 1_000_000

# Number of hash buckets per language. The top phrases are first selected within each bucket.
_FREQUENCY_LEVELS = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate filters and the number of collocations to report per language.

    A candidate has 2 to ``longest`` words and occurs at least ``min_count`` times. It is dropped if
    a longer candidate that contains it has at least ``nested_percent`` percent of its count.
    """

    longest: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2_000


def mine_collocations(
    docs_df: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations for each ``lang`` in the corpus; see ``rank_collocations``.

    Texts are split as in ``build_phrase_graph``; long texts are counted in full, in chunks of a few
    megabytes. A null language becomes ``und``, null and empty texts are ignored, and duplicate rows
    are each counted. Empty input gives an empty result. Only ``lang`` and ``text`` are read, so
    other columns may have any name.
    """
    return rank_collocations(
        build_phrase_graph(docs_df, config.longest, config.min_count), config
    )


def rank_collocations(
    graph: PhraseGraph, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases of a graph per ``lang``, each ``phrase`` with its 1-based ``rank``.

    Each split between two words scores ``SCORE_SCALE * count ** 2 / (left_count * right_count)``,
    rounded down, using the counts of the phrase and of its two parts. The phrase's ``score`` is that
    of its lowest-scoring split, the first on a tie. Equal scores are ranked by descending count,
    then by the phrase's byte order. ``words`` is the total word count of the language.
    """
    candidates_df = graph.phrases.where(F.col("phrase").contains(" "))
    parts_df = _split_candidates(candidates_df)
    by_subphrase = parts_df.where(F.col("part").contains(" ")).groupBy(
        "lang", F.col("part").alias("phrase")
    )
    is_nested = 100 * F.col("outer_count") >= config.nested_percent * F.col("count")
    non_nested_df = (
        _find_weakest_splits(parts_df, graph.phrases)
        .join(
            by_subphrase.agg(F.max("count").alias("outer_count")),
            ["lang", "phrase"],
            "left",
        )
        .where(F.isnull("outer_count") | ~is_nested)
    )
    bucket_top_df = _select_top_n(
        non_nested_df, config.top, F.pmod(F.xxhash64("phrase"), _FREQUENCY_LEVELS)
    )
    return (
        _select_top_n(bucket_top_df, config.top)
        .join(graph.totals, "lang")
        .select("lang", "rank", "phrase", "count", "weakest.*", "words", "path_words")
    )


def _split_candidates(candidates_df: DataFrame) -> DataFrame:
    """Split candidates at every word position ``cut``, emitting the ``part`` on each ``side``."""
    split_positions = F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    sides = [
        F.expr(f"substring_index(phrase, ' ', {count_expr})")
        for count_expr in ("cut", "cut - length")
    ]
    return (
        candidates_df.withColumn("length", F.size(F.split("phrase", " ")))
        .withColumn("cut", split_positions)
        .select(
            *candidates_df.columns,
            "cut",
            F.posexplode(F.array(*sides)).alias("side", "part"),
        )
    )


def _find_weakest_splits(parts_df: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Find each candidate's ``weakest`` split. Common words skew the join key, so it is salted."""
    counts_df = phrases_df.select(
        "lang", F.col("phrase").alias("part"), F.col("count").alias("uses")
    )
    candidate_cols = ["lang", "phrase", "count", "path_words"]
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("uses"))) for side in (0, 1)
    )
    # Decimals hold these products exactly for counts below 10 ** 16.
    score = F.expr(
        f"({SCORE_SCALE} * cast(count AS decimal(16)) * count)"
        " div (cast(left_count AS decimal(16)) * right_count)"
    )
    scored_split = F.struct(score.alias("score"), "cut", "left_count", "right_count")
    return (
        join_salted(
            parts_df, counts_df, ["lang", "part"], salt_by=["phrase"], how="inner"
        )
        .repartition("lang", "phrase")
        .groupBy(*candidate_cols, "cut")
        .agg(left_count.alias("left_count"), right_count.alias("right_count"))
        .groupBy(*candidate_cols)
        .agg(F.min(scored_split).alias("weakest"))
    )


def _select_top_n(scored_df: DataFrame, n: int, *partition_cols: Column) -> DataFrame:
    sort_cols = F.desc("weakest.score"), F.desc("count"), "phrase"
    rank = F.row_number().over(
        Window.partitionBy("lang", *partition_cols).orderBy(*sort_cols)
    )
    return scored_df.withColumn("rank", rank.cast("long")).where(F.col("rank") <= n)
