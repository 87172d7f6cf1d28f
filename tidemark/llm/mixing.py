"""Mix sources to target weights by sampling fixed-size blocks of words, using only Spark SQL.

1. Each source gets a target word count based on its weight, capped at a maximum number of passes.
2. Sainte-Laguë apportionment converts the targets into whole blocks per source, then into a
   quota per shard. One final partial block corrects the source's rounding error.
3. A shard's documents are concatenated in a seeded order and treated as a ring. Consecutive blocks
   are selected from a seeded starting block, wrapping around as often as the quota requires. This
   spreads repeats evenly, and only the first and last block of a shard can split a document.
4. All other documents are selected whole. Their copy count depends on their position relative to
   those two boundaries, and is computed from one lookup row per shard, without sorting them.

A source with ``n`` documents has about ``√n`` shards, or fewer if each would hold only a few
blocks, so no step holds more than a small fraction of a large source. Texts are not shuffled as
long as the shard lookup table, whose size is checked first, fits in a 128 MB broadcast (about
700,000 shards). Larger tables fall back to a salted join, so any number of sources is supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import is_positive
from tidemark.llm.apportionment import apportion, apportion_by_group
from tidemark.llm.texts import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from tidemark.operators.ordering import rank_distinct_values
from tidemark.operators.skew import join_salted
from tidemark.sources.parquet import stage

_MAX_BROADCAST_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 176
_MIN_BLOCKS_PER_SHARD = 32
_BYTES_PER_WORD = 6
_SHARD_KEYS = ["source", "shard"]


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and block size for a mix.

    The targets sum to ``share`` of the total word count, but each is capped at ``max_passes`` over
    its source; the excess is redistributed to the other sources by weight. Every block except the
    last of each source contains ``block_words`` words.
    """

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2_048
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle`` (code point order, null last)."""
    names = docs.select(
        F.struct(F.isnull("source").alias("last"), "source").alias("name")
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("rows_below") % len(cycle)).cast("int")
    )
    return rank_distinct_values(names.distinct(), "name").select(
        "name.source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan for each row, by ``doc_id``, for ``weights`` (``source``, ``weight``).

    ``size`` is the word count of the text, ``source_size`` that of its source, and ``target`` the
    source's target word count. ``taken`` is the number of words the row contributes, including
    repeats, and ``spans`` holds one zero-based ``first_word`` and ``words`` count per copy. Texts
    are not shuffled.

    A null source is treated like any other. Nothing is sampled from null or empty texts, or from
    sources without a positive weight. If a source has several weights, the highest is used. The
    plan depends on the rows and the seed, not on row order or partitioning.

    Texts are not truncated, duplicate rows are counted separately, and empty input gives empty
    output. Other columns are ignored, regardless of their names.
    """
    doc_sizes = _materialize_doc_sizes(docs, _count_shards(docs, mix), mix.seed)
    spans = F.coalesce(
        "cut_spans", _full_document_spans(F.col("size"), F.col("size") > 0)
    )
    planned = _select_rows(
        doc_sizes, _find_shard_boundaries(doc_sizes, weights, mix), mix
    ).withColumn("spans", spans)
    return planned.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("spans.words", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "taken"
        ),
        F.col("source.name").alias("source"),
        "spans",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus: one row, with all input columns, per span from ``plan_mix``.

    For a span covering part of a document, ``text`` contains only that span's words. Null and empty
    texts have no spans and are dropped; duplicate rows are sampled separately. Copies of a row are
    emitted consecutively at its original position, so the result is not shuffled for training.
    """
    shard_counts = _count_shards(docs, mix)
    boundaries = _find_shard_boundaries(
        _materialize_doc_sizes(docs, shard_counts, mix.seed), weights, mix
    )
    selected = _select_rows(
        _assign_shards(docs, shard_counts, mix.seed, row=F.struct("*")), boundaries, mix
    )

    # Avoid recounting the words of documents that are selected whole.
    full_spans = _full_document_spans(
        F.lit(None), F.col("row.text").rlike(WORD_PATTERN)
    )
    copies = selected.select(
        "row", "cut.size", F.inline(F.coalesce("cut_spans", full_spans))
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    first_word = F.col("first_word").cast("int")
    num_words = F.col("words").cast("int")
    excerpt = F.array_join(F.slice(words, first_word + 1, num_words), "")
    text = F.when(num_words < F.col("size"), excerpt).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _count_shards(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the number of ``shards`` for each ``source``."""
    num_blocks = F.zeroifnull(F.sum("bytes")) / (_BYTES_PER_WORD * mix.block_words)
    num_shards = 1 + F.floor(
        F.least(F.sqrt(F.count("*")), num_blocks / _MIN_BLOCKS_PER_SHARD)
    )
    sizes = docs.select(_null_safe_source_key(), F.octet_length("text").alias("bytes"))
    return stage(sizes.groupBy("source").agg(num_shards.alias("shards")))


def _assign_shards(
    docs: DataFrame, shard_counts: DataFrame, seed: int, **extra_columns: Column
) -> DataFrame:
    """Return each row's ``source``, ``shard``, ``draw`` (seeded sort key) and ``extra_columns``."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    rows = docs.select(
        _null_safe_source_key(),
        sort_key,
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    rows = _join_lookup(rows, shard_counts, ["source"])
    return rows.withColumn("shard", F.pmod("draw", "shards")).drop("shards")


def _materialize_doc_sizes(
    docs: DataFrame, shard_counts: DataFrame, seed: int
) -> DataFrame:
    """Stage the sharded rows as a narrow table, with the word count ``size`` instead of the text."""
    return stage(
        _assign_shards(
            docs, shard_counts, seed, row=F.struct("doc_id"), size=word_count("text")
        )
    )


def _join_lookup(rows: DataFrame, lookup: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join a staged source or shard lookup table: broadcast if small enough, else salted."""
    entry_bytes = F.zeroifnull(F.octet_length("source.name")) + _ROW_OVERHEAD_BYTES
    if (lookup.agg(F.sum(entry_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(by), "left")
    return join_salted(rows, lookup, by, salt_by=["draw"])


def _find_shard_boundaries(
    doc_sizes: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Return each shard's selected range and its boundary documents, ``opens`` and ``closes``.

    Duplicate rows share a ``draw`` and are adjacent, so they form a single entry in the ring:
    ``rows`` copies of the same ``size``, starting at ``position``.
    """
    shards = stage(
        doc_sizes.groupBy(*_SHARD_KEYS).agg(F.sum("size").alias("shard_size"))
    )
    quotas = _compute_shard_quotas(shards, weights, mix)
    entries = doc_sizes.groupBy(*_SHARD_KEYS, "draw", "size").agg(
        F.count("*").alias("rows")
    )
    entry_words = F.col("size") * F.col("rows")
    position = F.col("position")
    cumulative_window = (
        Window.partitionBy(*_SHARD_KEYS)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def find_entry_at(offset_col: str) -> Column:
        contains_offset = F.try_mod(offset_col, "shard_size").between(
            position, position + entry_words - 1
        )
        return F.max(
            F.when(contains_offset, F.struct("draw", "position", "size", "rows"))
        )

    return stage(
        entries.join(quotas, _SHARD_KEYS)
        .withColumn(
            "position", F.sum(entry_words).over(cumulative_window) - entry_words
        )
        .groupBy(*quotas.columns)
        .agg(
            find_entry_at("begin").alias("opens"), find_entry_at("end").alias("closes")
        )
    )


def _select_rows(rows: DataFrame, boundaries: DataFrame, mix: MixConfig) -> DataFrame:
    """Join rows to their shard's ``boundaries``, setting ``cut`` and ``cut_spans`` on boundary rows."""
    boundary_matches = [
        F.when(F.col("draw") == boundary["draw"], boundary)
        for boundary in map(F.col, ("opens", "closes"))
    ]
    rows = _join_lookup(rows, boundaries, _SHARD_KEYS).withColumn(
        "cut", F.coalesce(*boundary_matches)
    )
    numbered = rows.withColumn("rows_below", F.lit(0))
    if not boundaries.where(F.greatest("opens.rows", "closes.rows") > 1).isEmpty():
        is_duplicate = F.zeroifnull("cut.rows") > 1
        numbered = numbered.where(~is_duplicate).unionByName(
            _number_duplicates(rows.where(is_duplicate))
        )
    spans = _boundary_spans(mix.max_passes)
    return numbered.withColumn("cut_spans", F.when(F.isnotnull("cut"), spans))


def _number_duplicates(duplicates: DataFrame) -> DataFrame:
    """Number rows that share a ``draw`` as ``rows_below``, without shuffling them to one task."""
    rows = stage(duplicates.withColumn("serial", F.monotonically_increasing_id()))
    ranks = rank_distinct_values(rows, "serial", ["source", "draw"])
    return rows.join(ranks.select("serial", "rows_below"), "serial").drop("serial")


def _compute_shard_quotas(
    shards: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Compute the half-open word range ``[begin, end)`` selected from each shard's ring."""
    sources = _compute_source_targets(shards, weights, mix)
    target = F.col("target")
    shard_size = F.col("shard_size")
    block_words = mix.block_words
    total_words = sources.agg(F.sum(target)).first()[0] or 0
    source_blocks = apportion(
        sources.withColumn("votes", target), "source", round(total_words / block_words)
    )
    rounding_error = F.round(target).cast("long") - block_words * F.col("seats")
    source_budgets = source_blocks.withColumn(
        "rounding", rounding_error
    ).withColumnRenamed("seats", "house")
    shards_with_budget = shards.join(source_budgets, "source")
    shard_blocks = apportion_by_group(
        shards_with_budget.withColumn("votes", shard_size), "shard", by=["source"]
    )

    largest_first = Window.partitionBy("source").orderBy(
        F.desc("seats"), F.desc(shard_size), "shard"
    )
    partial_block = F.when(
        F.row_number().over(largest_first) == 1, F.col("rounding")
    ).otherwise(0)
    quota = F.greatest(block_words * F.col("seats") + partial_block, F.lit(0))
    # A source at its pass limit is taken in full, including shard remainders smaller than a block.
    is_capped = target >= mix.max_passes * F.col("source_size")
    words = F.least(F.when(~is_capped, F.col("quota")), mix.max_passes * shard_size)
    first_block = F.pmod(
        F.xxhash64(F.lit(mix.seed), "source", "shard"), F.ceil(shard_size / block_words)
    )
    # Full passes select the same words from any offset, so start at 0 to avoid splitting a document.
    begin = F.when(
        F.try_mod(words, shard_size) > 0, block_words * first_block
    ).otherwise(0)
    quotas = shard_blocks.withColumn("quota", quota).drop("shards", "seats", "rounding")
    return stage(
        quotas.withColumns({"begin": begin, "end": begin + words}).drop("quota")
    )


def _compute_source_targets(
    shards: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Return one row per source, with its ``source_size``, number of ``shards`` and ``target``."""
    max_words = mix.max_passes * F.col("source_size")
    weight = F.col("weight")
    weights_by_source = weights.where(is_positive(weight)).groupBy(
        _null_safe_source_key()
    )
    sources = stage(
        shards.groupBy("source")
        .agg(F.sum("shard_size").alias("source_size"), F.count("*").alias("shards"))
        .join(
            weights_by_source.agg(F.max(weight).cast("double").alias("weight")),
            "source",
            "left",
        )
    )
    # Water-filling: the level (words per unit of weight) rises whenever more sources hit their cap.
    level, next_level = -1.0, 0.0
    while next_level > level:
        level = next_level
        is_capped = weight * next_level > max_words
        remaining_words = mix.share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, max_words))
        )
        next_level = (
            sources.agg(remaining_words / F.sum(F.when(~is_capped, weight))).first()[0]
            or 0.0
        )
    target = F.least(max_words, F.zeroifnull(weight) * level)
    return sources.withColumn("target", target).drop("weight")


def _make_span(first_word: Column, words: Column) -> Column:
    return F.struct(
        first_word.cast("long").alias("first_word"), words.cast("long").alias("words")
    )


def _full_document_spans(size: Column, has_words: Column) -> Column:
    """Return a span of ``size`` words for each pass in which a non-boundary row is selected."""
    num_passes = F.expr(
        "int(`end` div shard_size) + int(draw < closes.draw) - int(draw < opens.draw)"
    )
    return F.array_repeat(
        _make_span(F.lit(0), size), F.when(has_words, num_passes).otherwise(0)
    )


def _boundary_spans(max_passes: int) -> Column:
    """Intersect a boundary row's words with the selected range on each pass over the shard."""
    size = F.col("cut.size")
    position = F.col("cut.position") + F.col("rows_below") * size

    def span_for_pass(pass_index: Column) -> Column:
        doc_start = position + pass_index * F.col("shard_size")
        span_start = F.greatest(doc_start, "begin")
        span_end = F.least(doc_start + size, "end")
        return _make_span(span_start - doc_start, span_end - span_start)

    pass_indices = F.sequence(F.lit(0), F.lit(max_passes))
    return F.filter(
        F.transform(pass_indices, span_for_pass), lambda span: span["words"] > 0
    )
