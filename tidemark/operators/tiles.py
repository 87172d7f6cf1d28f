"""Pairwise statistics computed as a blocked matrix product.

Self-joining a return table on date would produce tickers x tickers x days rows. Instead, packed
series are hash-partitioned into blocks of bounded size. Each pair of blocks forms one *tile*, in
which a few matrix products compute the statistic for all of its ticker pairs. A tile emits only
the pairs that the caller selects.

For the whole market, replicating each series to every block would exhaust disk space. Series are
therefore shuffled in compressed form, in *bundles* of many blocks. A task receives two bundles and
processes their tiles sequentially, with at most two blocks decompressed at a time.

Even then, shuffle size is quadratic in the number of tickers. When the output is not, replication
is skipped: the bundles are materialized once, and each task reads its two from shared storage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compact import expand_series, squeeze_series
from tidemark.operators.panels import SERIES_PER_PANEL, Panel, max_panel_size
from tidemark.runtime import materialize, spread, get_task_count

# This many full compressed blocks use about as much memory as four decompressed ones.
_BLOCKS_PER_BUNDLE = 16

# Below this block size, task overhead outweighs the gain in parallelism.
_MIN_BLOCK_SIZE = 16

# Each tile gets its own task, up to this multiple of the default task count.
_MAX_TASK_FACTOR = 16


@dataclass(frozen=True)
class Tile:
    """A pair of blocks of series, or one block paired with itself.

    ``series`` is sorted by ticker; ``left_rows`` and ``right_rows`` are row indices into it. A tile
    statistic is a matrix with one row per left series and one column per right series.
    """

    series: pa.Table
    left_rows: np.ndarray
    right_rows: np.ndarray

    def sides(self) -> tuple[Panel, Panel]:
        """Return the left and right blocks as return panels aligned on the same calendar."""
        panel = Panel.of(self.series)
        if self.is_diagonal():
            return panel, panel
        return panel.take(self.left_rows), panel.take(self.right_rows)

    def is_diagonal(self) -> bool:
        """Return whether the tile pairs a block with itself."""
        return np.array_equal(self.left_rows, self.right_rows)

    def own_pairs(self) -> np.ndarray:
        """Return a boolean mask that selects each pair of distinct tickers once."""
        all_pairs = np.ones((len(self.left_rows), len(self.right_rows)), dtype=bool)
        return np.triu(all_pairs, 1) if self.is_diagonal() else all_pairs

    def ends(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs selected by ``mask``, each pair in ticker order."""
        left, right = np.nonzero(mask)
        left = self.left_rows[left]
        right = self.right_rows[right]
        return np.minimum(left, right), np.maximum(left, right)

    def tickers(self, rows: np.ndarray) -> pa.ChunkedArray:
        """Return the tickers at the given row indices."""
        return self.series["ticker"].take(rows)

    def names(
        self, first: np.ndarray, second: np.ndarray
    ) -> dict[str, pa.ChunkedArray]:
        """Map pairs of row indices to the columns ``ticker_a`` and ``ticker_b``."""
        return {"ticker_a": self.tickers(first), "ticker_b": self.tickers(second)}


def map_market_tiles(
    series: DataFrame,
    compute: Callable[[Tile], dict],
    schema: str,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Apply ``compute`` to tiles that cover every pair of ``series`` exactly once."""
    materialized, num_tickers, block_size = _materialize_series(series, block_size)
    num_bundles = _bundle_count(series.sparkSession, num_tickers, block_size)
    replicated = _replicate_to_all_blocks(materialized, F.lit(num_bundles))
    return _apply_per_tile(
        replicated,
        _tile_count(num_bundles),
        _make_bundle_runner(compute, block_size),
        schema,
    )


def reduce_market_tiles(
    series: DataFrame,
    compute: Callable[[Tile], dict],
    combine: Callable[[pa.Table], pa.Table],
    schema: str,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Like ``map_market_tiles``, for outputs with few rows per ticker. Shuffles each series once.

    ``combine`` reduces the rows of several tiles within a task. Its input may include its own
    earlier output.
    """
    materialized, num_tickers, block_size = _materialize_series(series, block_size)
    num_bundles = _bundle_count(series.sparkSession, num_tickers, block_size)
    blocks_per_bundle = max(math.ceil(num_tickers / (num_bundles * block_size)), 1)
    block_id = _block("ticker", F.lit(num_bundles * blocks_per_bundle))
    blocks = materialize(
        materialized.withColumns(
            {
                "block": block_id,
                "bundle": F.floor(block_id / blocks_per_bundle).cast("int"),
            }
        )
        .repartitionById(num_bundles, "bundle")
        .groupBy("bundle", "block")
        .agg(F.collect_list(F.struct(*materialized.columns)))
        .drop("bundle")
    )
    left, right = (blocks.toDF(f"{side}_block", side) for side in ("left", "right"))
    is_upper_triangle = F.col("left_block") <= F.col("right_block")
    tiles = left.join(right.hint("shuffle_replicate_nl"), is_upper_triangle)
    return tiles.mapInArrow(_make_combining_runner(compute, combine), schema)


def index_series(series: DataFrame) -> tuple[DataFrame, int, int]:
    """Compress the series and add ``place``, a zero-based index in ticker order.

    Returns the indexed DataFrame, the number of series and the maximum series length.
    """
    with_ids = series.orderBy("ticker").withColumns(
        {
            "length": F.size("days"),
            "slice": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
    )
    materialized = materialize(squeeze_series(with_ids))
    partition_stats = (
        materialized.groupBy("slice")
        .agg(F.count("*"), F.min("place"), F.max("length"))
        .collect()
    )
    offsets, num_tickers, max_length = {}, 0, 0
    for partition_id, count, first_id, length in sorted(partition_stats):
        offsets[partition_id] = num_tickers - first_id
        num_tickers = num_tickers + count
        max_length = max(max_length, length)
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    indexed = materialized.withColumn(
        "place", F.col("place") + F.get(offset_array, "slice")
    )
    return indexed.drop("slice"), num_tickers, max_length


def map_ordered_tiles(
    series: DataFrame,
    tickers: int,
    max_length: int,
    compute: Callable[[Tile], dict],
    schema: str,
    block_size: int = SERIES_PER_PANEL,
    passes: int = 1,
) -> list[tuple[range, DataFrame]]:
    """Like ``map_market_tiles``, for the output of ``index_series``.

    Blocks are contiguous index ranges, and the earlier block of a tile is on the left. The result
    is split into ``passes`` or more DataFrames, each with the index range of its left series.
    """
    block_size = min(block_size, max_panel_size(max_length))
    num_bundles = max(
        _bundle_count(series.sparkSession, tickers, block_size), min(passes, tickers)
    )
    bundle_id = F.floor(F.col("place") * num_bundles / max(tickers, 1))
    runner = _make_bundle_runner(compute, block_size)
    if passes <= 1:
        replicated = _replicate_to_all_blocks(series, F.lit(num_bundles), bundle_id)
        return [
            (
                range(tickers),
                _apply_per_tile(replicated, _tile_count(num_bundles), runner, schema),
            )
        ]

    def build_pass(bundle: int) -> tuple[range, DataFrame]:
        index_range = range(
            *[
                math.ceil(bound * tickers / num_bundles)
                for bound in (bundle, bundle + 1)
            ]
        )
        replicated = _replicate_to_later_blocks(series, bundle, num_bundles, bundle_id)
        return index_range, _apply_per_tile(
            replicated, num_bundles - bundle, runner, schema
        )

    return list(map(build_pass, range(num_bundles)))


def map_materialized_tiles(
    series: DataFrame,
    tickers: int,
    compute: Callable[[Tile], dict],
    schema: str,
    block_size: int = SERIES_PER_PANEL,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Like ``map_market_tiles``, for series that are already materialized and counted.

    If ``pairs`` is given, a series is replicated only to the tiles that contain one of its pairs.
    This is cheap for few pairs, and each series is still shuffled at most once per block.
    """
    if pairs is None:
        return map_market_tiles(series, compute, schema, block_size)
    num_blocks = _block_count(series.sparkSession, tickers, block_size)
    replicated = _replicate_for_pairs(series, F.lit(num_blocks), pairs)
    return _apply_per_tile(
        replicated, _tile_count(num_blocks), _make_tile_runner(compute, ()), schema
    )


def tile_task_count(spark: SparkSession, tiles: int) -> int:
    """Return the number of tasks to use for the given number of tiles."""
    return min(tiles, get_task_count(spark) * _MAX_TASK_FACTOR)


def map_group_tiles(
    series: DataFrame,
    by: Sequence[str],
    compute: Callable[[Tile], dict],
    schema: str,
    block_size: int = SERIES_PER_PANEL,
) -> DataFrame:
    """Like ``map_market_tiles``, for pairs within each group. ``schema`` must start with ``by``.

    ``series`` must have a ``group_size`` column, which is used to split a large group into many
    tiles while keeping a small group in a single tile.
    """
    replicated = _replicate_to_all_blocks(
        series, F.ceil(F.col("group_size") / block_size)
    )
    tiles = spread(replicated, *by, "tile").groupBy(*by, "tile")
    return tiles.applyInArrow(_make_tile_runner(compute, by), schema)


def _materialize_series(
    series: DataFrame, block_size: int
) -> tuple[DataFrame, int, int]:
    """Compress and materialize the series; return them with their count and capped block size."""
    materialized = materialize(
        squeeze_series(series.withColumn("length", F.size("days")))
    )
    num_tickers, max_length = materialized.agg(F.count("*"), F.max("length")).first()
    return materialized, num_tickers, min(block_size, max_panel_size(max_length or 0))


def _min_blocks_for_parallelism(spark: SparkSession) -> int:
    return (math.isqrt(8 * spark.sparkContext.defaultParallelism + 1) - 1) // 2


def _block_count(spark: SparkSession, tickers: int, block_size: int) -> int:
    parallel_blocks = min(
        _min_blocks_for_parallelism(spark), tickers // _MIN_BLOCK_SIZE
    )
    return max(math.ceil(tickers / block_size), parallel_blocks, 1)


def _bundle_count(spark: SparkSession, tickers: int, block_size: int) -> int:
    """Return the number of bundles.

    A bundle paired with itself is half the work, so one extra is needed to keep all cores busy.
    """
    num_blocks = _block_count(spark, tickers, block_size)
    parallel_bundles = min(num_blocks, _min_blocks_for_parallelism(spark) + 1)
    return max(math.ceil(num_blocks / _BLOCKS_PER_BUNDLE), parallel_bundles)


def _tile_count(num_blocks: int) -> int:
    return num_blocks * (num_blocks + 1) // 2


def _apply_per_tile(
    replicated: DataFrame, num_tiles: int, runner: Callable, schema: str
) -> DataFrame:
    num_tasks = tile_task_count(replicated.sparkSession, num_tiles)
    with_task_id = replicated.withColumn(
        "task", (F.col("tile") % num_tasks).cast("int")
    )
    tiles = with_task_id.repartitionById(num_tasks, "task").groupBy("task", "tile")
    return tiles.applyInArrow(runner, schema)


def _block(ticker: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(ticker), num_blocks)


def _replicate_to_all_blocks(
    series: DataFrame, num_blocks: Column, own_block: Column | None = None
) -> DataFrame:
    replicated = series.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return _with_tile_id(
        replicated, _block("ticker", num_blocks) if own_block is None else own_block
    )


def _replicate_to_later_blocks(
    series: DataFrame, block: int, num_blocks: int, own_block: Column
) -> DataFrame:
    """Replicate series only to the tiles whose left side is ``block``, numbering them from 0."""
    partners = F.sequence(
        own_block, F.when(own_block == block, num_blocks - 1).otherwise(own_block)
    )
    replicated = series.where(own_block >= block).withColumn(
        "partner", F.explode(partners)
    )
    side_flags = {
        "is_left": own_block == block,
        "is_right": own_block == F.col("partner"),
    }
    return replicated.withColumns({"tile": F.col("partner") - block} | side_flags).drop(
        "partner"
    )


def _replicate_for_pairs(
    series: DataFrame, num_blocks: Column, pairs: DataFrame
) -> DataFrame:
    both_directions = F.stack(F.lit(2), "ticker_a", "ticker_b", "ticker_b", "ticker_a")
    directed_pairs = pairs.select(both_directions.alias("ticker", "other"))
    partners = directed_pairs.select(
        "ticker", _block("other", num_blocks).alias("partner")
    ).distinct()
    return _with_tile_id(
        series.hint("merge").join(partners, "ticker"), _block("ticker", num_blocks)
    )


def _with_tile_id(replicated: DataFrame, own_block: Column) -> DataFrame:
    """Add the ID of the tile that pairs each row's block with ``partner``, and its side flags."""
    low = F.least(own_block, "partner")
    high = F.greatest(own_block, "partner")
    tile_id = F.shiftright(high * (high + 1), 1) + low
    side_flags = {"is_left": own_block == low, "is_right": own_block == high}
    return replicated.withColumns({"tile": tile_id} | side_flags).drop("partner")


def _make_tile_runner(
    compute: Callable[[Tile], dict], by: Sequence[str]
) -> Callable[[pa.Table], pa.Table]:
    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("ticker")
        side_indices = [
            np.flatnonzero(series[side].to_numpy()) for side in ("is_left", "is_right")
        ]
        result = pa.table(compute(Tile(series, *side_indices)))
        for position, name in enumerate(by):
            result = result.add_column(
                position, name, pa.repeat(series[name][0], len(result))
            )
        return result

    return run


def _make_bundle_runner(
    compute: Callable[[Tile], dict], block_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series = pa.Table.from_batches(list(batches)).sort_by("ticker")
        for tile in _iter_bundle_tiles(series, block_size):
            yield from pa.table(compute(tile)).to_batches()

    return run


def _iter_bundle_tiles(series: pa.Table, block_size: int) -> Iterator[Tile]:
    left, right = (
        np.flatnonzero(series[side].to_numpy()) for side in ("is_left", "is_right")
    )
    if not (len(left) and len(right)):
        return
    side_blocks = [
        np.array_split(side, math.ceil(len(side) / block_size))
        for side in (left, right)
    ]
    is_same_bundle = np.array_equal(left, right)
    for block_pair in (
        combinations_with_replacement(side_blocks[0], 2)
        if is_same_bundle
        else product(*side_blocks)
    ):
        indices = np.union1d(*block_pair)
        yield Tile(
            expand_series(series.take(indices)),
            *[indices.searchsorted(block) for block in block_pair],
        )


def _make_combining_runner(
    compute: Callable[[Tile], dict], combine: Callable[[pa.Table], pa.Table]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_results = []
        for tile in _iter_block_tiles(batches):
            if len(partial_results) > _BLOCKS_PER_BUNDLE:
                partial_results = [combine(pa.concat_tables(partial_results))]
            if len(result := pa.table(compute(tile))):
                partial_results.append(result)
        if partial_results:
            yield from combine(pa.concat_tables(partial_results)).to_batches()

    return run


def _iter_block_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield a tile per block pair, reusing the decompressed left block across consecutive rows."""

    def decompress_block(block: pa.ListScalar) -> pa.Table:
        return expand_series(pa.Table.from_struct_array(block.values))

    rows = (row for batch in batches for row in zip(*batch.columns))
    cached_block_id = left = None
    for left_block_id, left_series, right_block_id, right_series in rows:
        if left_block_id.as_py() != cached_block_id:
            cached_block_id = left_block_id.as_py()
            left = decompress_block(left_series)
        is_diagonal = left_block_id == right_block_id
        series = (
            left
            if is_diagonal
            else pa.concat_tables([left, decompress_block(right_series)])
        )
        order = pc.sort_indices(series["ticker"]).to_numpy()
        is_left = order < len(left)
        yield Tile(
            series.take(order), *map(np.flatnonzero, (is_left, ~is_left | is_diagonal))
        )
