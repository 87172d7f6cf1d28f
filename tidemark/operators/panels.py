"""Convert return series to NumPy matrices for linear algebra.

Spark packs each ticker's returns into one row and partitions the rows; each task then arranges its
rows as a matrix. The size of a packed row is bounded by the length of the calendar.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import pack, drop_null_returns

SERIES_PER_PANEL = 1024

# Long histories get fewer series per panel, to keep its matrix near this size (32 MB).
_CELLS_PER_PANEL = 4096 * SERIES_PER_PANEL


def max_panel_size(num_days: int) -> int:
    """Return the maximum number of series in a panel that spans ``num_days`` days."""
    return min(SERIES_PER_PANEL, math.ceil(_CELLS_PER_PANEL / max(num_days, 1)))


def pack_returns(returns: DataFrame) -> DataFrame:
    """Return one row per ticker with date-ordered ``returns`` and their epoch ``days``."""
    return pack(drop_null_returns(returns), {"returns": "daily_return"})


def pack_non_constant_series(returns: DataFrame, min_days: int) -> DataFrame:
    """Pack returns, keeping only non-constant series with at least ``min_days`` observations."""
    is_non_constant = F.array_min("returns") < F.array_max("returns")
    return pack_returns(returns).where(
        (F.size("returns") >= min_days) & is_non_constant
    )


def packed_calendar(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days of the packed series and the series count for each day."""
    counts = series.select(F.explode("days").alias("day")).groupBy("day").count()
    table = counts.toArrow().sort_by("day")
    return table["day"].to_numpy(), table["count"].to_numpy()


@dataclass(frozen=True)
class Panel:
    """Packed series as a ticker-by-day matrix. ``values`` is 0 wherever ``present`` is false."""

    tickers: pa.Array
    days: np.ndarray
    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, series: pa.Table, calendar: np.ndarray | None = None) -> "Panel":
        """Build a panel from packed rows aligned to ``calendar`` (default: all of their days)."""
        days = pc.list_flatten(series["days"])
        if calendar is None:
            calendar = np.sort(pc.unique(days).to_numpy())
        row_indices = np.repeat(
            np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
        )
        col_indices = (
            pc.index_in(days, pa.array(calendar)).fill_null(len(calendar)).to_numpy()
        )
        # Days outside the calendar are written to an extra last column, which is then discarded.
        matrix = np.full((len(series), len(calendar) + 1), np.nan)
        matrix[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
        present = ~np.isnan(matrix[:, :-1])
        values = np.where(present, matrix[:, :-1], 0.0)
        return cls(series["ticker"].combine_chunks(), calendar, values, present)

    def take(self, indices: np.ndarray) -> "Panel":
        """Return a panel containing the series at the given row indices."""
        return Panel(
            self.tickers.take(indices),
            self.days,
            self.values[indices],
            self.present[indices],
        )

    def counts(self) -> np.ndarray:
        """Return the number of observations in each series."""
        return self.present.sum(axis=1)

    def means(self) -> np.ndarray:
        """Return the mean of each series."""
        return self.values.sum(axis=1) / self.counts()

    def centred(self) -> np.ndarray:
        """Return the demeaned returns, with 0 for missing observations."""
        return demean_rows(self.values, self.present)

    def deviations(self) -> np.ndarray:
        """Return each series' population standard deviation, exactly 0 for a constant series."""
        return np.linalg.norm(self.centred(), axis=1) / np.sqrt(self.counts())

    def standardised(self) -> np.ndarray:
        """Return the z-scores of each series, whose standard deviation must be non-zero."""
        return self.centred() / self.deviations()[:, None]


def demean_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Demean each row over the cells selected by ``mask`` and set the other cells to 0.

    Each row is first shifted by one of its own values, so that equal values cancel exactly.
    """
    first_value = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    shifted = (values - first_value) * mask
    return (shifted - (shifted.sum(axis=1) / mask.sum(axis=1))[:, None]) * mask


def map_panels(
    series: DataFrame,
    compute: Callable[[Panel], dict],
    schema: str,
    calendar: np.ndarray | None = None,
    pieces: int = 1,
) -> DataFrame:
    """Apply ``compute``, which returns a dict of output columns, to each panel of ``series``.

    ``pieces`` divides the maximum panel size. Increase it to limit memory use when ``compute``
    holds many panel-sized matrices.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for panel in _iter_panels(batches, calendar, pieces):
            yield pa.record_batch(compute(panel))

    return series.mapInArrow(process_partition, schema)


def sum_over_panels(
    series: DataFrame, compute: Callable[[Panel], np.ndarray], calendar: np.ndarray
) -> np.ndarray:
    """Sum the matrices that ``compute`` returns for all panels of ``series``.

    The matrix shape must not depend on the number of series. Each task sums its own panels first;
    the partial sums are then aggregated row by row across the cluster.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(panel) for panel in _iter_panels(batches, calendar))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "cells": matrix_to_list_column(total)}
            )

    partial_sums = series.mapInArrow(sum_partition, "row bigint, cells array<double>")
    sums = partial_sums.groupBy("row").agg(sum_arrays("cells").alias("cells"))
    return list_column_to_matrix(sums.toArrow().sort_by("row")["cells"])


def sum_arrays(array_col: str) -> Column:
    """Return an aggregate expression for the element-wise sum of equal-length arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(array_col))))


def list_column_to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a matrix; the inverse of ``matrix_to_list_column``."""
    return np.asarray(pc.list_flatten(list_column)).reshape(len(list_column), -1)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _iter_panels(
    batches: Iterable[pa.RecordBatch],
    calendar: np.ndarray | None = None,
    pieces: int = 1,
) -> Iterator[Panel]:
    """Yield a partition's packed rows as panels of bounded size."""
    for batch in batches:
        days = (
            pc.unique(pc.list_flatten(batch["days"])) if calendar is None else calendar
        )
        panel_size = math.ceil(max_panel_size(len(days)) / pieces)
        for start in range(0, batch.num_rows, panel_size):
            yield Panel.of(pa.table(batch.slice(start, panel_size)), calendar)
