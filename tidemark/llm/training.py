"""Size-limited sampling of labelled documents for model training."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import text_bytes
from tidemark.sources.parquet import stage


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the data collected to fit one model, regardless of corpus size.

    Texts larger than an eighth of ``text_bytes`` are skipped, never truncated. If there are more
    than ``classes`` distinct labels, only the most frequent are used.
    """

    documents: int = 6_000
    text_bytes: int = 32 << 20
    classes: int = 500


@dataclass(frozen=True)
class TrainingSample:
    """Shuffled examples, with ``weights`` that restore the class proportions and average 1."""

    examples: list
    labels: np.ndarray
    weights: np.ndarray


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the rows whose ``label`` is 0 or 1."""
    return labels.withColumn("label", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    example_col: Column | None = None,
) -> TrainingSample:
    """Draw a deterministic sample of the ``docs`` listed in ``labels`` (``doc_id``, ``label``).

    Classes are balanced as far as their sizes allow, so rare ones are well represented. Null ids
    and labels are ignored, and rows are deduplicated by text and label. Each example is the UTF-8
    text, unless ``example_col`` derives another value from the ``text`` column.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().orderBy(F.desc("count"), "label")
    class_sizes = dict(label_counts.take(limits.classes))
    if not class_sizes:
        return TrainingSample([], np.array([]), np.array([]))

    texts = docs.select("doc_id", "text")
    selected = stage(
        _apply_sample_limits(
            texts, _sample_ids(labels, class_sizes, limits.documents), limits
        )
    )
    rows = sorted(
        texts.join(F.broadcast(selected), "doc_id")
        # Use startswith: an equality would become a join key and hash every text in the corpus.
        .where(F.startswith(F.md5(text_bytes()), "digest"))
        .dropDuplicates(["place"])
        .select(
            "place",
            (text_bytes() if example_col is None else example_col).alias("example"),
            "label",
        )
        .collect()
    )
    sample_counts = Counter(row.label for row in rows)
    scale = len(rows) / max(1, sum(class_sizes[label] for label in sample_counts))
    weights = [
        scale * class_sizes[row.label] / sample_counts[row.label] for row in rows
    ]
    return TrainingSample(
        [row.example for row in rows],
        np.array([row.label for row in rows]),
        np.array(weights),
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _apply_sample_limits(
    texts: DataFrame, sampled_ids: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Rank the sampled texts within ``limits`` as ``place``, sorting only digests and sizes."""
    size = F.octet_length(text_bytes())
    sort_keys = ("first.turn", "label", "digest")
    window = Window.orderBy(*sort_keys)
    return (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .where(size <= limits.text_bytes // 8)
        .groupBy(F.md5(text_bytes()).alias("digest"), size.alias("size"), "label")
        .agg(F.min(F.struct("turn", "doc_id")).alias("first"))
        .orderBy(*sort_keys)
        .limit(limits.documents)
        .withColumns(
            {"place": F.row_number().over(window), "total": F.sum("size").over(window)}
        )
        .where(F.col("total") <= limits.text_bytes)
        .select("first.doc_id", "digest", "label", "place")
    )


def _sample_ids(labels: DataFrame, class_sizes: dict, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` labels ordered by ``turn``, a pseudo-random rank within a class."""
    class_size_map = F.create_map(
        *[F.lit(value) for entry in class_sizes.items() for value in entry]
    )
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    return (
        labels.withColumn("turn", uniform * F.try_element_at(class_size_map, "label"))
        .where(F.col("turn") < 2 * max_rows)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(max_rows)
    )
