import pytest
from pyspark.sql import functions as F

from tests.builders import to_sorted_tuples
from tests.work import recorded_work
from tidemark.sources import bloom_filters
from tidemark.sources.bloom_filters import BloomFilter

ROWS, KEYS = 1_000_000, 1_000


@pytest.mark.parametrize(
    ("max_words", "most_strays"),
    [(1 << 21, 100), (256, 10_000), (128, 100_000), (8, ROWS)],
)
def test_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(bloom_filters, "MAX_WORDS", max_words)
    df = spark.range(ROWS).withColumn("name", (F.col("id") % 7).cast("string"))
    is_key = F.col("id") < KEYS
    bloom = BloomFilter.of(df.where(is_key))
    true_positives, false_positives = (
        bloom.sift(df).agg(F.count_if(is_key), F.count_if(~is_key)).first()
    )
    assert true_positives == KEYS and false_positives <= most_strays
    assert bloom.words is None or bloom.words.count() <= max_words


def test_does_not_shuffle_filtered_rows_or_hot_key_duplicates(spark):
    keys_df = spark.range(ROWS).select(F.least("id", F.lit(9)).alias("id"))
    with recorded_work(spark) as metrics:
        assert 10 <= BloomFilter.of(keys_df).sift(spark.range(ROWS)).count() < 100
        assert metrics.rows_shuffled < 1_000


def test_null_keys_match_and_empty_filter_matches_nothing(spark):
    df = spark.createDataFrame(
        [(None, 1), ("", 2), ("a", 3), ("A", 4)], "name string, size int"
    )
    keys_df = df.where("size IN (1, 3)").select("name")
    assert to_sorted_tuples(BloomFilter.of(keys_df).sift(df)) == [(None, 1), ("a", 3)]
    assert BloomFilter.of(keys_df.limit(0)).sift(df).isEmpty()
