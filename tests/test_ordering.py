import numpy as np
import pandas as pd
import pytest

from tidemark.operators.ordering import exact_median, with_rank, with_range_partition_id

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def figures() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    hot_key_values = np.concatenate([rng.normal(size=600).round(2), np.zeros(300)])
    groups = {
        "hot": hot_key_values,
        "odd": [3.0, 1.0, 2.0],
        "even": [4.0, 1.0, 2.0, 9.0],
        "one": [5.0],
    }
    rows = [(name, float(value)) for name, group in groups.items() for value in group]
    return pd.DataFrame(rows, columns=["name", "value"]).reset_index()


def test_range_partitions_split_hot_key_and_preserve_order(spark, figures):
    partitioned = with_range_partition_id(
        spark.createDataFrame(figures), ["name", "index"]
    ).toPandas()
    assert partitioned.sort_values(["name", "index"])["slice"].is_monotonic_increasing
    assert partitioned["slice"].value_counts().max() < len(figures) / 4


def test_rank_within_group_matches_pandas(spark, figures):
    ranked = with_rank(spark.createDataFrame(figures), "value", ["name"]).toPandas()
    expected = figures.groupby("name")["value"].rank(method="min") - 1
    assert ranked.sort_values("index")["rows_below"].tolist() == expected.tolist()


def test_global_rank_matches_pandas(spark, figures):
    ranked = with_rank(spark.createDataFrame(figures), "value").toPandas()
    expected = figures["value"].rank(method="min") - 1
    assert ranked.sort_values("index")["rows_below"].tolist() == expected.tolist()


def test_exact_median(spark, figures):
    medians = exact_median(spark.createDataFrame(figures), "value", ["name"])
    assert (
        dict(medians.collect()) == figures.groupby("name")["value"].median().to_dict()
    )
