"""Results remain complete when an executor and all its data are lost in the middle of a job."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tidemark.queries import reports, risk

pytestmark = pytest.mark.usefixtures("many_slices")


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks to simulate losing the only executor."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (risk.risk_adjusted_ranking, risk.RISK_ADJUSTED_RANKING_SQL),
        (reports.market_years, reports.MARKET_YEARS_SQL),
    ],
    ids=["ranks", "medians"],
)
def test_materialized_partitions_survive_executor_loss(
    spark, market_dir, query, statement
):
    result = query(spark, market_dir)
    simulate_executor_loss(spark)
    assert_same_rows(result, run_sql(market_dir, statement))
