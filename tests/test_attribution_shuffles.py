"""Attribution aggregates each lot's daily rows in the task that unpacks them, before shuffling."""

from tests.builders import generate_random_walks, make_series_rows, write_table
from tests.comparison import assert_same_rows, run_sql
from tests.work import recorded_work
from tidemark.queries import holdings


def test_attribution_does_not_shuffle_daily_lot_rows(spark, tmp_path):
    walks = generate_random_walks(20, 100)
    portfolio_ids = range(20)
    lots = [
        (pid, ticker, 3.0 + pid, None, None)
        for pid in portfolio_ids
        for ticker in walks
    ]
    write_table(tmp_path, "stock_prices", make_series_rows(walks))
    write_table(
        tmp_path, "portfolios", [(pid, None, [], None, None) for pid in portfolio_ids]
    )
    write_table(
        tmp_path, "holdings", [(lot_id, *lot) for lot_id, lot in enumerate(lots)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with recorded_work(session) as metrics:
        actual = holdings.monthly_attribution(session, str(tmp_path)).toArrow()
        assert metrics.rows_shuffled < len(lots) * 100 / 2
    assert_same_rows(actual, run_sql(str(tmp_path), holdings.MONTHLY_ATTRIBUTION_SQL))
