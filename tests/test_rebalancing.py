import random
from collections import deque
from fractions import Fraction

import pytest

from tests.builders import day, make_portfolios_df, make_prices_df, to_sorted_tuples
from tidemark.operators import membership
from tidemark.plans.backtest import backtest_rebalancing


def rebalance_reference(series: dict[str, list]) -> list[tuple]:
    """Compute the expected report for one portfolio using FIFO lots and exact fractions."""
    lots = {ticker: deque() for ticker in series}
    rebalanced_months = set()
    report = []
    for day_offset, closes in enumerate(zip(*series.values())):
        if not all(closes) or day(day_offset).replace(day=1) in rebalanced_months:
            continue
        rebalanced_months.add(day(day_offset).replace(day=1))
        positions = [sum(units for units, _ in queue) for queue in lots.values()]
        value = sum(
            units * close for units, close in zip(positions, closes)
        ) or Fraction(10_000)
        proceeds = realized_gain = 0
        for queue, units, close in zip(lots.values(), positions, closes):
            if (excess_units := units - value / len(lots) / close) < 0:
                queue.append((-excess_units, close))
            while excess_units > 0:
                lot_units, unit_cost = queue.popleft()
                units_sold = min(lot_units, excess_units)
                queue.extendleft(
                    [(lot_units - units_sold, unit_cost)]
                    if lot_units > units_sold
                    else []
                )
                excess_units = excess_units - units_sold
                proceeds = proceeds + units_sold * close
                realized_gain += units_sold * (close - unit_cost)
        cost_basis = sum(
            units * unit_cost for queue in lots.values() for units, unit_cost in queue
        )
        report.append(
            (
                day(day_offset),
                *map(float, (value, proceeds / value, realized_gain, cost_basis)),
            )
        )
    return report


@pytest.mark.parametrize("members_per_part", [256, 1])
def test_backtest_matches_fifo_reference_implementation(
    spark, tmp_path, monkeypatch, members_per_part
):
    monkeypatch.setattr(membership, "MEMBERS_PER_PART", members_per_part)
    rng = random.Random(members_per_part)
    series = {ticker: rng.choices([None, 0, *range(5, 15)], k=500) for ticker in "ABCD"}
    portfolios_df = make_portfolios_df(
        spark, ([*series, "A", None, "UNKNOWN", "NEGATIVE"], None, None)
    )
    report = backtest_rebalancing(
        portfolios_df, make_prices_df(spark, **series, NEGATIVE=[-1]), str(tmp_path)
    )
    for (_, date, *metrics), expected in zip(
        to_sorted_tuples(report), rebalance_reference(series), strict=True
    ):
        assert date == expected[0] and metrics == pytest.approx(
            expected[1:], abs=5.1e-5
        )


def test_backtest_writes_all_trades_and_overwrites_on_rerun(spark, tmp_path):
    prices = make_prices_df(
        spark, A=[1, 10, 7, 30], B=[None, 50, 7, 50], WILD=[3, 3, 3, 1e15]
    )
    portfolios_df = make_portfolios_df(
        spark, (["A", "B"], None, None), (["WILD"], None, None), ([], None, None)
    )
    backtest_rebalancing(portfolios_df, make_prices_df(spark, A=[1]), str(tmp_path))
    assert to_sorted_tuples(
        backtest_rebalancing(portfolios_df, prices, str(tmp_path))
    ) == [
        (1, day(1), 10_000, 0, 0, 10_000),
        (1, day(3), 20_000, 0.25, 3333.3333, pytest.approx(40_000 / 3)),
        (2, day(0), 10_000, 0, 0, 10_000),
        (2, day(3), pytest.approx(1e19 / 3), 0, 0, 10_000),
    ]
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "trades"))) == [
        (1, day(1), "A", "buy", 500, 10),
        (1, day(1), "B", "buy", 100, 50),
        (1, day(3), "A", "sell", pytest.approx(500 / 3), 30),
        (1, day(3), "B", "buy", 100, 50),
        (2, day(0), "WILD", "buy", pytest.approx(10_000 / 3), 3),
    ]
