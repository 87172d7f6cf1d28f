import pytest

from tests.builders import (
    day,
    make_line_rows,
    make_quote,
    make_series_rows,
    to_sorted_tuples,
    write_table,
)
from tidemark.cli import main
from tidemark.sources.layouts import PRICES, RETURNS, SUMMARY

pytestmark = pytest.mark.usefixtures("spark")

# Each entry is (command with extra arguments, path it must create in the output directory).
COMMANDS = [
    ("prepare --tickers AAA --start 2024-11-01 --end 2025-01-01", "stock_summary.csv"),
    ("convert", "stock_returns.csv"),
    ("load --database loaded_by_command", "rejected/stock_prices"),
    ("screen", "quotes/status=quarantined"),
    ("analyse", "exports/correlation_matrix.csv"),
    ("build-sql", "worst_drawdown"),
    ("refresh --stage prepare", "files/stock_prices.csv"),
    ("adjust", "stock_prices"),
    ("maintain", "reports/summary.csv"),
    ("maintain --stage start", "stock_returns/period=2025-01-01"),
    ("sheets AAA A.B", "daily_returns.csv"),
    ("store --period year --buckets 2", "stock_returns/period=2025-01-01"),
    ("merge --delivery 7", "merge_journal/period=2025-01-01"),
    ("update", "results/daily_results/period=2025-01-01"),
    ("publish", "slot-0/drawdown.csv"),
    ("correlate", "slot-0/tiles"),
    ("backtest", "trades"),
    ("dashboard", "report_kpi"),
    ("portfolios", "series"),
    ("report --run-date 2025-04-01", "daily_returns"),
    ("follow alerts", "alerts/versions-1-1"),
    ("follow deliveries", "matched/versions-1-1"),
    ("follow months", "months/versions-1-1"),
    ("query risk.worst_drawdown", "risk.worst_drawdown"),
]


def test_jobs_run_end_to_end_on_shared_warehouse(spark, tmp_path, capsys):
    initial, incremental, tables, out = (
        tmp_path / name for name in ("first", "later", "tables", "out")
    )
    write_table(
        initial,
        "price_csv",
        make_line_rows(PRICES, ["2022-12-28,A,10", "2022-12-29,A,11"]),
    )
    write_table(initial, "return_csv", make_line_rows(RETURNS, ["2022-12-28,A,0.5"]))
    write_table(initial, "summary_csv", make_line_rows(SUMMARY, []))
    write_table(incremental, "price_csv", make_line_rows(PRICES, ["2022-12-30,A,15"]))
    write_table(
        incremental,
        "quote_feed",
        [make_quote(1, "A", day(1), 20), make_quote(2, "A", day(3), 5)],
    )
    (tmp_path / "both.sql").write_text(
        "SELECT sum(close_price) AS closes, min_by(daily_return, trade_date) AS delivered, "
        "count(daily_return) AS returns FROM stock_prices NATURAL LEFT JOIN stock_returns"
    )
    for argv in [
        ("load", initial, tables),
        ("append", incremental, tables),
        ("merge", incremental, tables),
        ("compact", tables),
        ("dashboard", tables, out),
        ("query", tables, out, "risk.worst_drawdown"),
        ("export-sql", tables, out, tmp_path / "both.sql"),
        ("open", tables, "SELECT min(drawdown) FROM vw_drawdown"),
        ("look-up", tables, "--dates", day(3)),
        ("sql", tables, "FROM moving_average(:days)", "--parameters", '{"days": 2}'),
    ]:
        main(list(map(str, argv)))

    drawdowns = to_sorted_tuples(
        spark.read.parquet(str(out / "drawdown")), "trade_date", "drawdown"
    )
    assert [drawdown for _, drawdown in drawdowns] == [0, 0, -0.25, -0.75]
    assert to_sorted_tuples(spark.read.parquet(str(out / "risk.worst_drawdown"))) == [
        ("A", -0.75, day(3))
    ]
    assert to_sorted_tuples(spark.read.csv(str(out / "both.csv"), header=True)) == [
        ("50.0", "0.5", "4")
    ]
    stdout = capsys.readouterr().out
    assert "|-0.75" in stdout and "|-0.666667" in stdout and "|17.5" in stdout


def test_repartitions_and_restates_warehouse(spark, tmp_path, capsys):
    initial, restated, tables = (
        tmp_path / name for name in ("first", "fresh", "tables")
    )
    write_table(initial, "stock_prices", make_series_rows({"A": [1, 9, 2]}))
    write_table(restated, "stock_prices", make_series_rows({"A": [1, ..., 2]}))
    for argv in [
        ("store", initial, tables),
        ("recut", tables, "--period", "year"),
        ("restate", restated, tables, "2023-01-05T22:00"),
    ]:
        main(list(map(str, argv)))
    returns = spark.read.parquet(str(tables / "stock_returns/period=2022-01-01"))
    assert to_sorted_tuples(returns, "daily_return") == [(None,), (0,), (1,)]
    assert "withdrawn" in capsys.readouterr().out


def test_rejects_unknown_query_during_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        main(["query", "in", "out", "no.such_query"])
    assert "invalid choice" in capsys.readouterr().err
