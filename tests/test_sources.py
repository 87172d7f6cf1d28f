import datetime as dt
from dataclasses import replace

import pytest

from tests.builders import line_table, make_prices_df, to_sorted_tuples
from tidemark.sources import deliveries, text_lines
from tidemark.sources.layouts import PRICES
from tidemark.sources.tables import LINE_SCHEMA
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.upserts import UpsertTable

# Synthetic CSV lines, most deliberately malformed, mapped to their expected reject reason.
REJECT_REASON_CASES = {
    "2024-02-29,A,-4.1e-05": None,
    '"2024-02-29","A",""': None,
    "": "bad_shape",
    "2024-02-29,A,1,": "bad_shape",
    '2024-02-29,"A,1': "bad_shape",
    "2023-02-29,A,1": "bad_date",
    " 2024-02-29,A,1": "bad_date",
    "2024-02-29,A,12.5d": "bad_number",
    "2024-02-29,A,NaN": "bad_number",
    "2024-02-29,A,1e999": "bad_number",
    "2024-02-29,A,1\n": "bad_number",
    '2024-02-29,A,"1,204.50"': "bad_number",
    '2024-02-29,"",1': "empty_key",
    ",A,1": "empty_key",
}


def test_parse_lines_assigns_reject_reasons(spark):
    parsed = deliveries.parse_lines(
        line_table(spark, PRICES, list(REJECT_REASON_CASES)), PRICES
    )
    assert dict(to_sorted_tuples(parsed, "line_text", "reason")) == REJECT_REASON_CASES


def test_deduplication_keeps_first_valid_line_per_key_even_with_null_value(spark):
    lines = line_table(
        spark, PRICES, ["2024-01-02,A,x", "2024-01-02,A,"], ['"2024-01-02",A,.50']
    )
    loaded = deliveries.deduplicate_valid_lines(lines, PRICES)
    rejected = deliveries.find_rejected_lines(
        lines, deliveries.validate_lines(lines, PRICES), PRICES
    )
    assert to_sorted_tuples(loaded) == [(3, dt.date(2024, 1, 2), "A", None)]
    assert to_sorted_tuples(rejected, "line_id", "reason") == [
        (2, "bad_number"),
        (5, "repeated"),
    ]
    assert to_sorted_tuples(rejected, "line_text") == [
        ('"2024-01-02",A,.50',),
        ("2024-01-02,A,x",),
    ]


def test_mismatched_and_missing_headers_are_reported(spark):
    lines = [
        (1, 1, 1, '"Date","Ticker","Close_Price"'),
        (2, 2, 1, "Ticker,Date,Close_Price"),
        (3, 3, 2, "2024-01-02,A,1"),
    ]
    files = deliveries.find_unexpected_headers(
        spark.createDataFrame(lines, LINE_SCHEMA), PRICES
    )
    assert to_sorted_tuples(files) == [(2, "Ticker,Date,Close_Price"), (3, None)]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    files = {
        "b.csv": [f"line {number}" for number in range(500)],
        "a.csv": ["first", "", "third"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = to_sorted_tuples(text_lines.read_text_lines(session, str(tmp_path)))
    assert [row[1:] for row in lines] == [
        (file_id, line_no, text)
        for file_id, name in enumerate(sorted(files), start=1)
        for line_no, text in enumerate(files[name], start=1)
    ]


def test_create_tables_preserves_rows_unless_reset(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    warehouse.create_tables()
    assert warehouse.replace(PRICES.table, make_prices_df(spark, A=[1, 2, 3])) == 3
    assert warehouse.replace(PRICES.table, make_prices_df(spark, B=[1])) == 1
    warehouse.create_tables()
    assert to_sorted_tuples(warehouse.read(PRICES.table), "ticker") == [("B",)]
    warehouse.create_tables(reset=True)
    assert warehouse.read(PRICES.table).count() == 0


def test_database_name_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "two words")


class TestUpsertTable:
    SCHEMA = "name string, revision int, amount int"

    @pytest.fixture
    def table(self, spark, tmp_path) -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), self.SCHEMA, ["name"])

    def rows(self, table, *rows):
        return table.spark.createDataFrame(rows, self.SCHEMA)

    def test_new_table_is_empty(self, table):
        assert table.latest_version() is None and table.read().count() == 0

    def test_upsert_keeps_latest_version_per_key(self, table):
        table.start_from(self.rows(table, ("a", 9, 1), ("b", 9, 1)))
        table.upsert(1, self.rows(table, ("b", 0, None), ("c", 0, 2)))
        assert to_sorted_tuples(table.read(), "name", "amount") == [
            ("a", 1),
            ("b", None),
            ("c", 2),
        ]

    def test_precedence_columns_override_version_order(self, table):
        table = replace(table, precedence=["revision"])
        table.start_from(self.rows(table, ("a", 5, 1), ("b", None, 1)))
        table.upsert(1, self.rows(table, ("a", 4, 2), ("b", 4, 2)))
        assert to_sorted_tuples(table.read(), "name", "amount") == [("a", 1), ("b", 2)]

    def test_table_without_key_is_append_only(self, table):
        table = replace(table, key=(), parts_per_merge=2)
        for version in (1, 2, 3):
            table.upsert(version, self.rows(table, ("a", 0, 1)))
        assert table.read().count() == table.read_touched(3, ["name"]).count() == 3

    def test_writes_are_idempotent_per_version(self, table):
        table.upsert(1, self.rows(table, ("a", 0, 1)))
        table.upsert(1, self.rows(table, ("a", 0, 2)))
        table.start_from(self.rows(table, ("z", 0, 0)))
        assert (
            to_sorted_tuples(table.changes(1))
            == to_sorted_tuples(table.read())
            == [("a", 0, 1)]
        )

    def test_uncommitted_version_is_ignored_then_overwritten(self, table):
        table.start_from(self.rows(table, ("a", 0, 1)))
        self.rows(table, ("half", 0, 0)).write.parquet(f"{table.path}/versions-1-1")
        assert table.latest_version() == 0 and table.read().count() == 1
        table.upsert(1, self.rows(table, ("b", 0, 2)))
        assert to_sorted_tuples(table.read(), "name") == [("a",), ("b",)]

    def test_tiered_compaction_never_rewrites_initial_snapshot(self, table):
        table = replace(table, parts_per_merge=2)
        table.start_from(self.rows(table, ("a", 0, 0), ("z", 0, 0)))
        for version, name in enumerate("abacb", start=1):
            table.upsert(version, self.rows(table, (name, 0, version)))
        assert to_sorted_tuples(table.read(), "name", "amount") == [
            ("a", 3),
            ("b", 5),
            ("c", 4),
            ("z", 0),
        ]
        folders = {path.split("/")[-2] for path in table.read().inputFiles()}
        assert folders == {"versions-0-0", "versions-1-4", "versions-5-5"}

    @pytest.mark.parametrize("gather", [False, True])
    def test_read_touched_prunes_unaffected_partitions(self, spark, tmp_path, gather):
        options = {"partition": "trunc(trade_date, 'month')", "parts_per_merge": 2}
        table = UpsertTable(spark, str(tmp_path), PRICES.schema, PRICES.key, **options)
        table.upsert(1, make_prices_df(spark, A=[1, 2, 3, 4]))
        table.upsert(2, make_prices_df(spark, B=[4, 5, 6, 7]))
        table.upsert(3, make_prices_df(spark, A=[..., 7]))
        affected_df = table.read_touched(3, ["trade_date"], gather)
        assert to_sorted_tuples(affected_df, "ticker", "close_price") == [
            ("A", 7),
            ("B", 5),
        ]
        assert {path.split("/")[-2] for path in affected_df.inputFiles()} == {
            "slot=2022-12-01"
        }
        assert table.read().count() == 8
