import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import to_sorted_records, table
from tidemark.llm import queries
from tidemark.llm.prefix_join import with_matching_prefixes
from tidemark.llm.url_filter import create_url_rules, with_url_verdict

# Synthetic URL -> expected (host, path, matched rule, is allowed).
URL_CASES = {
    "https://WWW.Example.com/en/a?x=/#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        1,
    ),
    "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/", 0),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", 1),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", 1),
    "http://example.com?/en/": ("example.com", "", None, 1),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, 1),
    "a/b://É.net/fr/\U0010ffff\n://c": ("É.net", "/fr/\U0010ffff\n://c", "net/fr/", 0),
    "://net/es/" + "x" * 100_000: ("net", "/es/" + "x" * 100_000, "net/es/", 0),
    "example.com/en/": ("", "", None, 1),
    "": ("", "", None, 1),
    None: ("", "", None, 1),
}


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def collect_verdicts(df) -> list[tuple]:
    rows = to_sorted_records(df, "page_id")
    return [
        (row["host"], row["path"], row["rule"], row["verdict"] == "allow")
        for row in rows
    ]


def test_verdicts_match_expected_values_without_python_udfs(spark):
    result_df = with_url_verdict(
        pages(spark, URL_CASES), create_url_rules(spark, queries.URL_RULES)
    )
    assert collect_verdicts(result_df) == list(URL_CASES.values())
    assert not any(
        keyword in corpora.get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Nested")
    )


def test_verdicts_match_reference_sql(spark, corpus_dir):
    expected = corpora.run_sql(corpus_dir, queries.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, corpus_dir), expected)


@pytest.mark.usefixtures("many_slices")
def test_nested_and_tied_rules_match_brute_force_across_partitions(spark):
    rng = random.Random(2)

    def generate_url_parts() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("x/", k=rng.randint(0, 6)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(400)
    ]
    url_parts = [generate_url_parts() for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule_name = max(matching_rules, default=("block", None))
        expected.append((host, path, rule_name, verdict == "allow"))

    urls_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    rules_df = table(spark, "verdict string, host string, path string", rules)
    assert (
        collect_verdicts(with_url_verdict(urls_df, rules_df, default="block"))
        == expected
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "row", ["id", "0 AS id"], ids=["distinct_rows", "one_repeated_row"]
)
def test_skewed_join_key_is_split_across_partitions(spark, row):
    prefixes_df = table(spark, "prefix string", [("h",), ("hot",), ("hotter",)])
    keys_df = spark.range(8_000, numPartitions=8).selectExpr(row)
    matched_df = with_matching_prefixes(keys_df, F.lit("hot"), prefixes_df)
    result_pdf = (
        matched_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        result_pdf["stack"].map(len).eq(2).all()
        and result_pdf.row_id.nunique() == 8_000
    )
    assert result_pdf.task.value_counts(normalize=True).max() < 0.6


def test_handles_malformed_rules_duplicate_rows_and_conflicting_columns(spark):
    rules = [
        ("block", "A.test", None),
        ("block", None, "/"),
        (None, "test", "/"),
        ("?", "b", ""),
    ]
    rows = [(None, "x://a.test", "old")] * 2 + [(1, "x://b.test/", "old")]
    urls_df = corpora.with_conflicting_columns(
        table(spark, "page_id long, url string, Verdict string", rows)
    )
    result_df = with_url_verdict(urls_df, create_url_rules(spark, rules))
    assert (
        collect_verdicts(result_df)
        == [("b.test", "/", None, True)] + [("a.test", "", "a.test", False)] * 2
    )
    assert all(
        result_df.first()[name] == name
        for name in corpora.CONFLICTING_COLUMN_NAMES[-2:]
    )
    assert len(result_df.columns) == len(urls_df.columns) + 3


def test_handles_empty_rules_and_empty_input(spark):
    result_df = with_url_verdict(pages(spark, ["x://a/b"]), create_url_rules(spark, []))
    assert collect_verdicts(result_df) == [("a", "/b", None, True)]
    assert (
        collect_verdicts(
            with_url_verdict(
                pages(spark, []), create_url_rules(spark, queries.URL_RULES)
            )
        )
        == []
    )
