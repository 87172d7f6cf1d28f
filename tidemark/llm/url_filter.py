"""URL allowlist and blocklist filtering by host and path rules, in pure Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. One range join matches each URL to rule hosts, and a second matches it to the
rule paths of those hosts. The cost scales with the number of URLs plus rules rather than their
product, even when both are skewed towards one host.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.prefix_join import with_matching_prefixes
from tidemark.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (``verdict``, ``host``, ``path``) rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best-matching ``rule`` and its ``verdict``.

    A row of ``rules`` (see ``create_url_rules``) matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. A
    null URL, or one without ``://``, has an empty host and path. Rules with a missing host or an
    unknown verdict are ignored, and a null rule path matches every path. All columns are shuffled,
    so drop large ones first.

    Every row, including duplicates, gets a verdict. Empty input gives empty output. Other columns
    are preserved unless they share a name with an output column.
    """
    rules = _normalize_rules(rules)
    host_prefixes = rules.select(_host_key("host").alias("prefix")).distinct()
    host_matches = with_matching_prefixes(
        pages, _host_key(url_host("url")), host_prefixes
    ).select(
        F.col("row").alias("page"),
        F.col("row_id").alias("page_number"),
        F.explode_outer("stack.prefix").alias("ruled_host"),
    )

    rule_name = F.concat("host", "path")
    lengths = F.length(rule_name).alias("length"), F.length("host").alias("host_length")
    rule_priority = F.struct(*lengths, rule_name.alias("name"), "verdict")
    path_prefixes = rules.select(
        _path_key(_host_key("host"), F.col("path")).alias("prefix"),
        rule_priority.alias("rule"),
    )
    join_key = _path_key(F.coalesce("ruled_host", F.lit("")), url_path("page.url"))
    best_matches = (
        with_matching_prefixes(host_matches, join_key, path_prefixes)
        .groupBy("row.page_number")
        .agg(
            F.first("row.page").alias("page"),
            F.max(F.array_max("stack.rule")).alias("rule"),
        )
    )
    page_with_verdict = (
        F.col("page")
        .withField("host", url_host("page.url"))
        .withField("path", url_path("page.url"))
        .withField("rule", F.col("rule.name"))
        .withField("verdict", F.coalesce("rule.verdict", F.lit(default)))
    )
    return best_matches.select(page_with_verdict.alias("page")).select("page.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path, with ``block`` taking precedence."""
    path = F.coalesce("path", F.lit(""))
    is_blocked = F.bool_or(F.col("verdict") == BLOCK)
    return (
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(ascii_lower("host").alias("host"), path.alias("path"))
        .agg(F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"))
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _host_key(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Build the path join key. Hosts contain no slash, so keys never prefix-match across hosts."""
    return F.concat(host_key, F.lit("/"), path)
