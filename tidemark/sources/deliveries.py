"""Parse and validate CSV deliveries from other desks against a declared layout.

Deliveries contain dirty data, so they are stored as raw line tables (``line_id``, ``file_id``,
``line_no``, ``line_text``) and each line is validated independently. Spark's CSV reader is too
permissive for this: it accepts ``12.5d``, ``NaN`` and padded fields as numbers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import with_group_aggregates
from tidemark.sources.layouts import CsvField, Layout
from tidemark.sources.parquet import stage

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "date": r"\A(?!0000)\d{4}-\d{2}-\d{2}\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "bigint": r"\A[+-]?\d++\z",
}

# Matches a quoted or unquoted field and its trailing comma. Quotes are escaped by doubling.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'

_MAX_BROADCAST_IDS = 2_000_000


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse all non-header lines, adding the layout's typed columns and validation results.

    ``readable`` is true if the field count is correct and each field is empty or parses as its
    type. ``reason`` is null for valid lines, otherwise ``bad_shape``, ``bad_date``,
    ``bad_number`` or ``empty_key``.
    """
    text_expressions = {
        _text(field): _unquote(f"get(fields, {position})")
        for position, field in enumerate(layout.fields)
    }
    df = _compute_once(lines_df.where("line_no > 1"), {"fields": _split("line_text")})
    df = _compute_once(df, text_expressions)
    df = _compute_once(df, {field.name: _cast_field(field) for field in layout.fields})

    bad_shape = f"array_size(fields) IS DISTINCT FROM {len(layout.fields)}"
    bad_date = _any_malformed(layout.fields_of("date"))
    bad_number = _any_malformed(layout.fields_of("double", "bigint"))
    overflows = _any_of(
        f"abs({field.name}) = double('inf')" for field in layout.fields_of("double")
    )
    reason = f"""
        CASE WHEN {bad_shape} THEN 'bad_shape'
             WHEN {bad_date} THEN 'bad_date'
             WHEN {bad_number} OR {overflows} THEN 'bad_number'
             WHEN {_any_of(f"{name} IS NULL" for name in layout.key)} THEN 'empty_key'
        END AS reason
    """
    readable = f"NOT ({bad_shape} OR {bad_date} OR {bad_number}) AS readable"
    return df.selectExpr(*lines_df.columns, *layout.columns, readable, reason)


def deduplicate_valid_lines(
    lines_df: DataFrame, layout: Layout, by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest delivered valid line for each layout key within each ``by`` group."""
    return deduplicate_parsed_lines(parse_lines(lines_df, layout), layout, by)


def validate_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``parse_lines`` output for storage, keeping the raw text only for invalid lines."""
    text_if_invalid = F.when(F.isnotnull("reason"), F.col("line_text"))
    return (
        parse_lines(lines_df, layout)
        .drop("readable")
        .withColumn("line_text", text_if_invalid)
    )


def deduplicate_parsed_lines(
    parsed_df: DataFrame, layout: Layout, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``deduplicate_valid_lines``, but for lines that are already parsed."""
    value_columns = [name for name in layout.columns if name not in layout.key]
    return (
        parsed_df.where(F.isnull("reason"))
        .groupBy(*by, *layout.key)
        .agg(
            F.min("line_id").alias("line_id"),
            *[F.min_by(name, "line_id").alias(name) for name in value_columns],
        )
        .select(*by, "line_id", *layout.columns)
    )


def load_rows(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse raw lines into valid, deduplicated rows with the layout's schema."""
    return deduplicate_valid_lines(lines_df, layout).drop("line_id")


def find_invalid_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that fail validation, each with its ``reason``."""
    return (
        parse_lines(lines_df, layout)
        .where(F.isnotnull("reason"))
        .select(*lines_df.columns, "reason")
    )


def find_rejected_lines(
    lines_df: DataFrame, validated_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the invalid and duplicate lines with their raw text and rejection ``reason``.

    Duplicates are detected from the typed keys in ``validated_df``, the ``validate_lines`` output.
    Their IDs are counted and, if few enough, broadcast to look up the raw text without a shuffle.
    """
    line_columns = ["line_id", "file_id", "line_no", "line_text"]
    valid_df = validated_df.where(F.isnull("reason"))
    first_line_id = F.when(F.count("*") > 1, F.min("line_id")).alias("first_line")
    annotated_df = with_group_aggregates(
        valid_df, layout.key, [first_line_id], salt_by=["line_id"]
    )
    duplicate_ids_df = stage(
        annotated_df.where(F.col("line_id") > F.col("first_line")).select("line_id")
    )
    if duplicate_ids_df.count() <= _MAX_BROADCAST_IDS:
        duplicate_ids_df = F.broadcast(duplicate_ids_df)
    duplicates_df = lines_df.join(duplicate_ids_df, "line_id", "left_semi").select(
        *line_columns, F.lit("repeated")
    )
    return (
        validated_df.where(F.isnotnull("reason"))
        .select(*line_columns, "reason")
        .union(duplicates_df)
    )


def find_unexpected_headers(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``file_id`` and ``header`` for files whose header is incorrect or missing (null)."""
    header = F.when(F.col("line_no") == 1, F.col("line_text")).alias("header")
    by_file = lines_df.select("file_id", header).distinct().groupBy("file_id")
    header_names = F.expr(
        f"transform({_split('header')}, field -> {_unquote('field')})"
    )
    is_expected = header_names.eqNullSafe(F.lit(layout.headers))
    return by_file.agg(F.max("header").alias("header")).where(~is_expected)


def _compute_once(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    With a plain projection, predicate pushdown would inline the expressions into later filters,
    splitting and parsing each line again for every condition.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _split(line: str) -> str:
    """Build SQL that splits a line into fields, keeping quotes. Malformed quoting yields null."""
    quoted = f"regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}', 1)"
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN array_join({quoted}, ',') = {line} THEN {quoted}
        END
    """


def _unquote(field: str) -> str:
    """Build SQL that unquotes a field. An empty field yields null."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') THEN replace({inner}, '""', '"')
             ELSE {field}
        END
    """


def _text(field: CsvField) -> str:
    return f"{field.name}_text"


def _cast_field(field: CsvField) -> str:
    text, data_type = _text(field), field.data_type
    if data_type == "string":
        return text
    return f"if({text} RLIKE r'{_TYPE_PATTERNS[data_type]}', try_cast({text} AS {data_type}), NULL)"


def _any_malformed(fields: Iterable[CsvField]) -> str:
    return _any_of(
        f"({_text(field)} IS NOT NULL AND {field.name} IS NULL)" for field in fields
    )


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions)
