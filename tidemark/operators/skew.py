"""Salted joins and group aggregates for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a positive bigint.
_NUM_SALTS = 63


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    The aggregates are combined map-side, then joined back on the group key and a salt hashed from
    ``salt_by``. They are replicated once per salt that the group uses: once for a single-row group,
    and for every salt for a hot key. Rows with a null in ``by`` get null aggregates.
    """
    salted = _with_salt(df, salt_by)
    return _join_replicated(
        salted, salted.groupBy(*by).agg(_salt_bitmask(), *aggregates), by, "left"
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or inner join on ``by``, salting ``df`` on ``salt_by`` to distribute hot keys."""
    salted = _with_salt(df, salt_by)
    groups = salted.groupBy(*by).agg(_salt_bitmask()).join(lookup, list(by))
    return _join_replicated(salted, groups, by, how)


def semi_join_salted(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``, salting hot keys."""
    return join_salted(df, keys_df.distinct(), keys_df.columns, df.columns, how="inner")


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.hash(*salt_by), _NUM_SALTS))


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def _join_replicated(
    salted: DataFrame, groups: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Replicate each group row per salt in its ``salts`` bitmask, then join on key and salt."""
    single_salt = F.when(
        F.bit_count("salts") == 1, F.array(F.bit_count(F.col("salts") - 1))
    )
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = single_salt.otherwise(
        F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    )
    replicated = groups.withColumn("salt", F.explode(used_salts))
    return salted.join(replicated, [*by, "salt"], how).drop("salt", "salts")
