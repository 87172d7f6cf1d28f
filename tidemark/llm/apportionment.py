"""Proportional seat apportionment by the Sainte-Laguë method, in pure Spark SQL.

Each seat goes to the party with the highest quotient: its votes divided by 1, 3, 5, ... for its
first, second, third seat. Ties go to the lowest key, and a party with no votes gets no seats.

With ``n`` parties, the last winning quotient corresponds to an exact proportional share of a seat
total within ``n / 2`` of the actual total. Seats below that range are guaranteed, and only the few
per party within it are ranked, so the cost does not grow with the number of seats.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_rank


def apportion(parties_df: DataFrame, key: str, total_seats: int) -> DataFrame:
    """Allocate ``total_seats`` among any number of parties, replacing ``votes`` with ``seats``."""
    total_votes, party_count = parties_df.agg(F.sum("votes"), F.count("*")).first()
    bounds_df = _with_seat_bounds(
        parties_df, F.lit(total_votes), F.lit(party_count), F.lit(total_seats)
    )
    remaining_seats = total_seats - (bounds_df.agg(F.sum("certain")).first()[0] or 0)
    ranked_df = with_rank(_explode_contested_seats(bounds_df, key), "claim")
    return _count_seats(
        ranked_df,
        parties_df.drop("votes").columns,
        F.col("rows_below") < remaining_seats,
    )


def apportion_by_group(parties_df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Apply ``apportion`` to many groups of bounded size, each with its seat total in ``house``."""
    group_window = Window.partitionBy(*by)
    total_seats = F.col("house")
    total_votes, party_count = (
        agg.over(group_window) for agg in (F.sum("votes"), F.count("*"))
    )
    bounds_df = _with_seat_bounds(parties_df, total_votes, party_count, total_seats)
    bounds_df = bounds_df.withColumn(
        "open_seats", total_seats - F.sum("certain").over(group_window)
    )
    rank = F.row_number().over(group_window.orderBy("claim"))
    ranked_df = _explode_contested_seats(bounds_df, key).withColumn("place", rank)
    party_cols = parties_df.drop("votes", "house").columns
    return _count_seats(ranked_df, party_cols, F.col("place") <= F.col("open_seats"))


def _with_seat_bounds(
    parties_df: DataFrame, total_votes: Column, party_count: Column, total_seats: Column
) -> DataFrame:
    vote_share = F.coalesce(F.try_divide("votes", total_votes), F.lit(0.0))
    return parties_df.withColumns(
        {
            "certain": F.greatest(
                F.floor(vote_share * (total_seats - party_count / 2)), F.lit(0)
            ),
            "possible": F.floor(vote_share * (total_seats + party_count / 2)) + 1,
        }
    )


def _explode_contested_seats(bounds_df: DataFrame, key: str) -> DataFrame:
    """Emit a row per contested seat, at least one per party. The lowest ``claim`` wins first."""
    seats_df = bounds_df.withColumn(
        "seat", F.explode(F.sequence(F.col("certain") + 1, "possible"))
    )
    quotient = F.col("votes") / (2 * F.col("seat") - 1)
    return seats_df.withColumn("claim", F.struct((-quotient).alias("weakness"), key))


def _count_seats(
    ranked_df: DataFrame, party_cols: Sequence[str], is_won: Column
) -> DataFrame:
    seats_won = F.count_if(is_won & (F.col("votes") > 0))
    return ranked_df.groupBy(*party_cols).agg(
        (F.max("certain") + seats_won).alias("seats")
    )
