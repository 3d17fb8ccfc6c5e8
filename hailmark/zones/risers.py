"""Zone rank changes. All functions take `popularity.zone_ranking` output, computed or stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    desc,
    get,
    transform,
)

from hailmark.functions.calendar import month_number
from hailmark.functions.numbers import integer_divide
from hailmark.operators.periods import with_streak_id
from hailmark.operators.ranking import top_k
from hailmark.trips import filter_not_null


def top_rank_gains(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` zones with the largest rank gains in each month."""
    rank_gains = ranking.filter(col("rank_var") > 0)
    return top_k(rank_gains, ["year_month"], [desc("rank_var"), "pu_id"], k).select(
        "year_month", "pos", "pu_id", "trips", "rank", "prev_rank", "rank_var"
    )


def find_significant_rank_gains(
    ranking: DataFrame, band_width: int = 10, factor: int = 2
) -> DataFrame:
    """Return rank gains above `factor` times the mean absolute rank change in their rank band.

    A few trips can move a low-ranked zone by many positions, so each gain is compared with
    the volatility of similarly ranked zones.
    """
    band_window = Window.partitionBy("band")
    rank_changes = (
        filter_not_null(ranking, "rank_var")
        .withColumn(
            "band", (integer_divide(col("rank") - 1, band_width) + 1).cast("int")
        )
        .withColumn("moves", count("*").over(band_window))
        .withColumn("movement", F.sum(F.abs("rank_var")).over(band_window))
    )
    volatility = (col("movement") / col("moves")).alias("band_volatility")
    return rank_changes.filter(
        col("rank_var") * col("moves") > factor * col("movement")
    ).select("year_month", "pu_id", "trips", "rank", "rank_var", "band", volatility)


def measure_rank_retention(ranking: DataFrame) -> DataFrame:
    """For each rank gain, return the next month's rank and how many months a gain was retained.

    Counting stops at the first month with no trips or a rank no better than before the gain.
    """
    following_months_window = (
        Window.partitionBy("pu_id", "streak")
        .orderBy("year_month")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    rank_gains = (
        with_streak_id(
            filter_not_null(ranking, "year_month", "pu_id"), ["pu_id"], month_number()
        )
        .withColumn("later_ranks", collect_list("rank").over(following_months_window))
        .filter(col("rank_var") > 0)
    )
    gain_lost_flags = transform("later_ranks", lambda rank: rank >= col("prev_rank"))
    first_loss_position = array_position(array_append(gain_lost_flags, True), True)
    return rank_gains.select(
        "year_month",
        "pu_id",
        "rank",
        "prev_rank",
        get("later_ranks", 0).alias("next_rank"),
        (first_loss_position - 1).cast("int").alias("months_held"),
    )


def find_top_rank_streaks(ranking: DataFrame, worst_rank: int = 10) -> DataFrame:
    """Return streaks of consecutive months in which a zone ranked `worst_rank` or better."""
    top_ranked = filter_not_null(ranking, "year_month", "pu_id").filter(
        col("rank") <= worst_rank
    )
    return (
        with_streak_id(top_ranked, ["pu_id"], month_number())
        .groupBy("pu_id", "streak")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
        .drop("streak")
    )
