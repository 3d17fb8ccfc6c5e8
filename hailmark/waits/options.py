"""Match rates and wait times for shared and wheelchair-accessible ride requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, when

from hailmark.functions.columns import named_struct
from hailmark.functions.numbers import percent
from hailmark.functions.waits import wait_seconds
from hailmark.trips import filter_not_null

# Maps each ride option to its (requested, matched) flag columns.
RIDE_OPTIONS = {
    "shared": ("shared_request_flag", "shared_match_flag"),
    "wheelchair": ("wav_request_flag", "wav_match_flag"),
}


def summarize_ride_options(trips: DataFrame) -> DataFrame:
    """Compute the match rate and extra wait time per company, month and requested ride option.

    `extra_wait_sec` is the mean wait of riders who requested the option minus that of the company's
    other riders. A flag is treated as set only if it is exactly 'Y'.
    """
    metrics = array(
        *(_option_metrics(option, *flags) for option, flags in RIDE_OPTIONS.items())
    )
    return (
        filter_not_null(trips, "request_ts")
        .withColumn("wait_sec", wait_seconds())
        .groupBy("company", "year_month")
        .agg(metrics.alias("options"))
        .select("company", "year_month", inline("options"))
        .filter(col("requested") > 0)
    )


def _option_metrics(option: str, request_flag: str, match_flag: str) -> Column:
    is_requested, is_matched = (
        col(flag).eqNullSafe("Y") for flag in (request_flag, match_flag)
    )
    request_count = count_if(is_requested)
    match_count = count_if(is_requested & is_matched)
    option_wait, other_wait = (
        avg(when(cond, col("wait_sec"))) for cond in (is_requested, ~is_requested)
    )
    return named_struct(
        ride_option=lit(option),
        requested=request_count,
        matched=match_count,
        match_pct=percent(match_count, request_count),
        avg_wait_sec=option_wait,
        extra_wait_sec=option_wait - other_wait,
    )
