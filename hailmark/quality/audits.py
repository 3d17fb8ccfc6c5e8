"""Data profiling for the delivered files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lead,
    size,
    when,
)

from hailmark.functions.calendar import month_number, year_month_of
from hailmark.functions.companies import company_of
from hailmark.functions.file_names import file_month, is_well_formed
from hailmark.functions.numbers import percent
from hailmark.quality.validation import filter_to_file_months, get_file_months
from hailmark.runtime import truncate_lineage
from hailmark.trips import count_trips, filter_not_null

_NULL_CHECK_COLUMNS = {
    "no_request": "request_ts",
    "no_on_scene": "on_scene_ts",
    "no_pu_id": "pu_id",
    "no_do_id": "do_id",
}


def summarize_licenses(trips: DataFrame) -> DataFrame:
    """Return the company, trip and base counts, and first and last month per raw licence code."""
    license_code = col("hvfhs_license_num").alias("license")
    by_base = trips.groupBy(license_code, "dispatching_base_num").agg(
        count("*").alias("trips"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )
    return by_base.groupBy("license").agg(
        company_of("license").alias("company"),
        F.sum("trips").alias("trips"),
        count("dispatching_base_num").alias("bases"),
        year_month_of(F.min("first_date")).alias("first_month"),
        year_month_of(F.max("last_date")).alias("last_month"),
    )


def profile_files(trips: DataFrame) -> DataFrame:
    """Count each file's nulls and its rows before, in and after the month in its file name."""
    by_month = trips.groupBy("file_name", "year_month").agg(
        count("*").alias("trips"),
        *(
            count_if(isnull(column)).alias(name)
            for name, column in _NULL_CHECK_COLUMNS.items()
        ),
        F.min("request_ts").alias("first_request"),
        F.max("request_ts").alias("last_request"),
    )

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("trips")).otherwise(0))

    month = col("year_month")
    return by_month.groupBy("file_name").agg(
        file_month().alias("file_month"),
        F.sum("trips").alias("trips"),
        sum_trips_if(month < file_month()).alias("earlier_month"),
        sum_trips_if(month == file_month()).alias("own_month"),
        sum_trips_if(month > file_month()).alias("later_month"),
        *(F.sum(name).alias(name) for name in _NULL_CHECK_COLUMNS),
        F.min("first_request").alias("first_request"),
        F.max("last_request").alias("last_request"),
    )


def completeness_by_delay(trips: DataFrame) -> DataFrame:
    """Return each month's cumulative completeness by delivery delay (`delay_months`).

    Shows how long late-arriving data keeps changing a published month. Only files with a valid
    month in their name are counted; a negative delay indicates a source clock that ran ahead.
    """
    counts = count_trips(filter_not_null(trips, "trip_date"), "year_month", "file_name")
    delay = when(is_well_formed(), month_number(file_month()) - month_number()).cast(
        "int"
    )
    # Count files with malformed names as zero, since a filter would be pushed down to every trip.
    trip_count = F.sum(when(is_well_formed(), col("trips")).otherwise(0))
    delays = counts.groupBy("year_month", delay.alias("delay_months")).agg(
        trip_count.alias("trips")
    )
    month_window = Window.partitionBy("year_month")
    running_total = F.sum("trips").over(month_window.orderBy("delay_months"))
    return delays.filter(col("trips") > 0).withColumn(
        "complete_pct", percent(running_total, F.sum("trips").over(month_window))
    )


def column_coverage(raw: DataFrame) -> DataFrame:
    """Report, per raw file, the coverage of the columns affected by schema drift."""
    has_both_zones = isnotnull("pulocationid") & isnotnull("dolocationid")
    return raw.groupBy("file_name").agg(
        count("*").alias("trips"),
        count("on_scene_datetime").alias("with_on_scene"),
        count_if(has_both_zones).alias("with_zones"),
        count_distinct("pulocationid").alias("pu_zones"),
        F.max("dolocationid").alias("max_do_id"),
    )


def find_company_gaps(trips: DataFrame) -> DataFrame:
    """Find ranges of consecutive delivered months where a previously active company has no trips.

    A company missing from a file silently inflates all other market shares. A range is a 'gap' if
    the company reappears and 'stopped' otherwise. Only months found in file names are considered,
    so bad timestamps and files not yet delivered do not produce false gaps.
    """
    counts = truncate_lineage(count_trips(trips, "file_name", "company", "year_month"))
    # The list size is bounded by the number of calendar months.
    file_months = get_file_months(counts).select(array_sort(collect_list("year_month")))
    active_months = (
        filter_not_null(filter_to_file_months(counts), "company")
        .groupBy("company", "year_month")
        .agg(F.sum("trips").alias("trips_before"))
    )
    company_window = Window.partitionBy("company").orderBy("year_month")
    with_next_active = active_months.withColumns(
        {
            "back_in": lead("year_month").over(company_window),
            "trips_after": lead("trips_before").over(company_window),
        }
    ).withColumn("delivered", file_months.scalar())
    has_stopped = isnull("back_in")
    missing_months = F.filter(
        "delivered",
        lambda month: (month > col("year_month"))
        & (has_stopped | (month < col("back_in"))),
    )
    gaps = with_next_active.withColumn("missed", missing_months).select(
        "company",
        array_min("missed").alias("first_month"),
        array_max("missed").alias("last_month"),
        size("missed").alias("months"),
        when(has_stopped, "stopped").otherwise("gap").alias("kind"),
        "trips_before",
        "trips_after",
    )
    return gaps.filter(col("months") > 0)
