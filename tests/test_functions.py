"""Unit tests for column expressions using hand-picked values."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hailmark.functions import calendar, file_names, numbers, waits
from hailmark.functions.companies import company_name, company_number, company_of
from hailmark.months import month_range, shift_months
from hailmark.runtime import create_local_df
from hailmark.sources.schemas import TIMESTAMP, schema_of
from tests.support import collect_sorted_rows


@pytest.fixture
def value(spark):
    """Return a function that evaluates an expression on one row built from keyword arguments."""
    return (
        lambda expr, **columns: spark.range(1)
        .withColumns(columns)
        .select(expr)
        .first()[0]
    )


def at(timestamp):
    return calendar.wall_clock_literal(datetime.fromisoformat(timestamp))


@pytest.mark.parametrize(
    ("code", "company"),
    [
        ("HV0002", "Juno"),
        ("HV0003", "Uber"),
        ("HV0004", "Via"),
        ("HV0005", "Lyft"),
        ("hv0003", None),
        ("HV0003 ", None),
        (None, None),
    ],
)
def test_license_code_decoding_requires_exact_match(value, code, company):
    company_col = company_of("code")
    assert value(company_col, code=lit(code)) == company
    assert value(company_name(company_number(company_col)), code=lit(code)) == company


def test_round_to_minutes_rounds_half_away_from_zero(spark):
    seconds_df = spark.range(-4000, 4001)
    assert seconds_df.filter(
        waits.round_to_minutes("id") != F.round(col("id") / 60)
    ).isEmpty()


@pytest.mark.parametrize(
    ("requested", "on_scene", "seconds"),
    [
        ("2022-01-01 10:00:00.999999", "2022-01-01 10:00:01", 1),
        ("2022-01-01 10:00:00", "2022-01-01 10:00:00.999999", 0),
        ("2022-01-01 10:00:01", "2022-01-01 10:00:00.5", -1),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5", 1),
        ("2022-03-13 01:59:00", "2022-03-13 02:01:00", 120),
        ("2022-11-06 00:59:00", "2022-11-06 02:01:00", 3720),
    ],
)
def test_wait_seconds_truncates_timestamps_and_ignores_dst(
    value, requested, on_scene, seconds
):
    wait = value(
        waits.wait_seconds(), request_ts=at(requested), on_scene_ts=at(on_scene)
    )
    assert wait == seconds


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "Asia/Kathmandu"])
def test_calendar_ignores_session_time_zone(value, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    ts_skipped_in_apia = at("2011-12-30 23:45:10.5")
    value = partial(value, asked_at=ts_skipped_in_apia)
    day = calendar.date_of("asked_at")
    hour = calendar.hour_of("asked_at")
    assert value(day) == date(2011, 12, 30)
    assert value(calendar.at_hour(day, hour)) == datetime(2011, 12, 30, 23)
    assert value(calendar.week_start(day)) == date(2011, 12, 26)
    assert value(calendar.weekday(day)) == 5
    assert value(calendar.year_month_of(day)) == "201112"


def test_extracts_date_hour_and_month_around_midnight_across_years(spark):
    midnights = [
        datetime(year, 1, 1) for year in (2, 1000, 1583, 1969, 1970, 2024, 9999)
    ]
    timestamps = [
        ts + timedelta(seconds=s) for ts in midnights for s in (-1, -1e-6, 0, 3599.5)
    ]
    df = create_local_df(
        spark, ({"time": ts} for ts in timestamps), schema_of(time=TIMESTAMP)
    )
    day = calendar.date_of("time")
    assert collect_sorted_rows(
        df.select(day, calendar.hour_of("time"), calendar.year_month_of(day))
    ) == [(ts.date(), ts.hour, f"{ts.year:04d}{ts.month:02d}") for ts in timestamps]


def test_month_arithmetic_crosses_year_boundaries(value):
    assert value(calendar.following_month(lit("201912"))) == "202001"
    assert value(calendar.following_month(lit("098706"))) == "098707"
    assert month_range("202211", "202302") == ["202211", "202212", "202301", "202302"]
    assert shift_months({"202201", None}, -1) == {"202112"}
    with pytest.raises(ValueError, match="202213"):
        month_range("202201", "202213")


def test_published_percent_divides_before_multiplying(value):
    assert value(numbers.published_percent(lit(23), lit(160))) == 14.37
    assert value(numbers.percent(lit(1), lit(0))) is None


def test_exact_product_preserves_precision_for_large_counts(value):
    assert value(numbers.exact_product(lit(10**13 + 1), lit(10**13 - 1))) == 10**26 - 1


@pytest.mark.parametrize(
    ("link", "key", "month", "well_formed"),
    [
        (
            "https://h/a-b_c/hv_2019-02.parquet",
            "source/2019/hv_2019-02.parquet",
            "201902",
            True,
        ),
        (
            "https://h/hv-x_2024-03.parquet",
            "source/hv/hv-x_2024-03.parquet",
            "202403",
            False,
        ),
        ("rides_2024-13.parquet", "source/2024/rides_2024-13.parquet", "202413", False),
        ("https://h/", "source//", "", False),
        (None, None, None, False),
    ],
)
def test_links_are_routed_by_file_name(value, link, key, month, well_formed):
    file_name = file_names.file_name_of(lit(link))
    assert value(file_names.target_key(file_name)) == key
    assert value(file_names.file_month(file_name)) == month
    assert value(file_names.is_well_formed(file_name)) is well_formed
