from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfkin.functions import times, vectors
from tests.comparison import collect_sorted_rows
from tests.conftest import session_settings


def values(spark, *expressions):
    return collect_sorted_rows(
        spark.range(1).select(
            [expr.alias(f"c{i}") for i, expr in enumerate(expressions)]
        )
    )[0]


def timestamp_literal(timestamp):
    return F.lit(times.to_datetime(timestamp))


@pytest.fixture(params=["UTC", "Pacific/Chatham"])
def any_zone(spark, request):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_invoice_timestamps_are_parsed_strictly(spark, any_zone):
    valid_cases = {
        "12/1/10 8:26": (2010, 12, 1, 8, 26),
        "02/29/24 00:05": (2024, 2, 29, 0, 5),
        "1/1/99 23:59": (2099, 1, 1, 23, 59),
    }
    invalid_cases = [
        "2/29/23 0:00",
        "13/1/21 0:00",
        "0/1/21 0:00",
        "1/1/21 24:00",
        "1/1/21 1:60",
        "1/1/2021 1:00",
        "1/1/21 1:00\n",
        "1/1/21",
        "",
    ]
    parsed = values(
        spark,
        *(
            times.parse_invoice_time(F.lit(text))
            for text in [*valid_cases, *invalid_cases]
        ),
    )
    assert list(parsed) == [
        datetime(*parts, tzinfo=UTC) for parts in valid_cases.values()
    ] + [None] * len(invalid_cases)


def test_date_parts_are_extracted_in_utc(spark, any_zone):
    monday_night = timestamp_literal("2022-01-31 23:50")
    assert values(
        spark,
        times.month_id(monday_night),
        times.weekday(monday_night),
        times.hour(monday_night),
    ) == ("2022-01", 0, 23)


def test_is_weekend_handles_daylight_saving_time(spark, any_zone):
    timestamps = ["2022-03-07 04:30", "2022-03-14 04:30", "2022-03-14 03:30"]
    assert values(
        spark,
        *(
            times.is_weekend(timestamp_literal(timestamp), "America/New_York")
            for timestamp in timestamps
        ),
    ) == (1, 0, 1)


def test_minutes_between_and_floor_time(spark):
    minutes = times.minutes_between(
        timestamp_literal("2022-01-01 00:01:30.000006"), timestamp_literal("2022-01-01")
    )
    floored = times.floor_time(
        timestamp_literal("1969-12-31 23:59:59.999999"), timedelta(minutes=15)
    )
    assert values(spark, minutes, floored) == (
        -1.5000001,
        times.to_datetime("1969-12-31 23:45"),
    )


def test_time_ranges_are_half_open_with_optional_bounds(spark):
    noon = timestamp_literal("2022-01-01 12:00")
    bounds = [
        (None, ""),
        ("2022-01-01 12:00", None),
        (None, "2022-01-01 12:00"),
        (date(2022, 1, 1), "2022-01-01T08:00-05:00"),
    ]
    assert values(
        spark, *(times.in_range(noon, start, end) for start, end in bounds)
    ) == (True, True, False, True)


def test_vector_functions_handle_zero_and_null_vectors(spark):
    zero_vec = vectors.array_literal([0, 0])
    nonzero_vec = vectors.array_literal([3, 4])
    null_vec = F.lit(None).cast("array<double>")
    assert values(
        spark,
        vectors.cosine(zero_vec, nonzero_vec),
        vectors.distance(zero_vec, nonzero_vec),
        vectors.squared_distance(zero_vec, nonzero_vec),
    ) == (0, 5, 25)
    assert values(
        spark,
        vectors.l2_normalize(zero_vec),
        vectors.l2_normalize(nonzero_vec),
        vectors.cosine(null_vec, nonzero_vec),
    ) == ([0, 0], [0.6, 0.8], None)
