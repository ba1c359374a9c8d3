from datetime import datetime, timedelta

import pytest

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_match, make_player
from tramline.quality.expectations import DataMetric, Expectation, null_count
from tramline.quality.measure import measure, backfill_measurements, find_violating_rows

SEVERAL_SURFACES = Expectation(
    "several surfaces",
    DataMetric(
        "distinct_count", ("tournament_surface",), "count(DISTINCT tournament_surface)"
    ),
    passes="value >= 2",
)


def test_measure_supports_custom_aggregate_metrics(spark):
    matches = samples.matches(
        spark,
        make_match(1),
        make_match(2, surface="Clay"),
        make_match(3, league="other"),
    )
    results = measure(matches, [SEVERAL_SURFACES], by=["tournament_league"])
    actual = results.select("tournament_league", "measured_columns", "value", "passed")
    assert_same_rows(
        actual,
        [
            ("league_a", "tournament_surface", 2, True),
            ("other", "tournament_surface", 1, False),
        ],
    )


def test_find_violating_rows_requires_row_level_metrics(spark):
    with pytest.raises(ValueError, match="several surfaces"):
        find_violating_rows(samples.matches(spark), [SEVERAL_SURFACES], "row_id")


def test_backfill_ignores_session_time_zone(spark):
    # Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
    rows = [
        (datetime(2025, 3, 9, 1, 59, 59, 999999), None),
        (datetime(2025, 3, 9, 2, 0), 1),
    ]
    df = samples.make_dataframe(spark, "loaded_at timestamp_ntz, x int", rows)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        expectations = [Expectation("known", null_count("x"))]
        history = backfill_measurements(
            df, expectations, interval=timedelta(minutes=20)
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(
        history,
        [(datetime(2025, 3, 9, 2, 0), 1, 1), (datetime(2025, 3, 9, 2, 20), 2, 1)],
    )
