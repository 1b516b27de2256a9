"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from clickledger.operators import sketches
from clickledger.plans.messages import approx_delay_quantiles
from clickledger.plans.replays import stream_approx_distinct_events
from clickledger.plans.traffic_reports import approx_active_jobs, approx_heavy_jobs
from tests.support import event, rows, sql_rows, write_tables


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], col_idx: int
) -> None:
    """Assert all errors are within max(15%, 3) and at least 95% are within max(5%, 2)."""
    errors = [
        (abs(a[col_idx] - b[col_idx]), b[col_idx]) for a, b in zip(estimated, exact)
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


@pytest.fixture
def many_clicks(spark):
    """One day of skewed clicks: 1/3 on job -1, 1% on -2, 0.4% on -3, and one per other job."""
    bucket = col("id") % 3000
    job_id = when(bucket < 1000, -1).when(bucket < 1030, -2).when(bucket < 1042, -3)
    defaults = {name: lit(value) for name, value in event().items()}
    return spark.range(300_000).withColumns(
        defaults | {"job_id": job_id.otherwise(col("id"))}
    )


def test_approx_active_jobs_is_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT CASE grouping(publisher_id, dates)
                WHEN 0 THEN 'day' WHEN 1 THEN 'publisher' ELSE 'all' END,
            publisher_id, dates, count(*), count(DISTINCT job_id)
        FROM timed_events
        WHERE custom_track = 'click' AND COLUMNS('job_id|publisher_id|dates') IS NOT NULL
        GROUP BY ROLLUP (publisher_id, dates) HAVING count(*) > 0""",
    )
    estimated = rows(approx_active_jobs(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert_close_counts(estimated, exact, 4)


def test_stored_daily_sketches_merge_across_loads(spark, tmp_path):
    for day, job_ids in {"2025-07-01": [1, 2], "2025-07-02": [2, 3]}.items():
        clicks = [event(f"{day} 10:00:00", job_id=job_id) for job_id in job_ids]
        input_dir = write_tables(tmp_path / day, tracking_events=clicks)
        estimated_df = approx_active_jobs(spark, input_dir, str(tmp_path / "output"))
    assert rows(estimated_df.filter("grain = 'all'"), "clicks", "active_jobs") == [
        (4, 3)
    ]


def test_high_cardinality_sketch_stays_small_and_accurate(many_clicks):
    daily_sketches_df = sketches.build_daily_job_sketches(many_clicks)
    ((sketch,),) = rows(daily_sketches_df, "job_sketch")
    assert len(sketch) < 10_000
    assert rows(
        sketches.estimate_active_jobs(daily_sketches_df), "active_jobs"
    ) == 3 * [(pytest.approx(195_803, rel=0.05),)]


def test_streaming_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT dates, publisher_id, count(*), count(DISTINCT create_time), count(DISTINCT job_id)
        FROM decoded_messages GROUP BY ALL""",
    )
    estimated = rows(stream_approx_distinct_events(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close_counts(estimated, exact, 3)
    assert_close_counts(estimated, exact, 4)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT publisher_id, list_sort(list(epoch_ms(msg_time) - epoch_ms(event_time)))
        FROM decoded_messages WHERE event_time IS NOT NULL GROUP BY ALL""",
    )
    estimated = rows(approx_delay_quantiles(spark, data_dir))
    for (publisher_id, delays), row in zip(exact, estimated, strict=True):
        assert (*row[:2], row[-1]) == (publisher_id, len(delays), delays[-1])
        for quantile, delay in zip((0.5, 0.95, 0.99), row[2:-1], strict=True):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            tolerance = 0.001 * len(delays) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_approx_heavy_jobs_is_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        """SELECT dates, job_id, count(*), sum(count(*)) OVER (PARTITION BY dates)::BIGINT
        FROM timed_events WHERE custom_track = 'click' AND COLUMNS('job_id|dates') IS NOT NULL
        GROUP BY dates, job_id""",
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(approx_heavy_jobs(spark, data_dir))
    }
    for day, job_id, clicks, day_clicks in exact:
        if (day, job_id) in heavy_hitters:
            assert clicks >= 0.005 * day_clicks
            expected_clicks = pytest.approx(clicks, abs=0.005 * day_clicks)
            assert heavy_hitters.pop((day, job_id)) == (expected_clicks, day_clicks)
        else:
            assert clicks < 0.01 * day_clicks
    assert heavy_hitters == {}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(many_clicks):
    assert rows(
        sketches.find_heavy_hitter_jobs(many_clicks, 0.01), "job_id", "clicks_estimate"
    ) == [
        (-2, pytest.approx(3000, abs=1500)),
        (-1, pytest.approx(100_000, abs=1500)),
    ]
