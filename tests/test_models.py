"""Tests for model accuracy on the holdout week, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from clickledger.operators import keyed
from clickledger.plans import predictions
from clickledger.plans.predictions import CUTOFF
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    at,
    event,
    collect_records,
    rows,
    sql_rows,
    write_tables,
)

DAILY_COUNTS_SQL = """SELECT dates, job_id, publisher_id, count(*) FILTER (custom_track = 'click') AS clicks,
        count(*) FILTER (custom_track = 'conversion') AS conversions
    FROM timed_events WHERE COLUMNS('job_id|publisher_id|dates') IS NOT NULL
    GROUP BY ALL HAVING clicks > 0"""
APPLICATIONS_SQL = """SELECT create_time, job_id, campaign_id, publisher_id, event_time,
        (custom_track = 'qualified')::INT AS label
    FROM timed_events WHERE custom_track IN ('qualified', 'unqualified')"""
JOB_PUBLISHER_PAIRS_SQL = """SELECT DISTINCT job_id, publisher_id FROM timed_events
    WHERE custom_track = 'click' AND COLUMNS('job_id|publisher_id') IS NOT NULL"""
BEFORE = f" AND dates < '{CUTOFF}'"
HELD_OUT = f" AND dates >= '{CUTOFF}'"


@pytest.fixture(params=["large_sample", "odd", "empty"])
def events_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def has_patterns(events_dir, large_sample_dir) -> bool:
    """Return whether the dataset has a learnable signal; the edge-case rows are random."""
    return events_dir == large_sample_dir


def poisson_deviance(actual: int, expected: float) -> float:
    return 2 * ((actual and actual * math.log(actual / expected)) - actual + expected)


def log_loss(label: int, probability: float) -> float:
    return -math.log(probability if label else 1 - probability)


def compute_reference_publisher_factors(data_dir: str) -> list[tuple]:
    pairs = sql_rows(
        data_dir, DAILY_COUNTS_SQL.replace("dates, ", "").replace("|dates", "")
    )
    base_rate = sum(pair[3] for pair in pairs) / max(sum(pair[2] for pair in pairs), 1)
    factors = [{}, defaultdict(lambda: 1.0)]
    for dim in [0, 1] * 10:
        clicks, observed, expected = Counter(), Counter(), Counter()
        for *ids, pair_clicks, conversions in pairs:
            clicks[ids[dim]] += pair_clicks
            observed[ids[dim]] += conversions
            expected[ids[dim]] += (
                base_rate * pair_clicks * factors[1 - dim][ids[1 - dim]]
            )
        factors[dim] = {
            id_: (1 + observed[id_]) / (1 + expected[id_]) for id_ in clicks
        }
    return [
        (id_, clicks[id_], observed[id_], factor) for id_, factor in factors[1].items()
    ]


def test_publisher_factors_match_reference_fit(spark, data_dir):
    factors_df = predictions.publisher_adjusted_conversion(spark, data_dir)
    assert_same_rows(rows(factors_df), compute_reference_publisher_factors(data_dir))


def test_publisher_factors_match_reference_fit_without_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    factors_df = predictions.publisher_adjusted_conversion(spark, odd_dir)
    assert_same_rows(rows(factors_df), compute_reference_publisher_factors(odd_dir))


def test_conversion_model_outperforms_base_rate(spark, events_dir, has_patterns):
    scored = rows(predictions.conversion_count_model(spark, events_dir))
    assert [row[:-1] for row in scored] == sql_rows(
        events_dir, DAILY_COUNTS_SQL + HELD_OUT
    )
    assert all(0 < row[-1] < math.inf for row in scored)
    if has_patterns:
        train_rows = sql_rows(events_dir, DAILY_COUNTS_SQL + BEFORE)
        base_rate = sum(row[4] for row in train_rows) / sum(
            row[3] for row in train_rows
        )
        model_loss = sum(
            poisson_deviance(actual, expected) for *_, actual, expected in scored
        )
        baseline_loss = sum(
            poisson_deviance(actual, clicks * base_rate)
            for *_, clicks, actual, _ in scored
        )
        assert model_loss / baseline_loss <= 0.95


def test_qualification_model_outperforms_base_rate(spark, events_dir, has_patterns):
    scored = rows(predictions.qualified_application_model(spark, events_dir))
    assert [row[:-1] for row in scored] == sql_rows(
        events_dir, APPLICATIONS_SQL + HELD_OUT
    )
    assert all(0 < row[-1] < 1 for row in scored)
    if has_patterns:
        base_rate = mean(
            row[-1] for row in sql_rows(events_dir, APPLICATIONS_SQL + BEFORE)
        )
        model_loss = sum(
            log_loss(label, probability) for *_, label, probability in scored
        )
        assert (
            model_loss / sum(log_loss(label, base_rate) for *_, label, _ in scored)
            <= 0.97
        )


def test_forecast_outperforms_seasonal_naive_baseline(spark, events_dir, has_patterns):
    forecast = rows(predictions.campaign_click_forecast(spark, events_dir))
    assert [row[:-1] for row in forecast] == sql_rows(
        events_dir,
        f"""SELECT campaign_id, day,
            count(*) FILTER (dates = day), count(*) FILTER (dates = day - 7)
        FROM timed_events, (SELECT DATE '{CUTOFF}' + range::INT AS day FROM range(7))
        WHERE custom_track = 'click' AND campaign_id IS NOT NULL
        GROUP BY ALL HAVING min(dates) < '{CUTOFF}'""",
    )
    assert all(0 <= row[-1] < math.inf for row in forecast)
    if has_patterns:
        model_error = sum(
            abs(predicted - actual) for *_, actual, _, predicted in forecast
        )
        assert (
            model_error / sum(abs(naive - actual) for *_, actual, naive, _ in forecast)
            <= 0.9
        )


def test_forecast_uses_full_click_history(spark, tmp_path):
    old_clicks = [event(at(CUTOFF) - timedelta(days=age)) for age in range(29, 89)] * 20
    input_dir = write_tables(tmp_path, tracking_events=old_clicks)
    forecast_df = predictions.campaign_click_forecast(spark, input_dir)
    assert [1 < clicks < 20 for (clicks,) in rows(forecast_df, "forecast_clicks")] == [
        True
    ] * 7


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    publisher_jobs = defaultdict(set)
    job_publishers = defaultdict(set)
    for job, publisher in sql_rows(odd_dir, JOB_PUBLISHER_PAIRS_SQL + BEFORE):
        publisher_jobs[publisher].add(job)
        job_publishers[job].add(publisher)

    def sort_key(job, candidate):
        overlaps = [
            len(publisher_jobs[existing] & publisher_jobs[candidate])
            / len(publisher_jobs[existing])
            for existing in job_publishers[job]
        ]
        return (
            -sum(int(overlap * 10**9) for overlap in overlaps),
            -len(publisher_jobs[candidate]),
            candidate,
        )

    ranked = {
        job: sorted(
            sort_key(job, candidate)
            for candidate in publisher_jobs.keys() - job_publishers[job]
        )
        for job in job_publishers
    }
    expected = [
        (job, rank, rec[2])
        for job in job_publishers
        for rank, rec in enumerate(ranked[job][:3], 1)
    ]
    recommendations_df = predictions.publisher_recommendations(spark, odd_dir)
    assert rows(recommendations_df, "job_id", "pick_no", "publisher_id") == expected


def test_backtest_ranks_invalid_traffic_above_valid(spark, events_dir, has_patterns):
    backtest_df = predictions.invalid_click_backtest(spark, events_dir)
    assert rows(
        backtest_df, "dates", "job_id", "publisher_id", "clicks", "label"
    ) == sql_rows(
        events_dir,
        f"""SELECT dates, job_id, publisher_id, clicks, (verdict = 'invalid')::INT
        FROM ({DAILY_COUNTS_SQL + HELD_OUT}) JOIN click_verdicts USING (dates, job_id, publisher_id)
        QUALIFY id = max(id) OVER (PARTITION BY dates, job_id, publisher_id)
            AND verdict IN ('valid', 'invalid')""",
    )
    metrics = np.array(
        rows(backtest_df, "label", "score", "hit_rate", "caught_share")
    ).reshape(-1, 4)
    labels, scores = metrics[:, 0], metrics[:, 1]
    for _, score, precision, recall in metrics:
        flagged = labels[scores >= score]
        assert (precision, recall) == (flagged.mean(), flagged.sum() / labels.sum())
    if has_patterns:
        pairwise_signs = np.sign(scores[labels == 1, None] - scores[labels == 0])
        assert (pairwise_signs.mean() + 1) / 2 >= 0.75


def test_holdout_verdicts_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    tables = odd_tables.build_tables(seed=1)
    label_swap = {"valid": "invalid", "invalid": "valid"}
    for row in tables["click_verdicts"]:
        if str(row["dates"]) >= CUTOFF:
            row["verdict"] = label_swap.get(row["verdict"])
    input_dirs = odd_dir, write_tables(tmp_path, **tables)
    backtest_dfs = [
        predictions.invalid_click_backtest(spark, input_dir) for input_dir in input_dirs
    ]
    assert_same_rows(
        *(rows(df, "dates", "job_id", "publisher_id", "score") for df in backtest_dfs)
    )


def test_recommendation_hits_meet_popularity_baseline(spark, events_dir, has_patterns):
    train_pairs = set(sql_rows(events_dir, JOB_PUBLISHER_PAIRS_SQL + BEFORE))
    job_counts = Counter(publisher for _, publisher in train_pairs)
    by_popularity = sorted(
        job_counts, key=lambda publisher: (-job_counts[publisher], publisher)
    )
    candidates = {
        job: [id_ for id_ in by_popularity if (job, id_) not in train_pairs]
        for job, _ in train_pairs
    }
    recs_by_job = defaultdict(list)
    for job, *rec in rows(predictions.publisher_recommendations(spark, events_dir)):
        recs_by_job[job].append(rec)

    assert set(recs_by_job) == {job for job in candidates if candidates[job]}
    for job, recs in recs_by_job.items():
        ranks, publishers, scores = map(list, zip(*recs))
        assert ranks == [1, 2, 3][: len(candidates[job])]
        assert len(set(publishers) & set(candidates[job])) == len(recs)
        assert scores == sorted(scores, reverse=True)
    if has_patterns:
        holdout_pairs = set(sql_rows(events_dir, JOB_PUBLISHER_PAIRS_SQL + HELD_OUT))
        model_hits = sum(
            (job, rec[1]) in holdout_pairs
            for job in recs_by_job
            for rec in recs_by_job[job]
        )
        assert model_hits >= sum(
            (job, id_) in holdout_pairs
            for job in recs_by_job
            for id_ in candidates[job][:3]
        )


def test_segments_cluster_jobs_by_hourly_click_profile(spark, events_dir, has_patterns):
    hourly_clicks = defaultdict(lambda: np.zeros(24))
    hourly_clicks_sql = """SELECT job_id, hours, count(*) FROM timed_events
        WHERE custom_track = 'click' AND COLUMNS('job_id|hours') IS NOT NULL GROUP BY ALL"""
    for job, hour, clicks in sql_rows(events_dir, hourly_clicks_sql):
        hourly_clicks[job][hour] = clicks
    assignments = rows(predictions.job_traffic_segments(spark, events_dir))
    eligible_jobs = [
        (job, clicks.sum())
        for job, clicks in hourly_clicks.items()
        if clicks.sum() >= 20
    ]
    assert [row[:2] for row in assignments] == eligible_jobs

    profiles = np.array([hourly_clicks[job] / clicks for job, clicks in eligible_jobs])
    labels = np.array([row[2] for row in assignments])
    assert set(labels) <= set(range(6))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    sq_distances = [
        {n: ((profile - centroids[n]) ** 2).sum() for n in centroids}
        for profile in profiles
    ]
    assigned_sq_distances = [
        by_centroid[label] for by_centroid, label in zip(sq_distances, labels)
    ]
    assert [row[3] for row in assignments] == pytest.approx(assigned_sq_distances)
    if has_patterns:
        assert (
            np.mean(
                np.equal(
                    assigned_sq_distances,
                    [min(by_centroid.values()) for by_centroid in sq_distances],
                )
            )
            >= 0.9
        )
        assert (
            sum(assigned_sq_distances) / ((profiles - profiles.mean(axis=0)) ** 2).sum()
            <= 0.8
        )


@pytest.mark.parametrize(
    ("plan", "swapped", "columns"),
    [
        (
            predictions.conversion_count_model,
            ("conversion", "qualified"),
            ("dates", "job_id", "publisher_id", "expected_conversions"),
        ),
        (
            predictions.qualified_application_model,
            ("qualified", "unqualified"),
            ("create_time", "job_id", "publisher_id", "probability"),
        ),
        (
            predictions.campaign_click_forecast,
            ("click", "conversion"),
            ("campaign_id", "dates", "forecast_clicks"),
        ),
        (predictions.publisher_recommendations, ("click", "conversion"), ()),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, plan, swapped, columns
):
    events = odd_tables.build_tables(seed=1)["tracking_events"]
    label_swap = dict([swapped, swapped[::-1]])
    relabeled_events = [
        (
            row | {"custom_track": label_swap[row["custom_track"]]}
            if row["custom_track"] in label_swap and (row["ts"] or "") >= CUTOFF
            else row
        )
        for row in events
    ]
    assert relabeled_events != events
    before = rows(plan(spark, odd_dir), *columns)
    after = rows(
        plan(spark, write_tables(tmp_path, tracking_events=relabeled_events)), *columns
    )
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_only_click_floods_and_duplicate_clicks_are_disputed(spark, tmp_path):
    def make_events(job, count, interval_seconds, track="click"):
        timestamps = [
            at("2025-07-01") + timedelta(seconds=n * interval_seconds)
            for n in range(count)
        ]
        return [
            event(ts, track, job_id=job, create_time=f"{track} {ts}")
            for ts in timestamps
        ]

    low_volume = make_events(1, 30, 1800) + make_events(1, 4, 3600, "conversion")
    high_volume = make_events(2, 20_000, 3) + make_events(2, 2500, 24, "conversion")
    click_flood = make_events(3, 120, 1)
    duplicates = make_events(4, 10, 1800) * 4
    non_converting = make_events(5, 200, 300)
    input_dir = write_tables(
        tmp_path,
        tracking_events=low_volume
        + high_volume
        + click_flood
        + duplicates
        + non_converting,
    )
    scored_df = predictions.invalid_click_scores(spark, input_dir)
    assert rows(
        scored_df, "job_id", "flood_clicks", "repeated_clicks", "disputed_spend"
    ) == [
        (1, 0, 0, 0.0),
        (2, 0, 0, 0.0),
        (3, 120, 0, 120.0),
        (4, 0, 30, 30.0),
        (5, 0, 0, 0.0),
    ]
    job_scores = dict(rows(scored_df, "job_id", "invalid_score"))
    assert (
        0
        == job_scores[1]
        == job_scores[2]
        < job_scores[5]
        < job_scores[4]
        < job_scores[3]
        == 1
    )


def test_every_day_with_clicks_is_scored(spark, data_dir):
    scored_df = predictions.invalid_click_scores(spark, data_dir)
    assert [row[:5] for row in rows(scored_df)] == sql_rows(data_dir, DAILY_COUNTS_SQL)
    for row in collect_records(scored_df):
        assert 0 <= row["invalid_score"] <= 1
        assert row["flood_clicks"] + row["repeated_clicks"] <= row["clicks"]
