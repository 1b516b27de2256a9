"""Tests for late data handling, state eviction and immediate alerting in streaming consumers."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from clickledger.plans.replays import stream_watermarked_fact
from clickledger.schema import HOUR_KEY
from clickledger.sources.topics import FolderTopic
from clickledger.streaming.alerts import InactivityConsumer, SpendAlertConsumer
from clickledger.streaming.catalog import CONSUMERS
from clickledger.streaming.increments import DashboardConsumer
from clickledger.streaming.matching import ConversionMatchConsumer
from clickledger.streaming.running_totals import WatermarkedFactConsumer
from tests.support import (
    add_file,
    at,
    event,
    make_message,
    collect_records,
    rows,
    run_sql,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that publishes and consumes events; arrival defaults to event time + 1s."""
    offsets = iter(range(1000))

    def publish_and_consume(consumer, *events, arrival=None, start="earliest"):
        messages = [make_message(next(offsets), payload, arrival) for payload in events]
        add_file(tmp_path / "topic", "tracking_messages", messages)
        consumer.consume(FolderTopic(spark, str(tmp_path / "topic")), start)

    return publish_and_consume


def state_rows(consumer) -> int:
    batches_df = consumer.journal.read().filter("batch_id IS NOT NULL")
    return rows(batches_df, "batch_id", "state_rows")[-1][1]


def test_watermark_drops_and_reports_late_messages_for_closed_windows(spark, feed):
    consumer = WatermarkedFactConsumer(spark)
    initial_events = [event("1969-12-31 22:00:00"), event("2025-07-01 10:00:00")]
    feed(
        consumer,
        *initial_events,
        event("2025-07-01 12:05:00"),
        arrival="2025-07-01 12:05:00",
    )
    late = event("2025-07-01 10:30:00")
    on_time = event("2025-07-01 11:59:00")
    feed(
        consumer,
        late,
        late,
        on_time,
        event("2030-01-01 00:00:00"),
        arrival="2025-07-01 12:06:00",
    )
    assert rows(consumer.result(), "hours", "clicks") == [
        (10, 1),
        (11, 1),
        (12, 1),
        (22, 1),
    ]
    assert consumer.dropped_messages() == 2
    assert rows(consumer.batches(), "late_keys") == [(0,), (1,)]
    assert state_rows(consumer) == 2


def test_daily_batch_counts_are_bounded_by_current_and_previous_watermarks(
    spark, data_dir
):
    rows_by_day = defaultdict(list)
    valid_rows = run_sql(
        data_dir, "SELECT * FROM decoded_messages WHERE event_time <= msg_time"
    )
    for row in collect_records(valid_rows):
        rows_by_day[row["msg_time"].date()].append(row)
    min_counts, max_counts = Counter(), Counter()
    watermark = prev_watermark = datetime.min
    for day in sorted(rows_by_day):
        for row in rows_by_day[day]:
            key = tuple(row[name] for name in HOUR_KEY)
            window_end = row["event_time"].replace(minute=0, second=0) + timedelta(
                hours=1
            )
            min_counts[key] += window_end > watermark
            max_counts[key] += window_end > prev_watermark
        max_event_ts = max(row["event_time"] for row in rows_by_day[day])
        prev_watermark = watermark
        watermark = max(watermark, max_event_ts - timedelta(minutes=10))

    result = rows(stream_watermarked_fact(spark, data_dir), *HOUR_KEY, "messages")
    actual_counts = Counter({row[:-1]: row[-1] for row in result})
    assert len(actual_counts) == len(result)
    assert min_counts <= actual_counts <= max_counts


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("closed_hours", 1),
        ("distinct_events", 1),
        ("click_bursts", 1),
        ("sliding_traffic", 6),
    ],
)
def test_state_is_retained_only_for_latest_event(spark, feed, name, kept):
    consumer = CONSUMERS[name](spark)
    feed(consumer, *[event(f"2025-07-01 {hour}:00:00") for hour in (10, 13, 16)])
    assert state_rows(consumer) == kept


def test_expired_clicks_are_evicted_from_match_state(spark, feed):
    consumer = ConversionMatchConsumer(spark)
    times = ["2025-07-01 10:19:59", "2025-07-01 10:20:00", "2025-07-01 11:00:00"]
    feed(consumer, *map(event, times))
    assert rows(consumer.recent.read(), "event_time") == [
        (at(times[1]),),
        (at(times[2]),),
    ]
    feed(
        consumer,
        event("2025-07-01 10:50:00", "conversion"),
        arrival="2025-07-01 11:00:00",
    )
    assert rows(consumer.result(), "matched_clicks", "last_click_time") == [
        (1, at(times[1]))
    ]


def test_spend_alert_fires_once_in_batch_that_reaches_threshold(spark, feed):
    consumer = SpendAlertConsumer(spark)
    feed(consumer, event(bid=9), event(bid=1), event(bid=-5))
    feed(consumer, event(bid=5), event(bid=990))
    assert rows(
        consumer.log.read(), "batch_id", "threshold", "msg_offset", "spend"
    ) == [
        (0, 10, 1, 10.0),
        (1, 100, 4, 1000.0),
        (1, 1000, 4, 1000.0),
    ]


def test_inactivity_alert_fires_once_and_resolves_when_activity_resumes(spark, feed):
    consumer = InactivityConsumer(spark)
    feed(
        consumer,
        event("2025-07-01 00:00:00"),
        event("2025-07-01 06:00:01", campaign_id=None),
    )
    feed(consumer, event("2025-07-01 07:00:00", campaign_id=None))
    feed(consumer, event("2025-07-01 08:00:00"))
    assert rows(consumer.log.read(), "batch_id", "silent_from", "silent_until") == [
        (0, at("2025-07-01 00:00:01"), None),
        (2, at("2025-07-01 00:00:01"), at("2025-07-01 08:00:01")),
    ]


def test_dashboard_preserves_totals_after_checkpoint_loss(spark, feed, tmp_path):
    output_dir = str(tmp_path / "output")
    feed(DashboardConsumer(spark, output_dir), event(bid=2), event(track="conversion"))
    restarted = DashboardConsumer(spark, output_dir, str(tmp_path / "new_checkpoint"))
    feed(restarted, start="latest")
    feed(restarted, event(bid=3))
    kpis_df = restarted.result().filter("panel = 'kpis'")
    assert rows(kpis_df, "clicks", "spend", "conversion_rate_pct") == [(2, 5.0, 50.0)]
    assert rows(restarted.facts(), "clicks", "conversion", "bid_set") == [(2, 1, 2.5)]
