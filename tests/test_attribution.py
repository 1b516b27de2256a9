"""Test last-click attribution at period boundaries, including carry-over between periods."""

import re

from clickledger.functions.times import DAY
from clickledger.operators import attribution
from tests.support import at, event, physical_plan, rows

CLICK = ("click_time", "click_publisher_id", "click_bid")


def test_only_last_click_carries_over_to_next_period(frame, monkeypatch):
    carried_bids = []
    original_fn = attribution._in_own_and_next_period

    def capture_carried_bids(*args):
        expanded = original_fn(*args)
        carried_bids.extend(rows(expanded.filter("carried").select("click.bid")))
        return expanded

    monkeypatch.setattr(attribution, "_in_own_and_next_period", capture_carried_bids)
    clicks = [
        event(f"2025-07-01 10:{minute:02d}:00", bid=minute) for minute in range(60)
    ]
    conversions = [
        event(ts, "conversion") for ts in ("2025-07-01 23:00:00", "2025-07-02 01:00:00")
    ]
    attributed = attribution.attribute_last_click(
        frame("tracking_events", clicks + conversions), DAY
    )
    assert rows(attributed, "click_bid") == [(59,), (59,)]
    assert carried_bids == [(59,)]


def test_aggregates_duplicates_before_first_shuffle_and_shuffles_once_per_window(frame):
    events = frame("tracking_events", [event(), event(track="conversion")])
    plan = physical_plan(attribution.attribute_last_click(events, DAY))
    operators = re.findall(
        r"^\(\d+\) \w*(Aggregate|Exchange|Window)", plan, re.MULTILINE
    )
    assert "Aggregate Exchange Aggregate Exchange Window Exchange Window" in " ".join(
        operators
    )


def test_attribution_handles_ties_nulls_and_duplicates_across_periods(frame):
    noon = "1969-12-31 12:00:00"
    next_noon = "1970-01-01 12:00:00"
    tied_clicks = [(None, 0), (6, 1), (5, None), (5, 3), (5, 3)]
    events = [
        event(noon, publisher_id=publisher, bid=bid) for publisher, bid in tied_clicks
    ]
    events += [
        event("1969-12-31 11:00:00", job_id=2),
        event(noon, job_id=None),
        event(None),
    ]
    events += [
        event(noon, job_id=2, publisher_id=None, bid=None),
        event(next_noon, None),
    ]
    conversions = [
        ("at the limit", 1, next_noon, (at(noon), 5, 3)),
        ("at the limit", 1, next_noon, (at(noon), 5, 3)),
        ("bare click", 2, next_noon, (at(noon), None, None)),
        ("before", 1, "1969-12-31 11:59:59", (None, None, None)),
        ("no job", None, noon, (None, None, None)),
        ("no time", 1, "", (None, None, None)),
        ("too late", 1, "1970-01-01 12:00:01", (None, None, None)),
        (None, 1, noon, (at(noon), 5, 3)),
    ]
    for name, job, ts, _ in conversions:
        events.append(event(ts, "conversion", create_time=name, job_id=job))
    attributed = attribution.attribute_last_click(frame("tracking_events", events), DAY)
    expected = [(name, *click) for name, _, _, click in conversions]
    assert rows(attributed, "create_time", *CLICK) == expected
