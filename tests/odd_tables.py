"""Small input tables full of edge cases: nulls, duplicates, ties, and extreme and boundary values.

All data is synthetic, including the deliberately corrupted payloads and lines.
"""

import json
import random
import uuid
from datetime import date, timedelta

from clickledger.schema import FACT, LEGACY_FACT
from tests.support import at, event, make_message

MAX_ID = 2**63 - 1
JOBS = [1, 1, 1, 1, 2, 3, 64, -7, 0, 6_000_000_001, MAX_ID, -MAX_ID - 1, 99, None]
CAMPAIGNS = [10, 10, 10, 1, 2, 0, None]
GROUPS = [20, 20, 0, None]
PUBLISHERS = [5, 5, 5, 5, 5, 6, 6, 0, -1, *range(100, 108), None]
UNKNOWN_TRACKS = ["CLICK", " click", "", None]
TRACKS = (
    ["click"] * 10 + ["conversion", "qualified", "unqualified"] * 2 + UNKNOWN_TRACKS
)
BIDS = [0, 1, 1, 2, 3, 4, 9, -5, -40, 90, 990, None, None]
EXTREME_BIDS = [2**31 - 1, -(2**31)]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-06-24T10:00:00",
    "2025-06-24T10:00:00.999Z",
    "2025-06-24 10:00:00.5",
    "2025-06-24 10:00:00Z",
    "2025-6-24 10:00:00",
    "2025-02-30 10:00:00",
    "2025-06-24 24:00:00",
    "2025-06-24 23:59:60",
    "2025-06-24 10:00:00\n",
    " 2025-06-24 10:00:00",
    "２０２５-06-24 10:00:00",
    "0000-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "2999-12-31 23:59:59",
]
DELAYS = [
    0,
    0,
    0.001,
    1,
    1,
    5,
    59,
    599.999,
    600,
    600,
    600.001,
    -0.001,
    4200,
    86_400,
    100_000,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[1]",
    b"oops",
    b"\xff\xfe{}",
    b'{"job_id": 1',
]
JSON_FIELD_OVERRIDES = [
    '"bid": 4.0',
    '"bid": "7"',
    '"bid": 1.5',
    '"bid": 3000000000',
    '"bid": 3000000000.0',
    '"campaign_id": NaN',
    '"campaign_id": true',
    '"group_id": "-020"',
    '"group_id": 2e1',
    '"job_id": 6000000001.00',
    '"job_id": 99999999999999999999',
    '"job_id": 2',
    '"job_id": null',
    '"publisher_id": [5]',
    '"custom_track": 5',
    '"JOB_ID": 3',
    '"client": {"job_id": 8, "note": "}"}',
]


def build_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _events(rng)
    tables = {
        "tracking_events": events,
        "tracking_messages": _messages(rng, events),
        "master_job": _jobs(rng),
        "master_publisher": [{"id": id_} for id_ in (5, 5, 0, 100, 777)],
        "fact_log": [_logged_fact(rng, id_) for id_ in range(500)],
        "fact_stage": [_fact(rng) | {"id": id_} for id_ in range(150)],
        "legacy_fact_lines": _legacy_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "campaign_budgets": [_budget(rng) | {"id": id_} for id_ in range(300)],
        "publisher_invoices": [_invoice(rng) | {"id": id_} for id_ in range(120)],
        "click_verdicts": [_verdict(rng) | {"id": id_} for id_ in range(1500)],
    }


def _budget(rng: random.Random) -> dict:
    first_date = date(2025, 6, 10) + timedelta(days=rng.randrange(24))
    return {
        "campaign_id": rng.choice([*CAMPAIGNS, 77]),
        "first_date": rng.choice([first_date] * 9 + [None]),
        "last_date": first_date + timedelta(days=rng.choice([-1, 0, 1, 10, 90])),
        "amount": rng.choice([None, -1, 0, 1, 100, 1000, 5000, 30_000, 2**33, MAX_ID]),
    }


def _invoice(rng: random.Random) -> dict:
    return {
        "invoice_no": rng.randrange(60),
        "publisher_id": rng.choice(PUBLISHERS),
        "billing_month": rng.choice(
            [date(2025, 6, 1), date(2025, 6, 30), date(2025, 8, 1), None]
        ),
        "billed_clicks": rng.choice([0, 5, -2, None]),
        "billed_amount": rng.choice([0, 900, -40, None]),
    }


def _verdict(rng: random.Random) -> dict:
    return {
        "job_id": rng.choice(JOBS),
        "publisher_id": rng.choice(PUBLISHERS),
        "dates": rng.choice([None, *(date(2025, 6, day) for day in range(12, 31))]),
        "verdict": rng.choice(
            ["valid", "valid", "invalid", "invalid", "Invalid", "pending", None]
        ),
    }


def _create_time(rng: random.Random, event_time) -> str | None:
    node = rng.choice([0xA, 0xB, 0xC])
    clock_lag = timedelta(
        seconds=rng.choice([0, 60, 61]) if node == 0xA else node * -3600
    )
    ticks = (
        (event_time - clock_lag - at("1582-10-15")) // timedelta(microseconds=1) * 10
    )
    ticks += rng.randrange(10**7)
    fields = (ticks % 2**32, (ticks >> 32) % 2**16, ticks >> 48, 0, 0, node)
    text = str(uuid.UUID(fields=fields, version=1))
    edge_cases = [text.upper(), text.replace("-", ""), "", "é", "￮", "😀", None]
    return rng.choice([text] * 12 + edge_cases)


def _event(rng: random.Random, event_time) -> dict:
    return event(
        event_time,
        rng.choice(TRACKS),
        create_time=_create_time(rng, event_time),
        bid=rng.choice(EXTREME_BIDS if rng.random() < 0.01 else BIDS),
        campaign_id=rng.choice(CAMPAIGNS),
        group_id=rng.choice(GROUPS),
        job_id=rng.choice(JOBS),
        publisher_id=rng.choice(PUBLISHERS),
    )


def _near_boundary(rng: random.Random, first_day: str, days: int):
    return at(first_day) + timedelta(
        days=rng.randrange(days),
        hours=rng.choice([0, 0, 6, 12, 23]),
        minutes=rng.choice([0, 0, 10, 30, 50]),
        seconds=rng.choice([-1, 0, 0, 1]),
    )


def _events(rng: random.Random) -> list[dict]:
    events = [_event(rng, _near_boundary(rng, "2025-06-12", 19)) for _ in range(1500)]
    events += [rng.choice(events) | {"ts": text} for text in EDGE_CASE_TIMESTAMPS * 3]
    events += [rng.choice(events) | {"bid": rng.choice(BIDS)} for _ in range(60)]
    events += rng.choices(events, k=60) + [dict.fromkeys(event())] * 2
    events += [event("2025-06-25 03:00:00", create_time="one of many copies")] * 400
    events += [
        event("2025-06-12 00:00:00", track='quote " slash \\ line\n\x00 é', job_id=3)
    ]
    campaign_chain = [*range(1000, 1012)]
    rng.shuffle(campaign_chain)
    for job, campaigns in enumerate(zip(campaign_chain, campaign_chain[1:]), 500):
        events += [
            event(None, job_id=job, campaign_id=campaign) for campaign in campaigns
        ]
    return events


def _messages(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    def random_time():
        return _near_boundary(rng, "2025-07-02", 2)

    messages = [
        make_message(0, _event(rng, random_time()), delay=rng.choice(DELAYS))
        for _ in range(700)
    ]
    for start in ("2025-07-02 23:52:00", "2025-07-03 12:25:00", "2025-07-05 04:00:00"):
        event_time = at(start)
        for _ in range(30):
            event_time += timedelta(seconds=rng.choice([0, 1, 60] * 6 + [61]))
            burst_event = event(
                event_time,
                rng.choice(["click"] * 5 + ["conversion"]),
                bid=rng.choice(BIDS),
            )
            messages.append(make_message(0, burst_event, delay=rng.choice([0, 1, 600])))
    messages += [
        make_message(0, rng.choice(stored_events), random_time()) for _ in range(60)
    ]
    messages += [
        make_message(0, event(text), random_time()) for text in EDGE_CASE_TIMESTAMPS
    ]
    messages += [
        make_message(0, payload, random_time()) for payload in MALFORMED_PAYLOADS * 2
    ]
    for override in JSON_FIELD_OVERRIDES * 2:
        event_time = random_time()
        payload = f"{json.dumps(_event(rng, event_time))[:-1]}, {override}}}".encode()
        messages.append(
            make_message(0, payload, event_time)
            | {"msg_key": rng.choice([b"1", b"", b"\xff", None])}
        )
    for duplicate in rng.choices(messages, k=80):
        messages.append(
            duplicate
            | {
                "msg_time": duplicate["msg_time"]
                + timedelta(seconds=rng.choice([0, 599]))
            }
        )

    # Offsets only roughly follow arrival order, contain gaps and cross a power-of-two boundary.
    messages.sort(key=lambda row: row["msg_time"] + timedelta(seconds=rng.randrange(3)))
    offsets = {0: -5, 1: 2**20 - 100, 7_000_000_000: 0}
    for row in messages:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 40 + [2, 50, 2**21])
        row.update(msg_partition=partition, msg_offset=offsets[partition])
    return messages


def _jobs(rng: random.Random) -> list[dict]:
    creation_times = [
        "2025-01-01",
        "2025-06-30",
        "2025-07-02 23:59:59",
        "2025-07-03",
        "2025-08-01",
    ]
    return [
        {
            "id": id_,
            "campaign_id": rng.choice(CAMPAIGNS + [30, 31]),
            "group_id": rng.choice(GROUPS),
            "company_id": rng.choice([7, 8, 0, 5_000_000_000, None]),
            "title": rng.choice(["Cook", "long " * 2000, None]),
            "created_at": rng.choice([None, *map(at, creation_times)]),
        }
        for id_ in [1, 1, 1, 2, 2, 3, 64, -7, 0, 6_000_000_001, MAX_ID, *range(40, 46)]
    ]


def _fact(rng: random.Random) -> dict:
    clicks = rng.choice([0, 1, 3, 200])
    bid = rng.choice([None, 0.0, 1.0, 1.33, -2.5])
    day = date(2025, 5, 25) + timedelta(days=rng.choice([0, 1, 6, 7, 8]))
    updated_at = f"2025-06-0{rng.randint(1, 4)} {rng.choice(['00:00:00', '23:59:59'])}"
    invalid_timestamps = ["", "2025-06-31 00:00:00", "2025-06-02T10:00:00"]
    count_columns = ["conversion", "qualified_application", "disqualified_application"]
    return {name: rng.randrange(3) for name in count_columns} | {
        "dates": rng.choice([day, day, day, None]),
        "hours": rng.choice([0, 0, 0, 23, None]),
        "job_id": rng.choice(JOBS),
        "campaign_id": rng.choice([10, 10, 10, 0, None]),
        "group_id": rng.choice([None, None, None, 0]),
        "publisher_id": rng.choice([5] * 15 + PUBLISHERS),
        "company_id": rng.choice([7, 8, 0, None]),
        "clicks": clicks,
        "bid_set": bid,
        "spend_hour": rng.choice([None, 0.0, 0.5, float(round((bid or 0) * clicks))]),
        "sources": rng.choice(["Kafka-Streaming", "by hand ", "'é😀'", ""]),
        "updated_at": rng.choice([updated_at] * 8 + invalid_timestamps),
    }


def _logged_fact(rng: random.Random, id_: int) -> dict:
    bid_count = rng.choice([0, 1, 8, 200])
    return _fact(rng) | {
        "id": id_,
        "run_id": rng.choice([1, 1, 2, 5_000_000_000]),
        "batch_id": rng.randrange(4),
        "bid_count": bid_count,
        "bid_sum": rng.choice([0, 1, -1, 201]) if bid_count else 0,
    }


def _legacy_lines(rng: random.Random) -> list[dict]:
    edge_cases = [
        "",
        " 1",
        "+1",
        "1.",
        ".5",
        "1e2",
        "٣",
        '"1"',
        "1,2",
        "24",
        "-0",
        "007",
        "9" * 19,
    ]
    edge_cases += ["2025-02-30", "2025-5-25", "0000-01-01"]
    lines = []
    for file_name in ("a.csv", "B.csv", "é.csv", "￮.csv", "😀.csv"):
        csv_lines = [",".join(LEGACY_FACT), "", "1,2,3"]
        for _ in range(80):
            fact = _fact(rng) | {
                "id": rng.randrange(200),
                "impressions": rng.choice([0, 50, -3]),
            }
            fact[rng.choice([*FACT, "impressions"])] = None
            if rng.random() < 0.4:
                fact[rng.choice([*LEGACY_FACT, "dates", "hours"])] = rng.choice(
                    edge_cases
                )
            csv_lines.append(
                ",".join("" if fact[n] is None else str(fact[n]) for n in LEGACY_FACT)
            )
        lines += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(csv_lines, 1)
        ]
    return lines
