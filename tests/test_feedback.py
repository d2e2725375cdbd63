"""Tests for feedback validation, upserts and summary statistics."""

import json
import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from nextreel.feedback import monitoring
from nextreel.feedback.inbox import validate_inbox
from nextreel.feedback.interactions import interactions
from nextreel.functions.events import EVENT_FIELDS
from nextreel.jobs import feedback as jobs
from nextreel.plans.feedback import approx_feedback_quantiles, approx_title_audience
from nextreel.sources.store import Store
from nextreel.sources.tables import FEEDBACK, FEEDBACK_INBOX
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_before_publishing,
    get_physical_plan,
    rows,
    run_sql,
    write_rows,
)


def make_event_payload(extra_json="", **overrides):
    defaults = {
        "event_id": "e",
        "user_id": 1,
        "item_id": 2,
        "ts": "2025-03-04T05:06:07Z",
        "weight": 1,
    }
    return json.dumps(defaults | overrides)[:-1] + extra_json + "}"


# Synthetic payloads keyed by expected outcome. Most are intentionally invalid.
PAYLOADS = {
    "accepted": [
        f" {make_event_payload()}\n",
        make_event_payload(user_id=-(2**63), item_id=2**63 - 1, weight=1e-300),
        make_event_payload(client={"weight": 0, "user_id": "x"}, seal="forged"),
        make_event_payload(', "weight": 2', weight=0),
        make_event_payload(ts="2024-02-29T23:59:59.123456-23:59"),
    ],
    "malformed": [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            f"[{make_event_payload()}]",
            make_event_payload()[:-1],
            make_event_payload() + make_event_payload(),
        ),
        *(
            make_event_payload() + " x",
            f"{make_event_payload()},{make_event_payload()}",
            make_event_payload() + "]",
            make_event_payload() + ',{"seal":"0"}]',
        ),
        *(
            make_event_payload(","),
            make_event_payload(', "x": NaN'),
            make_event_payload(', "x": 01'),
            make_event_payload().replace('"', "'"),
        ),
    ],
    "bad_id": [
        *(
            "{}",
            make_event_payload(event_id=""),
            make_event_payload(event_id=7),
            make_event_payload(user_id="1"),
            make_event_payload(user_id=1.0),
        ),
        *(
            make_event_payload(item_id=2**63),
            make_event_payload(item_id=True),
            make_event_payload(', "item_id": 1e2'),
        ),
        *(
            make_event_payload(', "user_id": null'),
            make_event_payload().replace("user_id", "User_id"),
        ),
    ],
    "bad_time": [
        make_event_payload(ts=ts)
        for ts in (
            *(
                1741064767,
                None,
                "2025-03-04",
                "2025-03-04T05:06:07",
                "2025-02-29T05:06:07Z",
            ),
            *(
                "2025-03-04T24:00:00Z",
                "2025-03-04T05:06:60Z",
                "2025-03-04T05:06:07.1234567Z",
            ),
            *(
                "2025-03-04T05:06:07+0900",
                "2025-03-04T05:06:07+09:60",
                "2025-03-04T05:06:07Z\n",
            ),
        )
    ],
    "bad_weight": [
        *(
            make_event_payload(weight=0),
            make_event_payload(weight=-1),
            make_event_payload(weight="2"),
            make_event_payload(weight=True),
        ),
        *(make_event_payload(weight=[1]), make_event_payload(', "weight": 1e999')),
    ],
}


def test_validate_inbox_reports_first_failed_check(spark):
    expected = [
        (payload, outcome)
        for outcome, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    inbox_df = spark.createDataFrame(
        [(payload,) for payload, _ in expected], "payload STRING"
    )
    assert_rows_equal(validate_inbox(inbox_df).select("payload", "outcome"), expected)


def test_large_payloads_are_parsed_without_truncation(spark):
    event_id = '"\\\N{CHERRY BLOSSOM}' * 200_000
    payloads = [
        make_event_payload(event_id=event_id, weight=0.1 + 0.2),
        make_event_payload(event_id=event_id)[:1_000_000],
    ]
    validated_df = validate_inbox(
        spark.createDataFrame([(payload,) for payload in payloads], "payload STRING")
    )
    outcomes = rows(
        validated_df.select("outcome", validated_df["event_id"] == event_id, "weight")
    )
    assert outcomes == [("accepted", True, 0.1 + 0.2), ("malformed", None, None)]


def reference_outcome(payload):
    """Return the expected validation outcome using Python's JSON and datetime parsers."""
    try:
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    event_id, *ids, ts, weight = map(fields.get, EVENT_FIELDS)
    ids_are_int64 = all(
        type(value) is int and -(2**63) <= value < 2**63 for value in ids
    )
    if not (isinstance(event_id, str) and event_id and ids_are_int64):
        return "bad_id"
    try:
        ts_pattern = (
            r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
        )
        datetime.fromisoformat(re.fullmatch(ts_pattern, ts)[0])
    except (TypeError, ValueError):
        return "bad_time"
    return (
        "accepted"
        if type(weight) in (int, float) and 0 < weight < math.inf
        else "bad_weight"
    )


def test_fuzzed_payload_outcomes_match_python_reference(spark):
    # Synthetic test data: event payloads with a few random character mutations.
    rng, payloads = random.Random(6), set()
    snippets = [
        *'{}[]",:\\ -+.eE0129\t\n',
        "",
        "null",
        '{"a":1,"a":2}',
        ',"weight":[]',
        "9" * 20,
    ]
    nested_payloads = make_event_payload(
        ', "ts": {"a": 1, "a": {}}, "x": 1'
    ), make_event_payload(', "weight": [{"a": 1, "a": 2}]')
    for _ in range(20_000):
        payload = rng.choice([*PAYLOADS["accepted"], *nested_payloads])
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(payload))
            payload = (
                payload[:position]
                + rng.choice(snippets)
                + payload[position + rng.randrange(2) :]
            )
        payloads.add(payload)
    inbox_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload STRING"
    )
    outcomes = rows(validate_inbox(inbox_df).select("payload", "outcome"))
    assert [
        (payload, actual)
        for payload, actual in outcomes
        if actual != reference_outcome(payload)
    ] == []


def test_ingest_keeps_first_valid_event_and_is_idempotent(spark, tmp_path):
    payloads = [
        make_event_payload(weight=0),
        make_event_payload(ts="2025-03-04T05:06:07.5+09:00"),
        make_event_payload(weight=3),
    ]
    records = [
        (line_number, None, payload) for line_number, payload in enumerate(payloads)
    ]
    inbox_path = write_rows(tmp_path / "in", FEEDBACK_INBOX, records)
    store = Store(spark, tmp_path / "o")
    for _ in range(2):
        jobs.ingest_feedback(spark, inbox_path, store.root)
    assert_rows_equal(
        store.read("events"), [("e", 1, 1, 2, at("2025-03-03 20:06:07.5"), 1.0, 2)]
    )
    assert_rows_equal(
        store.read("quarantine"),
        [(*records[0], "bad_weight"), (*records[2], "duplicate")],
    )


def test_upsert_resumes_after_crash_and_ignores_replays(spark, odd_dir, tmp_path):
    feedback_path = FEEDBACK.location(odd_dir)
    store = Store(spark, tmp_path / "out")
    jobs.upsert_interactions(
        spark, feedback_path, store.root, open_month=date(2025, 10, 20)
    )
    assert store.snapshot().notes["loads"].keys() == {"2025-03-01", "2025-09-01"}
    rows_before_crash = rows(store.read("interactions"))

    with crash_before_publishing(), pytest.raises(InterruptedError):
        jobs.upsert_interactions(spark, feedback_path, store.root)
    assert_rows_equal(store.read("interactions"), rows_before_crash)

    jobs.upsert_interactions(spark, feedback_path, store.root)
    version = store.latest_version()
    jobs.upsert_interactions(spark, feedback_path, store.root)
    replayed_load = jobs.MonthlyLoad(
        date(2025, 9, 1), n_rows=1, until=store.snapshot().notes["merged_until"]
    )
    jobs.merge_load(
        store, replayed_load, interactions(FEEDBACK.read(spark, feedback_path))
    )
    assert store.latest_version() == version
    assert_matches_sql(store.read("interactions"), "interactions_upsert_job", odd_dir)


def test_upsert_continues_partial_month_and_raises_on_late_data(spark, tmp_path):
    feedback_dir = tmp_path / "in"
    store = Store(spark, tmp_path / "out")

    def write_and_upsert(day: str) -> None:
        write_rows(feedback_dir / day, FEEDBACK, [(1, 2, at(day), 1.0, at(day))])
        jobs.upsert_interactions(spark, str(feedback_dir), store.root)

    write_and_upsert("2025-05-03")
    write_and_upsert("2025-05-20")
    assert_rows_equal(
        store.read("interactions"), [(1, 2, 2.0, at("2025-05-20"), date(2025, 5, 1))]
    )
    assert "Aggregate" not in get_physical_plan(store.read("interactions"))
    rerun_plan = get_physical_plan(
        jobs.get_unmerged_feedback(FEEDBACK.read(spark, str(feedback_dir)), store)
    )
    assert re.search(r"PushedFilters: \[.*GreaterThan\(received_at", rerun_plan)
    with pytest.raises(ValueError, match="2025-05"):
        write_and_upsert("2025-05-10")


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    valid_rows = rows(run_sql("valid_feedback", sample_dir))
    pairs = {row[:2] for row in valid_rows}
    values_by_measure = {
        "titles_per_user": Counter(user for user, _ in pairs).values(),
        "users_per_title": Counter(item for _, item in pairs).values(),
        "weight": [row[2] for row in valid_rows],
        "delay_seconds": [
            (received_at - ts).total_seconds()
            for *_, ts, received_at in valid_rows
            if ts
        ],
    }
    estimates = rows(approx_feedback_quantiles(spark, sample_dir))
    assert len(estimates) == 16
    for measure, percent, n_values, estimate in estimates:
        sorted_values = sorted(values_by_measure[measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert n_values == len(sorted_values) and min_rank <= max_rank
        tolerance = n_values / 1000 + 1
        assert min_rank - tolerance <= n_values * percent / 100 <= max_rank + tolerance


def test_audience_estimates_are_within_tolerance_and_row_counts_are_exact(
    spark, sample_dir
):
    users_by_item_month = defaultdict(list)
    for user, item, _, ts, _ in rows(run_sql("valid_feedback", sample_dir)):
        for month in (f"{ts:%Y-%m}", "all") if ts else ():
            users_by_item_month[item, month].append(user)
    estimates = rows(approx_title_audience(spark, sample_dir))
    assert len(estimates) == len(users_by_item_month)
    for item, month, n_rows, approx_users in estimates:
        assert n_rows == len(users_by_item_month[item, month])
        assert approx_users == pytest.approx(
            len(set(users_by_item_month[item, month])), rel=0.05, abs=1
        )


def test_sketches_estimate_audience_over_month_range(spark):
    feedback_df = spark.range(90_000).selectExpr(
        "id % 40000 AS user_id",
        "1L AS item_id",
        "make_timestamp(2025, 1 + int(id / 30000), 15, 0, 0, 0) AS ts",
        "1D AS weight",
    )
    sketches_df = monitoring.build_audience_sketches(feedback_df)
    [estimate] = rows(
        monitoring.estimate_audiences_between(
            sketches_df, date(2025, 2, 9), date(2025, 3, 1)
        )
    )
    assert estimate == (1, 60_000, pytest.approx(40_000, rel=0.03))
