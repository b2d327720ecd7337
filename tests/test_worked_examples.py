"""Tests for reports on small inputs, with expected results computed by hand independently of the SQL definitions."""

import json
from datetime import date

from jobstrata.jobs import JOBS
from tests.tables import at_hour, make_delivery, message, write_tables


def run_report(spark, tmp_path, name, **tables):
    rows = JOBS[name](spark, write_tables(tmp_path, **tables)).toArrow().to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def april(day):
    return date(2026, 4, day)


def test_reverting_to_earlier_state_creates_new_version(spark, tmp_path):
    states = [
        {"title": "x"},
        {"title": "x"},
        {"title": "y", "salary_min": 5.0},
        {"title": "x"},
    ]
    rows = [make_delivery(i, "a", **state) for i, state in enumerate(states)]
    assert run_report(spark, tmp_path, "job_history", silver_jobs=[*rows, rows[1]]) == [
        ("a", 1, at_hour(0), at_hour(2), 2, None, "x", None, None),
        ("a", 2, at_hour(2), at_hour(3), 1, "salary_min,title", "y", 5.0, None),
        ("a", 3, at_hour(3), None, 1, "salary_min,title", "x", None, None),
    ]


def test_gold_daily_changes_use_latest_titled_delivery_per_day(spark, tmp_path):
    deliveries = [
        ("old", 1, "other"),
        ("old", 2, "t"),
        ("new", 3, "t"),
        ("new", 25, "u"),
        ("new", 26, None),
        ("x", 72, None),
    ]
    silver = [
        make_delivery(i, job_id, hours, title=title)
        for i, (job_id, hours, title) in enumerate(deliveries)
    ]
    gold = [{"id": "old", "job_title": "t"}, {"id": "idle", "job_title": "t"}]
    assert run_report(
        spark,
        tmp_path,
        "gold_daily_changes",
        silver_jobs=silver + silver[-1:],
        jobs_gold=gold,
    ) == [
        (april(1), 1, 0, 1, 0, 3),
        (april(2), 0, 1, 0, 1, 3),
        (april(4), 0, 0, 0, 1, 3),
    ]


def test_consumer_lag_uses_offsets_available_at_commit_time(spark, tmp_path):
    commits = [
        {
            "sink": "gold",
            "partition_id": 0,
            "committed_at": at_hour(hours),
            "next_offset": offset,
        }
        for hours, offset in [(5, 0), (10, 4), (10, 8), (15, 30), (20, 11)]
    ]
    messages = [message(10, {}), message(20, {})]
    assert run_report(
        spark, tmp_path, "consumer_lag", sink_commits=commits, job_messages=messages
    ) == [
        ("gold", 0, at_hour(5), 0, None, 0),
        ("gold", 0, at_hour(10), 8, 11, 3),
        ("gold", 0, at_hour(15), 30, 11, 0),
        ("gold", 0, at_hour(20), 11, 21, 10),
    ]


def test_advert_matches_nearest_job_within_three_days(spark, tmp_path):
    job = {"job_title": "Data Engineer", "company_name": "ACME, Inc."}
    advert = {"title": "data-engineer", "company": {"display_name": "acme inc"}}
    gold = [
        job | {"id": job_id, "published": at_hour(hours)}
        for job_id, hours in [("b", 0), ("a", 2)]
    ]
    created_hours = {"tie": 1, "before": -0.5, "edge": 74, "late": 74.01}
    adverts = [
        advert | {"id": advert_id, "created": at_hour(hour).isoformat()}
        for advert_id, hour in created_hours.items()
    ]
    files = [{"file_name": "a.json", "file_text": json.dumps(adverts)}]
    assert run_report(
        spark, tmp_path, "cross_feed_matches", jobs_gold=gold, legacy_files=files
    ) == [
        ("before", "b", 1_800),
        ("edge", "a", 259_200),
        ("late", None, None),
        ("tie", "a", 3_600),
    ]


def test_volume_alerts_compare_against_trailing_week_median(spark, tmp_path):
    days = [
        day
        for day, volume in enumerate([4, 4, 4, 4, 4, 4, 4, 2, 8, 1, 0, 9])
        for _ in range(volume)
    ]
    silver = [make_delivery(i, "a", 24 * day) for i, day in enumerate(days)]
    alerts = run_report(
        spark, tmp_path, "ingest_volume_alerts", silver_jobs=silver + silver[-1:]
    )
    assert alerts[6:] == [
        ("unknown", april(7), 4, None, "none"),
        ("unknown", april(8), 2, 4, "none"),
        ("unknown", april(9), 8, 4, "none"),
        ("unknown", april(10), 1, 4, "low"),
        ("unknown", april(11), 0, 4, "silent"),
        ("unknown", april(12), 9, 4, "high"),
    ]


def test_job_stays_listed_across_weeks_without_deliveries(spark, tmp_path):
    deliveries = [("a", 1), ("a", 13), ("b", 5), ("c", 6)]
    silver = [
        make_delivery(i, job_id, 24 * (day - 1))
        for i, (job_id, day) in enumerate(deliveries)
    ]
    assert run_report(spark, tmp_path, "listing_survival", silver_jobs=silver) == [
        (date(2026, 3, 30), 0, 2, 2, 1.0),
        (date(2026, 3, 30), 1, 2, 1, 0.5),
        (date(2026, 3, 30), 2, 2, 1, 0.5),
        (april(6), 0, 1, 1, 1.0),
        (april(6), 1, 1, 0, 0.0),
    ]
