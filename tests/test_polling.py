"""Tests for cursor pagination over live and recorded responses, and for publishing to topics."""

import io
import json
from dataclasses import replace
from unittest.mock import Mock
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from jobstrata.operators.paging import follow_cursors
from jobstrata.plans.ingestion.polling import poll_live, rest_paged_scan
from jobstrata.plans.ingestion.publishing import publish_keyed_messages
from jobstrata.sources import search_api
from jobstrata.sources.search_api import HttpResponse, SearchApi
from jobstrata.sources.tables import read_table
from jobstrata.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from jobstrata.storage.lake import Lake
from tests import search_service
from tests.comparing import assert_same_rows
from tests.tables import at_hour, make_df, message, make_table_df, write_tables


@pytest.fixture(scope="module")
def polled(spark, tmp_path_factory):
    """Return a lake populated by executing four live poll runs and then rerunning all of them."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("polled")))
    api = SearchApi(
        search_service.URL, search_service.TOKEN, transport=search_service.transport
    )
    run_configs = [
        {
            "run_id": run_id,
            "started_at": at_hour(run_id),
            "countries": countries,
            "max_pages": 3,
        }
        for run_id, countries in enumerate([None, " us", "za,fr", "za,gb"])
    ]
    runs_df = make_table_df(spark, "poll_runs", run_configs)
    topic = FolderTopic(lake.path("topic"))
    assert [poll_live(api, runs_df, topic, lake) for _ in range(2)] == [2, 0]
    return lake


def read_published_payloads(lake):
    rows = (
        FolderTopic(lake.path("topic"))
        .read(lake.spark)
        .orderBy("partition_id", "msg_offset")
        .collect()
    )
    return [json.loads(row.payload) for row in rows]


def test_pages_are_published_in_order_exactly_once(polled):
    assert [job["id"] for job in read_published_payloads(polled)] == [
        "ZA-0",
        "ZA-1",
        "US-0",
        "US-1",
        "US-2",
    ]


def test_cursor_is_sent_only_after_first_request(polled):
    first, second = read_published_payloads(polled)[:2]
    base_query = {
        "title": "data engineer",
        "location": "ZA",
        "limit": "20",
        "extra_fields": "description",
    }
    assert (first["query"], second["query"], first["timeout"]) == (
        base_query,
        base_query | {"next_page": "+"},
        30,
    )


def test_failed_requests_are_recorded(spark, polled):
    failures_df = spark.read.parquet(polled.path("failed_requests"))
    assert sorted(map(tuple, failures_df.collect())) == [
        (2, "fr", 1, "bad_page"),
        (3, "gb", 1, "no_answer"),
    ]


def test_transient_error_is_retried_four_times(spark, polled):
    assert (
        read_table(spark, polled.folder, "api_responses").filter("status = 429").count()
        == 5
    )


def test_rest_paged_scan_reports_live_poll_outcomes(spark, polled):
    outcomes_df = rest_paged_scan(spark, polled.folder).filter("run_id < 2")
    assert sorted(map(tuple, outcomes_df.collect())) == [
        (0, "za", "complete", 2, 2),
        (1, "us", "capped", 3, 3),
    ]


def test_interrupted_poll_resumes_from_recorded_responses(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    runs_df = make_table_df(
        spark, "poll_runs", [{"run_id": 1, "started_at": at_hour(0)}]
    )
    api = SearchApi(
        search_service.URL, search_service.TOKEN, transport=search_service.transport
    )
    with pytest.raises(ConnectionError):
        poll_live(api, runs_df, Mock(publish=Mock(side_effect=ConnectionError)), lake)
    unauthorised_api = replace(api, token="made-up-and-wrong")
    assert (
        poll_live(unauthorised_api, runs_df, FolderTopic(lake.path("topic")), lake) == 0
    )
    assert [job["id"] for job in read_published_payloads(lake)] == ["ZA-0", "ZA-1"]


def test_token_is_required_and_hidden_from_repr():
    with pytest.raises(ValueError, match="token"):
        SearchApi(search_service.URL, "")
    assert search_service.TOKEN not in repr(
        SearchApi(search_service.URL, search_service.TOKEN)
    )


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            HTTPError(search_service.URL, 429, "", {"Retry-After": "7"}, io.BytesIO()),
            HttpResponse(429, None, 7),
        ),
        (HTTPError(search_service.URL, 404, "", {}, io.BytesIO()), HttpResponse(404)),
        (TimeoutError(), HttpResponse(None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, reply):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr(search_api, "urlopen", raise_error)
    assert search_api.http_get(search_service.URL, {}, 1) == reply


def test_long_and_short_cursor_chain_strategies_match(spark, odd_dir):
    input_dfs = read_table(spark, odd_dir, "poll_runs"), read_table(
        spark, odd_dir, "api_responses"
    )
    assert_same_rows(
        follow_cursors(*input_dfs, short_chain=0), follow_cursors(*input_dfs)
    )


def test_cyclic_cursor_is_followed_up_to_large_page_limit(spark, tmp_path):
    page = {"run_id": 1, "country": "ZA", "requested_at": at_hour(0), "status": 200}
    page["body"] = json.dumps({"data": [{}, {}], "pagination": {"next_page": "again"}})
    data_dir = write_tables(
        tmp_path,
        poll_runs=[{"run_id": 1, "started_at": at_hour(0), "max_pages": 70_000}],
        api_responses=[
            page | {"response_id": 1},
            page | {"response_id": 2, "page_cursor": "again"},
        ],
    )
    assert rest_paged_scan(spark, data_dir).collect() == [
        (1, "za", "capped", 70_000, 140_000)
    ]


def test_keyed_messages_are_stored_sorted_by_key_and_sequence(spark, odd_dir, tmp_path):
    counts = [
        publish_keyed_messages(spark, odd_dir, str(tmp_path)).count() for _ in range(2)
    ]
    part_files = sorted((tmp_path / "keyed_topic").glob("*.parquet"))
    stored_keys = [
        (row["msg_key"], row["key_seq"])
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert stored_keys == sorted(stored_keys)
    assert counts == [300, 300]


def test_kafka_reads_from_earliest_offset_or_timestamp():
    topic = KafkaTopic(
        "broker.example:9092", "jobs.raw", options={"failOnDataLoss": "true"}
    )
    expected = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "failOnDataLoss": "true",
    }
    assert topic.reader_options().items() >= expected.items()
    assert topic.reader_options(at_hour(0))["startingTimestamp"] == "1775001600000"
    assert (
        topic.writer_options().items()
        >= {"kafka.acks": "all", "topic": "jobs.raw"}.items()
    )


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = make_df(
        spark,
        "partition int, offset long, timestamp timestamp, value binary",
        [(0, 4, at_hour(4), b"{}")],
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.toArrow().to_pylist() == [message(4, "{}")]
    assert to_kafka_records(messages_df).toArrow().to_pylist() == [
        {"key": None, "value": b"{}"}
    ]


def test_kafka_records_preserve_message_key_and_country(spark):
    records_df = to_kafka_records(
        make_df(
            spark, "msg_key string, payload string, country string", [("a", "{}", "za")]
        )
    )
    messages_df = from_kafka_records(
        records_df.selectExpr(
            "*", "0 AS partition", "0L AS offset", "now() AS timestamp"
        )
    )
    assert (records_df.first().key, messages_df.first().country) == (b"a", "za")
