"""Polling the search API and publishing the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions.json_text import object_keys
from jobstrata.functions.postings import company_name
from jobstrata.operators.ordered import KeyOrder, row_number, running_max, scan_in_order
from jobstrata.operators.paging import (
    follow_cursors,
    build_job_messages,
    has_failed,
    explode_page_items,
    get_search_outcomes,
)
from jobstrata.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from jobstrata.sources.search_api import SearchApi
from jobstrata.sources.tables import read_table
from jobstrata.sources.topics import FolderTopic, Topic
from jobstrata.storage import files
from jobstrata.storage.appending import append_missing, find_missing_rows
from jobstrata.storage.catalog import STREAMED_SILVER_TABLE, LakeCatalog
from jobstrata.storage.lake import Lake
from jobstrata.storage.workspace import materialise
from jobstrata.streaming.main_stream import MainStream

log = logging.getLogger(__name__)


def publish_runs(
    runs: DataFrame,
    responses: DataFrame,
    topic: Topic,
    lake: Lake,
    key_order: Sequence[str] = (),
) -> int:
    """Publish the jobs of every run whose searches all succeeded, and return the number of failed runs.

    A failed run publishes nothing, so a retry cannot duplicate partially published output. Failed requests are
    written to the lake's ``failed_requests`` folder. Messages are keyed by job id and include their search
    country. With ``key_order``, messages that share a key are also sent together and in that order.
    """
    requests = materialise(follow_cursors(runs, responses))
    topic.publish(build_job_messages(requests, responses), key_order)
    failures = requests.filter(F.col("fault").isNotNull()).select(
        "run_id", "country", "page_no", "fault"
    )
    failed_run_count = failures.select("run_id").distinct().count()
    if failed_run_count:
        append_missing(lake.path("failed_requests"), failures, ["run_id", "country"])
        log.warning(
            "%d runs failed and published nothing; see %s",
            failed_run_count,
            lake.path("failed_requests"),
        )
    return failed_run_count


def poll_live(api: SearchApi, runs: DataFrame, topic: Topic, lake: Lake) -> int:
    """Call the API for runs that are not yet recorded, then publish them and return as :func:`publish_runs` does.

    Runs and attempts are recorded in the lake for reporting. A run that was interrupted after fetching resumes
    from its stored responses, so it never publishes a mix of two fetches.
    """
    runs = materialise(find_missing_rows(lake.table("poll_runs"), runs, ["run_id"]))
    responses_path = lake.table("api_responses")
    api.fetch(find_missing_rows(responses_path, runs, ["run_id"])).write.mode(
        "append"
    ).parquet(responses_path)
    first_run_id = runs.agg(F.min("run_id")).first()[0]
    responses = read_table(lake.spark, lake.folder, "api_responses").filter(
        F.col("run_id") >= first_run_id
    )
    failed_run_count = publish_runs(runs, responses, topic, lake, ARRIVAL_ORDER)
    append_missing(lake.table("poll_runs"), runs, ["run_id"])
    return failed_run_count


def next_run_id(lake: Lake) -> int:
    """Return the id after the last recorded run. An interrupted run is not recorded, so its id is reused."""
    if not files.exists(lake.spark, lake.table("poll_runs")):
        return 1
    return (
        read_table(lake.spark, lake.folder, "poll_runs").agg(F.max("run_id")).first()[0]
        or 0
    ) + 1


def ingest_api_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each job from a successful run as one JSON message, and return the topic's contents.

    This replays recorded responses; :func:`poll_live` is the equivalent for the live API. A country listed twice
    in a run is published twice, and jobs keep all their source fields.
    """
    published = _publish_recorded(Lake(spark, output_dir), data_dir).read(spark)
    return published.select(
        "run_id",
        "country",
        "page_no",
        "item_no",
        "job_id",
        F.col("payload").cast("string"),
    )


def poll_to_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: API pages to the topic, and the topic to Bronze, dead letters, Silver and Gold.

    Gold is initialised from the ``jobs_gold`` table. Each job ends up in the state from its latest run, timestamped
    with that run's start time.
    """
    lake = Lake(spark, output_dir)
    lake.gold.start_from(read_table(spark, data_dir, "jobs_gold"))
    MainStream(_publish_recorded(lake, data_dir), lake).run()
    return lake.gold.read().select(
        "id", "job_title", "company_name", "location_name", "published", "updated_at"
    )


def poll_to_country_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Propagate each job's search country from the poll through the topic to Silver's partitions, and read them back.

    Returns one row per valid message, so a job found in several countries has rows for each.
    ``delivery_no`` numbers a job's rows in publish order. Invalid messages go to the dead-letter sink.
    """
    lake = Lake(spark, output_dir)
    topic = FolderTopic(lake.path("topic"), files_per_batch)
    publish_runs(*_recorded(spark, data_dir), topic, lake, ARRIVAL_ORDER)
    MainStream(topic, lake).run(["dead_letters", "silver"])

    catalog = LakeCatalog(spark, lake.folder)
    catalog.register_streamed_silver(lake.silver)
    silver = catalog.read(STREAMED_SILVER_TABLE)
    return scan_in_order(
        silver, ["id"], ["ingested_at", *MESSAGE_KEY], delivery_no=row_number()
    ).select(
        "id",
        "delivery_no",
        "country",
        "ingestion_date",
        "ingested_at",
        "title",
        "location",
        company_name(),
    )


def rest_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each search, to expose failures and silent truncation at the page limit.

    Returns one row per run and country. ``outcome`` is ``complete`` if pagination finished and ``capped`` if the
    page limit was reached first. ``no_answer``, ``http_error`` and ``bad_page`` indicate why a request failed.
    """
    runs, responses = _recorded(spark, data_dir)
    outcomes = get_search_outcomes(runs, follow_cursors(runs, responses))
    return outcomes.select("run_id", "country", "outcome", "pages_read", "job_count")


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the items of every valid recorded page, whether or not a search reached it."""
    responses = read_table(spark, data_dir, "api_responses")
    pages = responses.filter(
        (F.col("status") < 400) & object_keys(F.col("body")).isNotNull()
    )
    return explode_page_items(pages.select("response_id", "body"))


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each successful run's per-country results, keeping duplicates, and number the rows."""
    runs, responses = _recorded(spark, data_dir)
    jobs = build_job_messages(materialise(follow_cursors(runs, responses)), responses)
    return jobs.select(
        "run_id", (F.col("msg_offset") + 1).alias("feed_no"), "country", "job_id"
    )


def ingestion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's status and published job count, with its schedule's last success and failure streak so far.

    Runs with the same search title and country list form a schedule.
    """
    runs, responses = _recorded(spark, data_dir)
    totals = (
        get_search_outcomes(runs, follow_cursors(runs, responses))
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("search_count"),
            F.count_if(F.col("outcome") == "capped")
            .cast("int")
            .alias("capped_searches"),
            (~F.bool_or(has_failed())).alias("succeeded"),
            F.sum(F.col("job_count") * F.size("places")).alias("jobs_found"),
        )
    )
    empty_run_defaults = {
        "search_count": 0,
        "capped_searches": 0,
        "succeeded": True,
        "jobs_found": 0,
    }
    run_summaries = materialise(
        runs.join(totals, "run_id", "left").fillna(empty_run_defaults)
    )

    schedule_order = KeyOrder(
        runs, ["search_title", "countries"], ["started_at", "run_id"]
    )
    numbered = schedule_order.scan(run_summaries, run_no=row_number())
    successful_run = F.when(F.col("succeeded"), F.struct("run_no", "started_at"))
    return schedule_order.scan(
        numbered, last_success=running_max(successful_run)
    ).select(
        "run_id",
        "search_count",
        "capped_searches",
        "succeeded",
        F.when(F.col("succeeded"), F.col("jobs_found"))
        .otherwise(0)
        .alias("jobs_published"),
        F.col("last_success.started_at").alias("last_success_at"),
        (F.col("run_no") - F.coalesce("last_success.run_no", F.lit(0))).alias(
            "failure_streak"
        ),
    )


def _recorded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "poll_runs"), read_table(
        spark, data_dir, "api_responses"
    )


def _publish_recorded(lake: Lake, data_dir: str) -> FolderTopic:
    topic = FolderTopic(lake.path("topic"))
    publish_runs(*_recorded(lake.spark, data_dir), topic, lake)
    return topic
