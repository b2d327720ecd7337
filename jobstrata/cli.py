"""The command line. Every command is one Spark application that a scheduler can call.

The exit status is 0 only if the whole command succeeded.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jobstrata.jobs import JOBS, JOBS_BY_CATEGORY, Job, summary
from jobstrata.operators import paging
from jobstrata.plans.ingestion.polling import next_run_id, poll_live
from jobstrata.plans.ingestion.raw_files import clean_dump_folder, scan_advert_folder
from jobstrata.plans.lake.recovery import rebuild_layers
from jobstrata.session import build_session, create_single_row_df
from jobstrata.sources.search_api import SearchApi
from jobstrata.sources.topics import FolderTopic, KafkaTopic, Topic
from jobstrata.storage.databases import configured_database, serving_database
from jobstrata.storage.gold import DatabaseGold
from jobstrata.storage.lake import Lake
from jobstrata.storage.versioned import superseded_folders
from jobstrata.streaming.analytics.changes import ChangeFilter
from jobstrata.streaming.analytics.company_counts import CompanyCounts
from jobstrata.streaming.analytics.counters import IngestCounters
from jobstrata.streaming.analytics.enrichment import SkillEnrichment
from jobstrata.streaming.analytics.listings import ListingPeriods
from jobstrata.streaming.analytics.trending import TrendingSkills
from jobstrata.streaming.layers.feeds import archive_topic, stream_skill_events
from jobstrata.streaming.layers.health import HealthLog
from jobstrata.streaming.main_stream import MainStream

TOKEN_ENV_VAR = "JOBSTRATA_API_TOKEN"
KAFKA_SCHEME = "kafka://"
# Every batch of a live result searches its stored state, which large batches spread over more messages.
LIVE_BATCH_MESSAGES = 1_000_000
LIVE_RESULTS = {
    "changed_jobs": ChangeFilter,
    "company_counts": CompanyCounts,
    "ingest_counters": IngestCounters,
    "listing_periods": ListingPeriods,
    "trending_skills": TrendingSkills,
}

_OPTION_HELP = {
    "output_dir": "where the job stores its tables; by default scratch space that ends with the run",
    "files_per_batch": "the most topic files in one batch",
    "strict": "fail on a job without a title instead of setting it aside",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Runs one command and returns its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "poll" and not os.environ.get(TOKEN_ENV_VAR):
        parser.error(f"set the API's bearer token in {TOKEN_ENV_VAR}")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobstrata").setLevel(logging.INFO)
    if args.command == "list":
        for subject, jobs in JOBS_BY_CATEGORY.items():
            print(
                subject,
                *(f"  {job.__name__:28}{summary(job)}" for job in jobs),
                sep="\n",
                end="\n\n",
            )
        return 0
    return args.action(spark or build_session(), args) or 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job over a folder of tables, and print or save its result."""
    job = JOBS[args.job]
    result = job(
        spark,
        args.data_dir,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=40)


def poll(spark: SparkSession, args: argparse.Namespace) -> int:
    """Search the live API once and publish the jobs to a topic. A failed search publishes nothing."""
    api = SearchApi(args.api_url, os.environ[TOKEN_ENV_VAR])
    lake = Lake(spark, args.lake)
    settings = {
        name: getattr(args, name)
        for name in ("search_title", "countries", "max_pages", "page_limit")
    }
    this_run = create_single_row_df(
        spark,
        run_id=F.lit(next_run_id(lake)).cast("long"),
        started_at=datetime.now(UTC),
        **settings,
    )
    return 1 if poll_live(api, this_run, open_topic(args.topic), lake) else 0


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed Bronze, the dead letters, Silver and Gold from the job topic, and record each batch's health."""
    database = configured_database(spark)
    main_stream = MainStream(
        open_topic(args.topic, args.batch_limit),
        Lake(spark, args.lake),
        gold=database and DatabaseGold(database),
        dead_letter_topic=args.dead_letter_topic,
        strict=args.strict,
    )
    main_stream.run(interval=args.interval, watch=HealthLog(main_stream))


def skill_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the skill events that arrive from now on to the serving database."""
    lake = Lake(spark, args.lake)
    database = serving_database(spark, lake.folder)
    stream_skill_events(
        open_topic(args.topic, args.batch_limit),
        database,
        lake.checkpoints,
        interval=args.interval,
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a topic into a lake, where the jobs that read messages can then run."""
    archive_topic(
        open_topic(args.topic, args.batch_limit),
        Lake(spark, args.lake),
        args.table,
        interval=args.interval,
    )


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one of the live results current in a lake. Trending skills come from the skill topic."""
    result = LIVE_RESULTS[args.result](spark, Lake(spark, args.lake).folder)
    result.run(
        open_topic(args.topic, args.batch_limit, LIVE_BATCH_MESSAGES), args.interval
    )


def enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep giving each job of the job topic the skill events that arrive around it."""
    topics = (
        open_topic(address, args.batch_limit, LIVE_BATCH_MESSAGES)
        for address in (args.topic, args.skill_topic)
    )
    SkillEnrichment(spark, Lake(spark, args.lake).folder).run(*topics, args.interval)


def register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a lake's Bronze, Silver and Gold names in the catalog, which later loads keep current, and list them."""
    catalog = Lake(spark, args.lake).register(args.database)
    spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": catalog.name}).show(
        truncate=False
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a lake that newer table versions have replaced, and which are safe to delete."""
    for path in superseded_folders(spark, args.lake):
        print(path)


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build Silver and Gold anew from a lake's Bronze, in its folder "rebuilt"."""
    lake = Lake(spark, args.lake)
    rebuild_layers(lake.read_bronze(), lake.path("rebuilt"))


def compact_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a lake's Gold as one plain Parquet folder and print its path. Stop the stream first."""
    print(Lake(spark, args.lake).gold.compact())


def clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of JSON-lines dumps, or flatten one of multi-line advert files, into a lake."""
    read = scan_advert_folder if args.adverts else clean_dump_folder
    read(spark, args.folder, Lake(spark, args.lake).folder)


def open_topic(
    address: str,
    batch_limit: int | None = None,
    kafka_limit: int = KafkaTopic.messages_per_batch,
) -> Topic:
    """The topic at ``kafka://host:port[,host:port]/name``, or else the Parquet folder at that path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, name = address.removeprefix(KAFKA_SCHEME).split("/")
    return KafkaTopic(servers, name, batch_limit or kafka_limit)


def kafka_topic(address: str) -> KafkaTopic:
    """Like :func:`open_topic`, where a folder will not do."""
    if not address.startswith(KAFKA_SCHEME):
        raise ValueError(address)
    return open_topic(address)


def instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names a zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobstrata", description="A Spark lake for feeds of job postings."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs that 'run' knows.")

    runner = commands.add_parser("run", help=run.__doc__)
    runner.set_defaults(action=run)
    jobs = runner.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see 'jobstrata list'"
    )
    for name, job in JOBS.items():
        _add_job_arguments(jobs.add_parser(name, description=job.__doc__), job)

    on_lake = argparse.ArgumentParser(add_help=False)
    on_lake.add_argument("lake", help="the lake's folder")
    on_topic = argparse.ArgumentParser(add_help=False, parents=[on_lake])
    on_topic.add_argument(
        "--topic",
        required=True,
        help=f"{KAFKA_SCHEME}HOST:PORT/NAME, or a Parquet folder",
    )
    streaming = argparse.ArgumentParser(add_help=False, parents=[on_topic])
    streaming.add_argument(
        "--interval", help="keep running, e.g. '1 minute'; by default stop when drained"
    )
    streaming.add_argument(
        "--batch-limit", type=int, help="most Kafka messages, or files, per batch"
    )

    def add(
        action: Callable, shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=[shared]
        )
        added.set_defaults(action=action)
        return added

    command = add(poll, on_topic)
    command.add_argument(
        "--api-url",
        required=True,
        help=f"the search endpoint; set its token in {TOKEN_ENV_VAR}",
    )
    command.add_argument("--search-title", default=paging.DEFAULT_TITLE)
    command.add_argument(
        "--countries", default=paging.DEFAULT_COUNTRIES, help="comma-separated codes"
    )
    command.add_argument("--max-pages", type=int, default=paging.DEFAULT_MAX_PAGES)
    command.add_argument("--page-limit", type=int, default=paging.DEFAULT_PAGE_LIMIT)
    command = add(stream, streaming)
    command.add_argument(
        "--dead-letter-topic", type=kafka_topic, help="by default a folder in the lake"
    )
    command.add_argument("--strict", action="store_true", help=_OPTION_HELP["strict"])
    add(skill_stream, streaming)
    add(archive, streaming).add_argument(
        "table", choices=("job_messages", "skill_messages")
    )
    add(live, streaming).add_argument("result", choices=LIVE_RESULTS)
    add(enrich, streaming).add_argument("--skill-topic", required=True)
    add(register, on_lake).add_argument("--database", default="job_lake")
    add(rebuild, on_lake)
    add(compact_gold, on_lake)
    add(superseded, on_lake)
    command = add(clean_files, on_lake)
    command.add_argument("folder", help="where the *.json files lie")
    command.add_argument(
        "--adverts", action="store_true", help="the files are lists of adverts"
    )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """A job's parameters after the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    command.add_argument("data_dir", help="the folder that holds the input tables")
    command.add_argument(
        "--save-to", help="a new folder for the whole result, as Parquet"
    )
    for option in _get_job_options(job):
        kind, *_ = get_args(option.annotation) or (option.annotation,)
        values = "+" if get_origin(option.annotation) is Sequence else None
        parsing = {"type": instant if kind is datetime else kind, "nargs": values}
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            **{"action": "store_true"} if kind is bool else parsing,
            default=option.default,
            help=_OPTION_HELP.get(option.name, "default: %(default)s"),
        )
