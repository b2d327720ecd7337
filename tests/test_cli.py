"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from jobstrata import cli
from jobstrata.jobs import JOBS
from jobstrata.sources.topics import FolderTopic, KafkaTopic
from jobstrata.storage.databases import configured_database
from jobstrata.storage.gold import DatabaseGold
from tests.tables import make_delivery, make_messages, write_tables


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in readme
    ] == []


def test_run_accepts_job_parameters_as_options(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "flags")
    options = ["--skills", "C++", "R", "--show", "0", "--save-to", output_path]
    assert cli.main(["run", "skill_flags", odd_dir, *options], spark) == 0
    assert spark.read.parquet(output_path).columns[-2:] == [
        "requires_c++",
        "requires_r",
    ]


def test_topics_are_resolved_from_uris():
    assert cli.open_topic("kafka://a:1,b:2/jobs.raw", 50) == KafkaTopic(
        "a:1,b:2", "jobs.raw", 50
    )
    assert cli.open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    with pytest.raises(SystemExit):
        cli.main(
            ["stream", "lake", "--topic", "topic", "--dead-letter-topic", "folder"]
        )


def test_gold_is_written_to_database_when_configured(spark, configure, tmp_path):
    configure({"spark.jobstrata.jdbc.url": f"jdbc:derby:{tmp_path}/served;create=true"})
    data_dir = write_tables(
        tmp_path / "data", job_messages=make_messages({"id": "a", "title": "t"})
    )
    cli.main(
        [
            "stream",
            str(tmp_path / "lake"),
            "--topic",
            f"{data_dir}/job_messages.parquet",
        ],
        spark,
    )
    assert [
        row.id for row in DatabaseGold(configured_database(spark)).read().collect()
    ] == ["a"]


def test_live_enrich_and_skill_stream_commands_write_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", job_messages=make_messages({"id": "a"}))
    lake_dir = tmp_path / "lake"
    job_topic, skill_topic = (
        f"{data_dir}/{name}_messages.parquet" for name in ("job", "skill")
    )
    cli.main(["live", str(lake_dir), "ingest_counters", "--topic", job_topic], spark)
    cli.main(
        ["enrich", str(lake_dir), "--topic", job_topic, "--skill-topic", skill_topic],
        spark,
    )
    cli.main(["skill-stream", str(lake_dir), "--topic", skill_topic], spark)
    for table in (
        "ingest_counters/hours",
        "skill_enrichment/jobs",
        "database/skill_events",
    ):
        assert list((lake_dir / table).rglob("_SUCCESS"))


def test_strict_mode_fails_on_missing_title(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        job_messages=make_messages({"id": "a"}),
        silver_jobs=[make_delivery(1, "a")],
    )
    stream_command = [
        "stream",
        str(tmp_path / "lake"),
        "--topic",
        f"{data_dir}/job_messages.parquet",
    ]
    for command in (
        stream_command,
        ["run", "gold_upsert", data_dir],
        ["run", "gold_rule_check", data_dir],
    ):
        with pytest.raises(Exception, match="Job a lacks an id or a title"):
            cli.main([*command, "--strict"], spark)
