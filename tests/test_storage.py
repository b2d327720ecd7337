"""Atomic tables, Gold's rules, the databases and the shared folder."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jobstrata.operators.ordered import row_number, scan_in_order
from jobstrata.storage import versioned
from jobstrata.storage.appending import find_missing_rows
from jobstrata.storage.databases import CatalogDatabase, JdbcDatabase, serving_database
from jobstrata.storage.files import OwnFolder
from jobstrata.storage.gold import DatabaseGold
from jobstrata.storage.lake import Lake
from jobstrata.storage.versioned import (
    BatchLog,
    KeyedTable,
    SnapshotTable,
    superseded_folders,
)
from jobstrata.storage.workspace import materialise, get_checkpoint_folder
from jobstrata.streaming.main_stream import MainStream
from tests.comparing import plan, rows_scanned
from tests.tables import at_hour, make_df, message, make_message_df, make_messages

PAIR_SCHEMA = "name string, amount long"


def make_pairs_df(spark, **amounts):
    return make_df(spark, PAIR_SCHEMA, amounts.items())


def derby(spark, folder):
    return JdbcDatabase(spark, f"jdbc:derby:{folder};create=true")


def collect_sorted(rows):
    return sorted(map(tuple, rows.collect()))


def test_a_failed_write_leaves_the_earlier_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(make_pairs_df(spark, a=1))
    failing = spark.range(9).select(
        F.lit("b").alias("name"),
        F.expr("if(id = 8, raise_error('lost'), id) AS amount"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing)
    assert collect_sorted(SnapshotTable(spark, str(tmp_path)).read()) == [("a", 1)]
    assert (
        collect_sorted(table.replace(make_pairs_df(spark, c=3)))
        == collect_sorted(table.read())
        == [("c", 3)]
    )


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(make_pairs_df(spark, a=0))
    [from_earlier_run] = tmp_path.iterdir()
    table = SnapshotTable(spark, str(tmp_path))
    for amount in range(4):
        table.replace(make_pairs_df(spark, a=amount))
    assert from_earlier_run.exists()
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(from_earlier_run))


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", PAIR_SCHEMA)
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", PAIR_SCHEMA, ["name"])
    for batch_id, amount in [(0, 1), (1, 2), (1, 99)]:
        log.append(make_pairs_df(spark, a=amount), batch_id)
        keyed.upsert(make_pairs_df(spark, a=amount), batch_id)
    assert collect_sorted(log.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted(keyed.read()) == [("a", 2)]


def test_many_upserts_are_merged_into_few_folders(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], fan_in=3)
    expected = {}
    for number in range(12):
        change = {f"key_{number % 5}": number, "always": number}
        table.upsert(make_pairs_df(spark, **change))
        expected |= change
    assert len(table.versions()) <= 5
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(
        spark.read.parquet(table.compact()).select("name", "amount")
    ) == sorted(expected.items())


def test_a_merged_log_keeps_every_row_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), PAIR_SCHEMA)
    for batch_id in [0, 1, 2, 2, 3, 4, 4]:
        assert collect_sorted(
            log.append(make_pairs_df(spark, a=batch_id), batch_id, fan_in=2)
        ) == [("a", batch_id)]
    assert len(log.versions()) == 2
    assert collect_sorted(log.read()) == [("a", batch_id) for batch_id in range(5)]


@pytest.mark.parametrize("in_database", [False, True])
def test_gold_takes_each_jobs_last_titled_message_whole(spark, tmp_path, in_database):
    lake = Lake(spark, str(tmp_path))
    stream = MainStream(
        None,
        lake,
        DatabaseGold(derby(spark, f"{tmp_path}/derby")) if in_database else None,
    )
    sent = [
        ("a", "v1", 10),
        ("a", "v2", 20),
        ("b", "v1", 30),
        ("a", "v3", None),
        ("a ", "", 0.1234565),
        ("b", None, 5),
    ]
    topic = [
        message(offset, dict(zip(("id", "title", "salary_min"), job)))
        for offset, job in enumerate(sent)
    ]

    # An empty batch, a replay, and an old batch that comes again.
    for batch_id, batch in enumerate([topic[:3], [], topic[3:], topic[3:], topic[:3]]):
        stream.upsert_gold(make_message_df(spark, batch), batch_id)

    gold = (
        stream.gold.read()
        .select("id", "job_title", "salary_min", "updated_at")
        .orderBy("id")
        .toArrow()
    )
    assert [tuple(row.values()) for row in gold.to_pylist()] == [
        ("a", "v3", None, at_hour(3)),
        ("a ", "", Decimal("0.123457"), at_hour(4)),
        ("b", "v1", Decimal(30), at_hour(2)),
    ]
    assert lake.gold_rejects.read().toArrow().to_pylist() == [topic[5]]


def test_an_empty_batch_commits_nothing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    MainStream(None, lake).upsert_gold(
        make_message_df(spark, [message(0, "no job")]), 0
    )
    assert lake.gold.table.versions() == lake.gold_rejects.versions() == []


@pytest.mark.parametrize(
    ("sent", "jobs", "rejects"),
    [
        ([], 0, 0),
        ([None, "", {"id": None, "title": "x"}], 0, 0),
        ([{"id": "a"}, {"id": "a"}], 0, 2),
        ([{"id": "", "title": ""}, {"id": "", "title": ""}], 1, 0),
        ([{"id": "a", "title": "x"}, {"id": "a"}, None], 1, 1),
    ],
)
def test_a_batch_commits_only_to_the_tables_that_it_has_rows_for(
    spark, tmp_path, sent, jobs, rejects
):
    # The broken and incomplete payloads are made up for the test.
    lake = Lake(spark, str(tmp_path))
    MainStream(None, lake).upsert_gold(make_message_df(spark, make_messages(*sent)), 0)
    for table, rows in ((lake.gold.table, jobs), (lake.gold_rejects, rejects)):
        assert table.read().count() == rows and len(table.versions()) == min(rows, 1)


def test_a_batch_is_counted_once(spark, tmp_path, monkeypatch):
    batch = make_message_df(
        spark, make_messages({"id": "a", "title": "x"}, {"id": "b"})
    )
    actions = []

    def recorded(action):
        def run(rows):
            actions.append(action.__name__)
            return action(rows)

        return run

    for name in ("count", "collect", "isEmpty"):
        monkeypatch.setattr(type(batch), name, recorded(getattr(type(batch), name)))
    MainStream(None, Lake(spark, str(tmp_path))).upsert_gold(batch, 0)
    assert len(actions) == 1


@pytest.mark.parametrize("kind", [derby, CatalogDatabase])
def test_database_tables_are_replaced_or_appended_to(spark, tmp_path, kind):
    database = kind(spark, f"{tmp_path}/database")
    for batch_id, rows in enumerate(
        [make_pairs_df(spark, a=1, b=None), make_pairs_df(spark, c=2, d=None, e=900)]
    ):
        database.replace("replaced", rows)
        database.prepare("appended", rows.schema)
        database.append("appended", rows, batch_id)
    assert collect_sorted(database.read("replaced", "amount")) == [
        ("c", 2),
        ("d", None),
        ("e", 900),
    ]
    assert [
        name for name, _ in collect_sorted(database.read("appended", "amount"))
    ] == list("abcde")
    assert database.has_table("replaced") and not database.has_table("missing")


def test_a_catalog_table_is_not_pointed_at_files_with_other_columns(spark, tmp_path):
    database = CatalogDatabase(spark, str(tmp_path))
    database.replace("served", make_pairs_df(spark, a=1))
    with pytest.raises(ValueError, match="other columns"):
        database.replace("served", spark.range(1))
    assert collect_sorted(database.read("served", "amount")) == [("a", 1)]


def test_a_load_that_a_lost_task_doubled_is_repeated(spark, tmp_path, monkeypatch):
    database = derby(spark, f"{tmp_path}/database")
    writer = JdbcDatabase._writer
    extra = [make_pairs_df(spark), make_pairs_df(spark, a=1)]

    def with_extra_rows(self, table, rows, options):
        return writer(self, table, rows.union(extra.pop()), options)

    monkeypatch.setattr(JdbcDatabase, "_writer", with_extra_rows)
    database.replace("served", make_pairs_df(spark, a=1, b=2))
    assert collect_sorted(database.read("served", "amount")) == [("a", 1), ("b", 2)]


def test_a_gold_table_that_a_crash_left_without_its_key_gets_it(spark, tmp_path):
    database = derby(spark, f"{tmp_path}/database")
    schema = make_pairs_df(spark).schema
    database.prepare("keyed", schema)
    for _ in range(2):
        database.prepare_keyed("keyed", schema, "amount", required=[])
    with pytest.raises(Exception, match="duplicate key"):
        database.append("keyed", make_pairs_df(spark, a=1, b=1), 0)


def test_without_a_url_the_catalog_serves(spark, tmp_path):
    assert type(serving_database(spark, str(tmp_path))) is CatalogDatabase


def test_a_few_keys_are_found_in_a_small_share_of_a_large_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "INDEXED_ROW_GROUP", 1_000)
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], indexed=True)
    table.upsert(
        spark.range(200_000).selectExpr("concat('job', id) AS name", "id AS amount")
    )
    table.upsert(make_pairs_df(spark, job7=-1))
    found = table.read(
        make_pairs_df(spark, job7=0, job150000=0, unknown=0).select("name")
    )
    assert collect_sorted(found) == [("job150000", 150_000), ("job7", -1)]
    assert 0 < rows_scanned(found) < 5_000


def test_only_changed_keys_are_resolved_and_the_sql_agrees(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/it's here", PAIR_SCHEMA, ["name"], precedence=["amount"]
    )
    for change in ({"a": 5, "b": 5, "c": 5}, {"a": 4, "b": 6}, {"d": 1}):
        assert collect_sorted(
            spark.sql(table.as_sql()).select("name", "amount")
        ) == collect_sorted(table.read())
        table.upsert(make_pairs_df(spark, **change))
    expected = [("a", 5), ("b", 6), ("c", 5), ("d", 1)]
    assert (
        collect_sorted(spark.sql(table.as_sql()).select("name", "amount"))
        == collect_sorted(table.read())
        == expected
    )
    assert (
        "Exchange hashpartitioning" not in plan(table.read()).partition("LeftAnti")[0]
    )


def test_superseded_folders_are_listed_and_live_ones_never(spark, tmp_path):
    for amount in range(3):
        SnapshotTable(spark, f"{tmp_path}/history").replace(
            make_pairs_df(spark, a=amount)
        )
        KeyedTable(spark, f"{tmp_path}/state/keyed", PAIR_SCHEMA, ["name"]).upsert(
            make_pairs_df(spark, a=amount)
        )
    listed = [
        path.removeprefix("file:") for path in superseded_folders(spark, str(tmp_path))
    ]
    assert listed == sorted(map(str, (tmp_path / "history").iterdir()))[:2]


def test_an_append_compares_only_with_its_own_range_of_keys(spark, tmp_path):
    spark.range(0, 40_000, numPartitions=40).write.mode("append").parquet(str(tmp_path))
    missing = find_missing_rows(str(tmp_path), spark.range(39_999, 40_001), ["id"])
    assert collect_sorted(missing) == [(40_000,)] and rows_scanned(missing) <= 1_000


def test_a_configured_database_comes_first(spark, configure, tmp_path):
    url = f"jdbc:derby:{tmp_path}/named;create=true"
    configure(
        {
            "spark.jobstrata.jdbc.url": url,
            "spark.jobstrata.jdbc.driver": "org.apache.derby.jdbc.EmbeddedDriver",
        }
    )
    database = serving_database(spark, str(tmp_path))
    assert database.url == url and not database.has_table("anything")


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialised_rows_lie_in_the_shared_folder(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("*/rdd-*"))
    stored = materialise(spark.range(5))
    assert set(folder.glob("*/rdd-*")) - before
    assert stored.count() == 5


def test_tasks_that_die_halfway_change_nothing(spark, configure, tmp_path):
    def dying(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    configure(
        {
            "spark.jobstrata.smallestBlock": 20,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rows = spark.range(200, numPartitions=2).withColumn("key", F.lit("hot"))
    numbered = scan_in_order(
        rows.mapInArrow(dying, rows.schema), ["key"], ["id"], place=row_number()
    )
    stored = SnapshotTable(spark, str(tmp_path)).replace(numbered.drop("key"))
    assert collect_sorted(stored) == [(number, number + 1) for number in range(200)]
