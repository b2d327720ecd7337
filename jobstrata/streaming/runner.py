"""Start, monitor and stop a group of streaming queries together."""

import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROWS_PER_TASK = 10_000
WATCH_INTERVAL_SECONDS = 10
_POLL_SECONDS = 0.05

Watcher = Callable[[dict[str, StreamingQuery]], None]


def run_streams(
    writers: dict[str, DataStreamWriter],
    checkpoints: str,
    interval: str | None = None,
    watch: Watcher | None = None,
) -> None:
    """Run each writer with its own checkpoint location, ``<checkpoints>/<name>``.

    Without an ``interval``, the queries process the available data and stop. Otherwise they run until
    any of them is stopped. If one fails, all are stopped and its error is raised. ``watch`` is called
    with the queries periodically and once more after they terminate.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    should_continue = any if interval is None else all
    with _start_queries(writers, checkpoints, trigger, watch) as queries:
        last_watch_time = time.monotonic()
        while should_continue(query.isActive for query in queries.values()):
            _raise_if_failed(queries)
            time.sleep(_POLL_SECONDS)
            if watch and time.monotonic() - last_watch_time > WATCH_INTERVAL_SECONDS:
                watch(queries)
                last_watch_time = time.monotonic()


def run_one_batch(writers: dict[str, DataStreamWriter], checkpoints: str) -> None:
    """Run each writer for one micro-batch, respecting its source's batch size limit.

    Spark's ``once`` trigger ignores that limit, so each query is stopped after it reports progress instead.
    """
    with _start_queries(
        writers, checkpoints, {"processingTime": "1000 days"}
    ) as queries:
        while not all(
            query.lastProgress is not None
            for query in queries.values()
            if query.isActive
        ):
            _raise_if_failed(queries)
            time.sleep(_POLL_SECONDS)


@contextmanager
def cached(
    rows: DataFrame, counts: dict[str, int] | None = None
) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across actions, coalescing it by row count to avoid small files.

    The same pass updates ``counts`` in place with the non-null count of each column named by its keys.
    """
    columns = list(counts or ())
    try:
        row_count, *non_null_counts = (
            rows.persist().agg(F.count("*"), *map(F.count, columns)).first()
        )
        if counts:
            counts.update(zip(columns, non_null_counts))
        yield rows.coalesce(row_count // ROWS_PER_TASK + 1)
    finally:
        rows.unpersist()


@contextmanager
def _start_queries(
    writers: dict[str, DataStreamWriter],
    checkpoints: str,
    trigger: dict,
    watch: Watcher | None = None,
) -> Iterator[dict[str, StreamingQuery]]:
    queries: dict[str, StreamingQuery] = {}
    with ExitStack() as stack:
        if watch:
            stack.callback(watch, queries)
        for name, writer in writers.items():
            queries[name] = (
                writer.option("checkpointLocation", f"{checkpoints}/{name}")
                .trigger(**trigger)
                .start()
            )
            stack.callback(queries[name].stop)
        yield queries
        _raise_if_failed(queries)


def _raise_if_failed(queries: dict[str, StreamingQuery]) -> None:
    for query in queries.values():
        if error := query.exception():
            raise error
