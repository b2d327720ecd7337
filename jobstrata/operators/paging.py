"""Replay the search API's cursor pagination from a log of HTTP attempts.

A run performs one search per listed country. A search requests the first page and then follows each
page's next cursor, until there is no cursor, a request fails or the page cap is reached.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from jobstrata.functions.json_text import (
    item_json,
    item_object_or_null,
    parse_list_items,
    parse_object_columns,
    object_keys,
)
from jobstrata.operators.dedupe import first_per_key
from jobstrata.operators.ordered import key_total, running_sum, scan_in_order
from jobstrata.operators.ranking import top_n_per_group
from jobstrata.operators.salting import lookup
from jobstrata.schemas import build_struct
from jobstrata.storage.workspace import materialise, materialise_as_parquet

# Default run settings and the API's retry policy.
DEFAULT_TITLE = "data engineer"
DEFAULT_COUNTRIES = "za"
DEFAULT_MAX_PAGES = 5
DEFAULT_PAGE_LIMIT = 20
MAX_RETRIES = 4
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

SUCCESS_OUTCOMES = ("complete", "capped")
SHORT_CHAIN_MAX_PAGES = 256

_SEARCH_KEYS = ["run_id", "country"]
_REQUEST_KEYS = ["run_id", "location", "cursor"]
_PAGE_SCHEMA = build_struct(
    data=ArrayType(StringType()), pagination=build_struct(next_page="string")
)


def build_searches(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct ``country``, with its settings and country list indices (``places``)."""
    raw_codes = F.split(F.coalesce("countries", F.lit(DEFAULT_COUNTRIES)), ",")
    codes = F.array_remove(
        F.transform(raw_codes, lambda code: F.lower(F.btrim(code, F.lit(" \t\r\n")))),
        "",
    )
    run_countries = runs.withColumn("codes", codes).withColumn(
        "country", F.explode(F.array_distinct("codes"))
    )
    return run_countries.select(
        "run_id",
        "started_at",
        "country",
        F.upper("country").alias("location"),
        F.array_compact(
            F.transform("codes", lambda code, i: F.when(code == F.col("country"), i))
        ).alias("places"),
        F.coalesce("search_title", F.lit(DEFAULT_TITLE)).alias("search_title"),
        F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)).alias("max_pages"),
        F.coalesce("page_limit", F.lit(DEFAULT_PAGE_LIMIT)).alias("page_limit"),
    )


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return the ``fault``, ``item_count`` and ``next_cursor`` of each request's first non-retryable attempt.

    Attempts past the retry limit are ignored. An empty cursor ends pagination and is never sent, so it is
    used as the sentinel for the first page.
    """
    status = F.col("status")
    body = F.when(status < 400, F.col("body"))
    parsed = responses.filter(~F.col("page_cursor").eqNullSafe("")).select(
        "*", parse_object_columns(body, _PAGE_SCHEMA)
    )
    is_valid_page = F.col("data").isNotNull() | F.array_contains(
        object_keys(body), "data"
    ).eqNullSafe(False)
    fault = F.when(status >= 400, "http_error").when(~is_valid_page, "bad_page")
    attempts = parsed.select(
        "run_id",
        F.col("country").alias("location"),
        F.coalesce("page_cursor", F.lit("")).alias("cursor"),
        "requested_at",
        "response_id",
        (~status.isin(*RETRYABLE_STATUSES)).alias("is_final"),
        fault.alias("fault"),
        F.coalesce(F.array_size("data"), F.lit(0)).alias("item_count"),
        F.when(
            fault.isNull(), F.nullif(F.col("pagination.next_page"), F.lit(""))
        ).alias("next_cursor"),
    )
    order_by = ["requested_at", "response_id"]
    allowed_attempts = top_n_per_group(
        attempts, _REQUEST_KEYS, order_by, 1 + MAX_RETRIES
    ).drop("place")
    return first_per_key(
        allowed_attempts.filter("is_final"), _REQUEST_KEYS, order_by
    ).drop("requested_at", "is_final")


def follow_cursors(
    runs: DataFrame, responses: DataFrame, short_chain: int = SHORT_CHAIN_MAX_PAGES
) -> DataFrame:
    """Return one row per request made by a search, with its ``page_no`` and response.

    If no search has more than ``short_chain`` pages, each cursor chain is traversed within a single row.
    Otherwise the chains are traversed with joins, which avoids collecting a whole chain into one row.
    """
    final_responses = materialise(get_final_responses(responses))
    links = final_responses.filter(F.col("next_cursor").isNotNull()).select(
        *_REQUEST_KEYS, "next_cursor"
    )
    starts = (
        build_searches(runs)
        .filter(F.col("max_pages") > 0)
        .drop("search_title", "page_limit")
    )
    page_counts = (
        links.groupBy("run_id", "location")
        .count()
        .select("count")
        .union(starts.select("max_pages"))
    )
    traverse = (
        _traverse_in_rows
        if page_counts.filter(F.col("count") > short_chain).isEmpty()
        else _traverse_by_doubling
    )
    return (
        traverse(starts, links)
        .join(final_responses, _REQUEST_KEYS, "left")
        .withColumn(
            "fault",
            F.when(F.col("response_id").isNull(), "no_answer").otherwise(
                F.col("fault")
            ),
        )
        .select(
            *_SEARCH_KEYS,
            "started_at",
            "places",
            "page_no",
            "response_id",
            "fault",
            "item_count",
            "next_cursor",
        )
    )


def get_search_outcomes(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each search with its ``outcome``, successful page count (``pages_read``) and ``job_count``."""
    outcome = F.coalesce("fault", F.when(F.col("next_cursor").isNull(), "complete"))
    totals = requests.groupBy(*_SEARCH_KEYS).agg(
        F.max(outcome).alias("outcome"),
        F.count_if(F.col("fault").isNull()).cast("int").alias("pages_read"),
        F.sum("item_count").alias("job_count"),
    )
    return (
        build_searches(runs)
        .join(totals, _SEARCH_KEYS, "left")
        .fillna({"outcome": "capped", "pages_read": 0, "job_count": 0})
    )


def has_failed() -> Column:
    """Return whether a search's ``outcome`` fails its run."""
    return ~F.col("outcome").isin(*SUCCESS_OUTCOMES)


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode the data array in each ``body`` into rows with ``item_no``, ``job_id`` and a compact JSON ``payload``."""
    passthrough_cols = [name for name in pages.columns if name != "body"]
    items = pages.select(
        *passthrough_cols,
        F.posexplode(parse_list_items(F.col("body"), "data")).alias("index", "item"),
    )
    return items.select(
        *passthrough_cols,
        (F.col("index") + 1).alias("item_no"),
        F.from_json(item_object_or_null(F.col("item")), "id string")["id"].alias(
            "job_id"
        ),
        item_json(F.col("item")).alias("payload"),
    )


def build_job_messages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Build messages keyed by job id for all items from runs with no failed request, keeping duplicates.

    Each run is one topic partition. Offsets are ordered by country list position, then page, then item.
    ``requests`` is a materialised result of :func:`follow_cursors`.
    """
    pages = scan_in_order(
        requests.withColumn("place", F.explode("places")).fillna({"item_count": 0}),
        ["run_id"],
        ["place", "page_no"],
        items_so_far=running_sum(F.col("item_count")),
        faults=key_total(F.col("fault").isNotNull().cast("int")),
    )
    # Force a sort-merge join: bodies compress so well that Spark would broadcast them based on file size.
    bodies = (
        responses.filter(F.col("status") < 400)
        .select("response_id", "body")
        .hint("merge")
    )
    return explode_page_items(
        pages.filter(F.col("faults") == 0).join(bodies, "response_id")
    ).select(
        F.col("run_id").alias("partition_id"),
        (F.col("items_so_far") - F.col("item_count") + F.col("item_no") - 1).alias(
            "msg_offset"
        ),
        F.col("started_at").alias("arrived_at"),
        "payload",
        *_SEARCH_KEYS,
        "page_no",
        "item_no",
        "job_id",
        F.col("job_id").alias("msg_key"),
    )


def _traverse_in_rows(starts: DataFrame, links: DataFrame) -> DataFrame:
    successors = links.groupBy("run_id", "location").agg(
        F.map_from_entries(F.collect_list(F.struct("cursor", "next_cursor"))).alias(
            "successors"
        )
    )

    def extend_path(path: Column, _: Column) -> Column:
        next_cursor = F.try_element_at("successors", F.element_at(path, -1))
        return F.when(next_cursor.isNull(), path).otherwise(
            F.array_append(path, next_cursor)
        )

    path = F.aggregate(
        F.array_repeat(F.lit(0), F.col("max_pages") - 1),
        F.lit([""]).cast("array<string>"),
        extend_path,
    )
    visited = starts.join(successors, ["run_id", "location"], "left").select(
        *starts.columns, F.posexplode(path).alias("index", "cursor")
    )
    return visited.withColumn("page_no", F.col("index") + 1)


def _traverse_by_doubling(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Traverse cursor chains by pointer doubling: each step follows links that skip ``stride`` pages."""
    visited = starts.withColumns({"cursor": F.lit(""), "page_no": F.lit(1)})
    stride = 1
    while True:
        with_next = visited.filter(
            F.col("page_no") <= F.col("max_pages") - stride
        ).join(links, _REQUEST_KEYS)
        advanced = with_next.withColumns(
            {"cursor": F.col("next_cursor"), "page_no": F.col("page_no") + stride}
        )
        new_pages = materialise_as_parquet(advanced.select(*visited.columns))
        if new_pages.isEmpty():
            return visited
        visited = visited.union(new_pages)
        first_hops = links.toDF("run_id", "location", "origin", "cursor")
        two_hops = lookup(first_hops, links, _REQUEST_KEYS, spread_by="origin").filter(
            F.col("next_cursor").isNotNull()
        )
        links = materialise_as_parquet(
            two_hops.select(
                "run_id", "location", F.col("origin").alias("cursor"), "next_cursor"
            )
        )
        stride *= 2
