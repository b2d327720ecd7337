"""Reconstruct conversations in reply order from messages that quote each other, and strip the quoted text.

Each message's parent is found by joining quoted passages to their original messages on a hash key. The reply trees are
then traversed by list ranking their Euler tours (Tarjan and Vishkin, 1985), using O(log n) one-to-one joins.
No step collects a whole thread, all replies to a message or all occurrences of a passage into a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.frames import pack_columns, stored, unpack_columns
from jobstrata.llm.quotes import own_text, passages
from jobstrata.llm.tasks import make_row_udf
from jobstrata.llm.words import to_utf8_bytes
from jobstrata.operators.ordered import lag, running_max, scan_in_order

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>"


def link_quotations(messages: DataFrame, follow_unquoted: bool = True) -> DataFrame:
    """Assign each message (``conv_id``, ``turn``, ``role``, ``text``) to a conversation and strip its quotations.

    ``conv_id`` is the thread, topic or list within which quotations are resolved, and ``turn`` is a sequence number or
    timestamp. A passage is attributed to the latest earlier message that contains it unquoted. The parent is the
    message quoted at the shallowest level, with ties broken by quoted length and then recency. A message with no
    resolved quotation replies to the previous one, or starts a new conversation if ``follow_unquoted`` is false.

    Adds ``reply_to`` (the parent's turn), ``quote_level`` (null unless linked by a quotation), ``conversation`` (a hash
    of the root message), ``depth`` and ``position`` (the zero-based preorder index in the reply tree).

    Rows are deduplicated on the four input columns. Ties on ``turn`` are broken by hash, and null turns sort last.
    Rows with a null ``conv_id`` form one thread, and null texts and roles are preserved. Empty input gives empty
    output. Output columns overwrite input columns of the same name.
    """
    content_hash = F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text")
    message_key = F.struct(
        "conv_id",
        F.isnull("turn").alias("is_last"),
        "turn",
        content_hash.alias("content"),
    )
    packed = pack_columns(messages, message=message_key)
    parse_udf = make_row_udf(
        passages, "array<struct<level int, passage long, length int>>"
    )
    parsed = stored(
        packed.select(
            "message", parse_udf(to_utf8_bytes("row.text")).alias("passages")
        ).dropDuplicates(["message"])
    )

    edges = parsed.select("message", "message.conv_id")
    if follow_unquoted:
        edges = scan_in_order(
            edges, ["conv_id"], ["message"], before=lag(F.col("message"))
        )
    parent = F.coalesce("quoted", "before") if follow_unquoted else F.col("quoted")
    edges = edges.join(_find_most_quoted(parsed), "message", "left")
    edges = stored(edges.select("message", "quote_level", parent.alias("parent")))

    stripped = F.col("row").withField(
        "text", make_row_udf(own_text, "string")(F.col("row.text").cast("binary"))
    )
    # Cast the key to the type read back from Parquet so the joins can reuse the deduplication shuffle.
    cleaned = packed.select(
        stripped.alias("row"), F.col("message").cast(edges.schema["message"].dataType)
    )
    ranked = (
        cleaned.dropDuplicates(["message"])
        .join(edges, "message")
        .join(_rank_euler_tour(edges), "message")
    )
    ranked = ranked.withColumn("reply_to", F.col("parent.turn"))
    return unpack_columns(
        ranked, "reply_to", "quote_level", "conversation", "depth", "position"
    )


def format_conversations(
    linked: DataFrame, template: str = CHAT_TEMPLATE, turns_per_part: int = 512
) -> DataFrame:
    """Aggregate :func:`link_quotations` output into one row per conversation ``part``, with ``messages`` and ``text``.

    Conversations longer than ``turns_per_part`` are split into multiple parts. ``template`` is formatted with each
    message's role (``unknown`` if null) and text (empty if null).
    """
    message = F.struct(
        "position", "depth", "turn", "reply_to", "quote_level", "role", "text"
    )
    parts = linked.groupBy(
        "conv_id",
        "conversation",
        F.floor(F.col("position") / turns_per_part).alias("part"),
    )

    def format_message(msg: Column) -> Column:
        return F.format_string(
            template,
            F.nvl(msg["role"], F.lit("unknown")),
            F.nvl(msg["text"], F.lit("")),
        )

    aggregated = parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return aggregated.withColumn(
        "text", F.array_join(F.transform("messages", format_message), "\n")
    )


def _find_most_quoted(parsed: DataFrame) -> DataFrame:
    """As-of join quotations to original passages in one ordered scan, then pick each message's top-ranked original."""
    exploded = parsed.select(
        "message", "message.conv_id", F.inline("passages")
    ).withColumn("is_own", F.col("level") == 0)
    latest_original = running_max(F.when(F.col("is_own"), F.col("message")))
    joined = scan_in_order(
        exploded,
        ["conv_id", "passage"],
        ["message", "is_own"],
        original=latest_original,
    )
    quotations = joined.filter("NOT is_own AND original IS NOT NULL")
    candidates = quotations.groupBy("message", "level", "original").agg(
        F.sum("length").alias("length")
    )
    best_match = F.max(F.struct(-F.col("level"), "length", "original"))["original"]
    return candidates.groupBy("message").agg(
        best_match.alias("quoted"), F.min("level").alias("quote_level")
    )


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Build an entry and an exit node (``stop``) for each message, each pointing to its predecessor (``back``)."""
    replies = edges.filter("parent IS NOT NULL").select("message", "parent")
    siblings = scan_in_order(
        replies, ["parent"], ["message"], elder=lag(F.col("message"))
    ).drop("parent")
    last_child = (
        replies.groupBy("parent")
        .agg(F.max("message").alias("youngest"))
        .withColumnRenamed("parent", "message")
    )
    adjacency = edges.join(siblings, "message", "left").join(
        last_child, "message", "left"
    )

    def make_node(name: str, is_exit: bool) -> Column:
        return F.when(
            F.isnotnull(name),
            F.struct(F.col(name).alias("message"), F.lit(is_exit).alias("leaving")),
        )

    def make_step(is_exit: bool, *predecessors: Column) -> Column:
        return F.struct(
            make_node("message", is_exit).alias("stop"),
            F.coalesce(*predecessors).alias("back"),
        )

    entry_step = make_step(False, make_node("elder", True), make_node("parent", False))
    exit_step = make_step(
        True, make_node("youngest", True), make_node("message", False)
    )
    return adjacency.select(F.inline(F.array(entry_step, exit_step)))


def _rank_euler_tour(edges: DataFrame) -> DataFrame:
    """Compute each message's position and depth from prefix sums of tour entries (``entered``) and exits (``left``)."""
    is_exit = F.col("stop.leaving").cast("long")
    initial_state = {
        "entered": 1 - is_exit,
        "left": is_exit,
        "conversation": F.xxhash64("stop.message"),
    }
    tour = stored(_build_euler_tour(edges).withColumns(initial_state))
    finished = []
    while not tour.filter("back IS NOT NULL AND NOT stop.leaving").isEmpty():
        jumped = stored(_jump_pointers(tour))
        finished.append(jumped.filter("NOT is_needed").drop("is_needed"))
        tour = jumped.filter("is_needed").drop("is_needed")
    position = F.col("entered") - 1
    entry_nodes = reduce(DataFrame.union, finished, tour).filter("NOT stop.leaving")
    return entry_nodes.select(
        "stop.message",
        "conversation",
        (position - F.col("left")).alias("depth"),
        position.alias("position"),
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling the distance each pointer spans.

    Each node adds its predecessor's counts and inherits its pointer. A node that has reached the start of the tour is
    needed only while another node points to it, so short conversations drop out after a few rounds.
    """
    predecessors = tour.select(
        F.col("stop").alias("back"), F.struct(*tour.columns).alias("behind")
    )
    pairs = predecessors.join(
        tour.filter("back IS NOT NULL").hint("merge"), "back", "left"
    )
    sums = (
        (F.col(name) + F.col("behind")[name]).alias(name)
        for name in ("entered", "left")
    )
    updated = F.struct(
        "stop",
        "behind.back",
        *sums,
        "behind.conversation",
        F.lit(True).alias("is_needed")
    )
    resolved = F.col("behind").withField("is_needed", F.isnotnull("stop"))
    nodes = F.array(
        F.when(F.isnotnull("stop"), updated), F.when(F.isnull("behind.back"), resolved)
    )
    return pairs.select(F.inline(F.array_compact(nodes)))
