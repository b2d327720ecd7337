"""Tests for quotation handling, reply trees and conversation formatting. All messages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobstrata.llm.conversations import format_conversations, link_quotations
from jobstrata.llm.quotes import own_text
from tests.llm.corpus import prose
from tests.tables import make_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"

QUESTION = "Which train goes to the coast? I have to be there by noon."
THREAD = [
    ("ann", QUESTION),
    ("bob", f"On Monday, Ann wrote:\n> {QUESTION}\n\nTake the express at nine."),
    (
        "cy",
        "Why not go by bus instead?\n\n> which TRAIN goes\n>   to the coast? I have",
    ),
    ("ann", f"> Ann wrote:\n>> {QUESTION}\n> Take the express at nine.\nThanks!"),
    (
        "dee",
        "> A message that the archive lost.\n> > Why not go by bus instead?\nBuses are slow.",
    ),
    ("eve", "Has anyone seen my hat?"),
]


def make_thread(spark, conv_id=1):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(conv_id, turn, *message) for turn, message in enumerate(THREAD)],
    )


def test_links_replies_by_shallowest_matched_quotation(spark):
    linked_df = link_quotations(make_thread(spark), follow_unquoted=False).orderBy(
        "turn"
    )
    assert linked_df.select(
        "reply_to", "quote_level", "depth", "position", "text"
    ).collect() == [
        (None, None, 0, 0, QUESTION),
        (0, 1, 1, 1, "Take the express at nine."),
        (0, 1, 1, 3, "Why not go by bus instead?"),
        (1, 1, 2, 2, "Thanks!"),
        (2, 2, 2, 4, "Buses are slow."),
        (None, None, 0, 0, "Has anyone seen my hat?"),
    ]


def test_formats_conversations_in_reply_order_and_splits_into_parts(spark):
    linked_df = link_quotations(
        make_thread(spark).union(make_thread(spark, conv_id=None))
    )
    parts = (
        format_conversations(linked_df, "%s: %.6s", turns_per_part=4)
        .orderBy("conv_id", "part")
        .collect()
    )
    expected = [
        "ann: Which \nbob: Take t\nann: Thanks\ncy: Why no",
        "dee: Buses \neve: Has an",
    ]
    assert [(row.conv_id, row.text) for row in parts] == [
        (conv_id, text) for conv_id in (None, 1) for text in expected
    ]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("\nShe wrote:\n2 > 1\n", "\nShe wrote:\n2 > 1\n"),
        ("> a\r\nfirst\r\n> b\r\nsecond\r\n", "first\r\nsecond"),
        ("Am 1. Mai schrieb Ann:\n\n> a", ""),
        (">" * 100_000 + " deep\nown", "own"),
    ],
    ids=["no quotation", "between quotations", "only a quotation", "very deep"],
)
def test_strips_only_quotations_and_attribution_lines(text, own):
    assert own_text(text.encode()) == own


def test_orders_large_thread_depth_first(spark, configure):
    configure({"spark.jobstrata.smallestBlock": 30})
    rng = random.Random(0)
    parents = [
        None,
        *(
            rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
            for turn in range(1, 300)
        ),
    ]
    rows, replies = [], defaultdict(list)
    for turn, parent in enumerate(parents):
        quotation = (
            ""
            if parent is None
            else f"> {prose(parent, 6)}\n> Sent from my telephone\n"
        )
        rows.append(
            (7, turn, "user", f"{quotation}{prose(turn, 6)}\nSent from my telephone")
        )
        replies[parent].append(turn)

    def walk(turn, depth):
        yield turn, parents[turn], depth
        for reply in replies[turn]:
            yield from walk(reply, depth + 1)

    linked_rows = (
        link_quotations(make_df(spark, MESSAGE_SCHEMA, rows))
        .orderBy("position")
        .collect()
    )
    assert [(row.turn, row.reply_to, row.depth) for row in linked_rows] == list(
        walk(0, 0)
    )
    assert [row.position for row in linked_rows] == list(range(300)) and len(
        {row.conversation for row in linked_rows}
    ) == 1


def test_handles_nulls_duplicates_ties_long_texts_and_column_collisions(spark):
    long_text = prose(0, 30_000)
    rows = [
        (1, None, "last", ""),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "a", long_text),
        (1, 1, "b", "tied"),
    ]
    colliding_columns = dict.fromkeys(
        ("row", "message", "parent", "position"), F.lit("mine")
    )
    linked_df = link_quotations(
        make_df(spark, MESSAGE_SCHEMA, rows).withColumns(colliding_columns)
    )
    ordered_rows = linked_df.orderBy("position").collect()
    assert [(row.turn, row.position) for row in ordered_rows] == [
        (0, 0),
        (1, 1),
        (1, 2),
        (None, 3),
    ]
    assert {row.text for row in ordered_rows} == {None, long_text, "tied", ""} and {
        row.message for row in ordered_rows
    } == {"mine"}
    assert (
        format_conversations(linked_df)
        .first()
        .text.startswith("<|im_start|>unknown\n<|im_end|>\n")
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            link_quotations(make_df(spark, MESSAGE_SCHEMA, []))
        ).collect()
        == []
    )
