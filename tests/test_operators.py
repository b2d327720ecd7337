"""Compare the skew-handling operators with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobstrata.operators import ordered, salting, set_similarity
from jobstrata.operators.components import connected_components
from jobstrata.operators.quantiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    rank_values,
)
from jobstrata.operators.salting import (
    fits_broadcast,
    lookup,
    with_group_totals,
    with_skew_aware_totals,
)
from jobstrata.operators.set_similarity import nearest_sets
from jobstrata.operators.skill_sets import count_pairs
from jobstrata.storage.workspace import materialise
from tests.comparing import assert_same_rows, plan, shuffled_rows
from tests.tables import make_df


@pytest.fixture
def skewed(spark):
    """Create 600 skewed rows: about a third share one hot key and ``instant``, and another third have a null key."""
    rng = random.Random(0)
    keys = [rng.choice(["hot", None, f"cold-{rng.randrange(50)}"]) for _ in range(600)]
    rows = [
        (
            key,
            0 if key == "hot" else rng.choice([None, 1, 2]),
            number,
            rng.choice([None, rng.randrange(40)]),
        )
        for number, key in enumerate(keys)
    ]
    return make_df(spark, "key string, instant int, number long, value long", rows)


@pytest.mark.parametrize("smallest_block", [1, 40, 10_000])
def test_scans_match_window_functions_for_any_block_size(
    spark, configure, skewed, smallest_block
):
    configure({"spark.jobstrata.smallestBlock": smallest_block})
    number, value = F.col("number"), F.col("value")
    window = Window.partitionBy("key").orderBy("instant", "number")
    forward_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cases = {
        "place": (ordered.row_number(), F.row_number().over(window)),
        "so_far": (ordered.running_sum(number), F.sum(number).over(window)),
        "highest": (ordered.running_max(value), F.max(value).over(window)),
        "lowest": (ordered.remaining_min(value), F.min(value).over(forward_window)),
        "total": (
            ordered.key_total(value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        "before": (ordered.lag(number), F.lag(number).over(window)),
        "after": (ordered.lead(number), F.lead(number).over(window)),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    window_exprs = {name: expr for name, (_, expr) in cases.items()}
    scanned_df = ordered.scan_in_order(skewed, ["key"], ["instant", "number"], **scans)
    assert_same_rows(scanned_df, skewed.withColumns(window_exprs))


@pytest.mark.parametrize(
    ("smallest_block", "mass_copies"), [(10_000, 0), (60, 0), (60, 600)]
)
def test_duplicates_are_dropped_before_row_numbering(
    spark, configure, skewed, smallest_block, mass_copies
):
    configure({"spark.jobstrata.smallestBlock": smallest_block})
    rows = skewed.collect()
    duplicated_df = make_df(
        spark, skewed.schema.toDDL(), rows + rows[::3] + rows[:1] * mass_copies
    )
    order = ordered.KeyOrder(duplicated_df, ["key"], ["instant", "number"])
    numbered_df = order.scan(
        order.without_copies(duplicated_df), place=ordered.row_number()
    ).select(*skewed.columns, "place")

    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("instant", "number")
    )
    assert_same_rows(numbered_df, skewed.withColumn("place", row_number))
    assert ("WindowGroupLimit" in plan(numbered_df)) == bool(mass_copies)


def test_hot_key_is_split_into_small_blocks(configure, skewed):
    configure({"spark.jobstrata.smallestBlock": 20})
    scanned_df = ordered.KeyOrder(skewed, ["key"], ["instant", "number"]).scan(
        skewed, place=ordered.row_number()
    )
    assert (
        scanned_df.groupBy("key", "_block").count().agg(F.max("count")).first()[0] <= 50
    )


def test_key_with_max_blocks_is_scanned_with_bounded_plan_size(spark, configure):
    configure(
        {"spark.jobstrata.smallestBlock": 1, "spark.sql.shuffle.partitions": 10_000}
    )
    df = spark.range(2 * ordered.MAX_BLOCKS).withColumn("key", F.col("id") < 0)
    order = ordered.KeyOrder(df, ["key"], ["id"])
    configure({"spark.sql.shuffle.partitions": 4})
    rescanned_df = order.scan(
        order.scan(df, place=ordered.row_number()).filter("place > 1"),
        again=ordered.row_number(),
    )
    assert len(plan(rescanned_df.filter("_block > 0"))) < 100_000
    assert rescanned_df.filter("again = id").count() == 2 * ordered.MAX_BLOCKS - 1


def test_quantiles_are_exact(configure, skewed):
    configure({"spark.jobstrata.smallestBlock": 5})
    ranked_df = rank_values(skewed, ["key"], "value")
    rows = skewed.collect()
    for key, linear, nearest in (
        ranked_df.groupBy("key")
        .agg(interpolated_percentile(35), nearest_rank_percentile(95))
        .collect()
    ):
        values = [row.value for row in rows if row.key == key and row.value is not None]
        assert linear == (pytest.approx(np.percentile(values, 35)) if values else None)
        assert nearest == (
            np.percentile(values, 95, method="inverted_cdf") if values else None
        )


def test_salted_totals_and_lookups_match_unsalted_results(skewed):
    keyed_df = skewed.filter(F.col("key").isNotNull())
    totals_df = with_group_totals(keyed_df, ["key"], "number", total=(F.sum, "value"))
    assert_same_rows(
        totals_df,
        keyed_df.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )
    counts_df = keyed_df.groupBy("key").count().filter("count > 3")
    assert_same_rows(
        lookup(skewed, counts_df, ["key"], "number"),
        skewed.join(counts_df, "key", "left"),
    )


@pytest.mark.parametrize(
    ("smallest_block", "most_named", "steps"),
    [
        (10_000, 1_000, []),
        (20, 1_000, ["Union", "SortMergeJoin"]),
        (20, 0, ["SortMergeJoin"]),
    ],
)
def test_only_skewed_groups_are_salted(
    skewed, configure, monkeypatch, smallest_block, most_named, steps
):
    configure({"spark.jobstrata.smallestBlock": smallest_block})
    monkeypatch.setattr(salting, "MOST_LARGE_GROUPS", most_named)
    keyed_df = skewed.filter(F.col("key").isNotNull())
    totals_df = with_skew_aware_totals(
        keyed_df, ["key"], "number", total=(F.sum, "value")
    )
    assert [
        step for step in ("Union", "SortMergeJoin") if step in plan(totals_df)
    ] == steps
    assert_same_rows(
        totals_df,
        keyed_df.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10).select(F.repeat(F.lit("x"), 1 << 20)))


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(700), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    paired_nodes = nodes[600:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    components_df = (
        connected_components(make_df(spark, "a long, b long", edges))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert sorted(sorted(members) for _, members in components_df.collect()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_count_pairs_includes_all_pairs_of_large_sets(spark):
    sets = [
        (sorted(f"s{n}" for n in range(size)), count)
        for size, count in [(1, 9), (3, 2), (32, 1), (33, 1), (100, 3)]
    ]
    expected = Counter(
        pair for skills, count in sets for pair in list(combinations(skills, 2)) * count
    )
    pair_counts_df = count_pairs(
        make_df(spark, "skills array<string>, jobs long", sets)
    )
    assert {(a, b): count for a, b, count in pair_counts_df.collect()} == expected


@pytest.mark.parametrize(
    ("tile_side", "threshold"), [(1_000, 0.5), (4, 0.5), (5, 0.3), (9, 1.0)]
)
def test_nearest_sets_matches_brute_force(spark, tile_side, threshold):
    rng = random.Random(tile_side)
    sets = [frozenset(rng.sample(range(14), rng.randint(1, 9))) for _ in range(150)]
    sets += (
        [frozenset(rng.sample(range(30), rng.randint(13, 28))) for _ in range(20)]
        + [sets[0]] * 80
        + sets[1:9]
    )
    df = make_df(spark, "id long, members array<int>", enumerate(map(sorted, sets)))
    rows = (
        nearest_sets(df, 5, threshold, miss_chance=1e-6, tile_side=tile_side)
        .orderBy("place")
        .collect()
    )

    for set_id, members in enumerate(sets):
        similarity = {
            n: len(members & other) / len(members | other)
            for n, other in enumerate(sets)
            if n != set_id
        }
        top_scores = sorted(
            (value for value in similarity.values() if value >= threshold), reverse=True
        )[:5]
        neighbours = [row for row in rows if row.id == set_id]
        assert (
            [row.similarity for row in neighbours]
            == [similarity[row.neighbour] for row in neighbours]
            == top_scores
        )
        assert [row.place for row in neighbours] == list(
            range(1, len({row.neighbour for row in neighbours}) + 1)
        )


@pytest.mark.parametrize("easy_sets", [6, 5_000])
def test_large_sets_are_matched_regardless_of_small_set_count(spark, easy_sets):
    sets = [
        list(range(18)),
        list(range(2, 20)),
        list(range(100, 400)),
        list(range(190, 490)),
    ] + [[99]] * easy_sets
    neighbours_df = nearest_sets(
        make_df(spark, "id long, members array<int>", enumerate(sets)), 5, 0.5
    )
    assert neighbours_df.count() == 5 * easy_sets + 4


def test_shuffled_rows_scale_linearly_with_similar_set_count(spark, monkeypatch):
    materialised_dfs = []

    def materialise_spy(df):
        materialised_dfs.append(df)
        return materialise(df)

    def count_shuffled_rows(num_sets):
        materialised_dfs.clear()
        sets = [(n, [*range(6), 6 + n]) for n in range(num_sets)]
        neighbours_df = nearest_sets(
            make_df(spark, "id long, members array<int>", sets), 5, 0.5
        )
        assert [row.similarity for row in neighbours_df.collect()] == [
            0.75
        ] * 5 * num_sets
        return sum(map(shuffled_rows, [*materialised_dfs, neighbours_df]))

    monkeypatch.setattr(set_similarity, "materialise", materialise_spy)
    assert count_shuffled_rows(800) < 4.4 * count_shuffled_rows(200)


def test_nearest_sets_breaks_ties_by_smallest_id_regardless_of_batching(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
            "spark.jobstrata.broadcastBytes": 1,
        }
    )
    monkeypatch.setattr(set_similarity, "STRIP_CELLS", 200)
    rng = random.Random(0)
    sets = {
        f"job-{n}": set(rng.sample("abcdefgh", rng.randint(2, 6))) for n in range(200)
    }
    expected = []
    for job_id, members in sets.items():
        ranked = sorted(
            (-len(members & other) / len(members | other), n)
            for n, other in sets.items()
            if n != job_id
        )
        expected += [
            (job_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], 1)
            if -neg_score >= 0.5
        ]
    df = make_df(
        spark,
        "id string, members array<string>",
        [(job_id, sorted(members)) for job_id, members in sets.items()],
    )
    neighbours_df = nearest_sets(df, 5, 0.5, miss_chance=1e-6, tile_side=25)
    assert sorted(map(tuple, neighbours_df.collect())) == sorted(expected)
