"""Tests for SimHash fingerprints, pigeonhole search and connected components, checked against brute force."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobstrata.llm import pigeonhole
from jobstrata.llm.components import connected_components
from jobstrata.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    partition_widths,
)
from jobstrata.llm.queries import simhash_groups
from jobstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import collect_column, make_documents, prose, collect_rows
from tests.tables import make_df


def reference_connected_components(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def make_clustered_fingerprints():
    """Generate sparse clusters plus a dense one, in which a third of all fingerprints vary in the same few bits."""
    rng = random.Random(0)
    clusters = [(rng.getrandbits(64), range(64), 12) for _ in range(60)] + [
        (0, range(0, 64, 5), 900)
    ]
    fingerprints = (
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for centre, bits, cluster_size in clusters
        for _ in range(cluster_size)
    )
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        ("", []),
        ("ÉA\tb", ["Éa b"]),
        ("a b c d", ["a b c", "b c d"]),
        ("x\nX  x x y z", ["x x x", "x x x", "x x y", "x y z"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hashes = [
        row[0]
        for row in make_df(spark, "shingle string", zip(shingles))
        .select(F.xxhash64("shingle"))
        .collect()
    ]
    bits = (
        bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text.encode(), 3) % 2**64 == sum(1 << bit for bit in bits)


@pytest.mark.parametrize(
    ("distance", "tile_side", "widths"),
    [
        (2, 4096, None),
        (2, 16, None),
        (2, 4096, [32, 32]),
        (2, 16, [32, 32]),
        (5, 64, None),
        (0, 9, None),
    ],
)
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, distance, tile_side, widths
):
    if widths:
        monkeypatch.setattr(
            pigeonhole, "partition_widths", lambda size, distance: widths
        )
    fingerprints = make_clustered_fingerprints()
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), distance, tile_side
    ).collect()
    pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )


def test_fingerprint_in_hot_bucket_of_every_partition_stays_connected(
    spark, monkeypatch
):
    monkeypatch.setattr(
        pigeonhole,
        "group_correlated_bits",
        lambda *_: [list(range(32)), list(range(32, 64))],
    )
    centre = 2**63 - 1
    fingerprints = [centre, *(centre ^ 1 << bit for bit in range(63))]
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 2, tile_side=16
    ).collect()
    assert reference_connected_components(edges) == dict.fromkeys(
        fingerprints, min(fingerprints)
    )


def test_hot_bucket_probes_are_distributed_across_neighbour_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        pigeonhole,
        "group_correlated_bits",
        lambda *_: [list(range(32)), list(range(32, 64))],
    )
    halves = random.Random(0).sample(range(2**31), 100)
    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(high << 32 | low,) for high, low in product(halves, halves)],
    )
    partitions = pigeonhole._build_bit_partitions(fingerprints_df, 100 * 100, 2, 16)
    batches = pigeonhole._emit_entries_and_probes(
        partitions, 2, 16, fingerprints_df.toArrow().to_batches()
    )
    tiles = np.concatenate(
        [batch["tile"].filter(batch["is_probe"]).to_numpy() for batch in batches]
    )
    assert np.unique(tiles, return_counts=True)[1].max() < 3 * 16


def test_raises_when_thresholds_cannot_cover_distance():
    narrow_partition = pigeonhole.BitPartition(
        np.uint64(1), [np.zeros(1, np.uint64)], np.zeros(1 << pigeonhole.SLOT_BITS), 1
    )
    with pytest.raises(ValueError, match="No thresholds"):
        list(
            pigeonhole._emit_entries_and_probes(
                [narrow_partition], 2, 16, [pa.record_batch({"fingerprint": [1]})]
            )
        )


def test_threshold_allocation_minimises_cost():
    rng = np.random.default_rng(0)
    costs = [
        np.cumsum(rng.pareto(1, (50, n_options)) * (np.arange(n_options) > 0), axis=1)
        for n_options in (5, 3, 2)
    ]
    thresholds, total_costs = allocate_thresholds(costs, distance=3)
    valid_allocations = [
        allocation
        for allocation in product(range(5), range(3), range(2))
        if sum(allocation) == 4
    ]
    for query, chosen in enumerate(thresholds):
        allocation_costs = {
            allocation: sum(
                cost[query, units] for cost, units in zip(costs, allocation)
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(chosen + 1)]
            == pytest.approx(total_costs[query])
            == min(allocation_costs.values())
        )
    assert len(set(map(tuple, thresholds))) > 3


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2_000, 64))
    bits[:, [3, 30, 61]] = bits[:, [45]]
    groups = group_correlated_bits(np.cov(bits.T), [21, 21, 22])
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({3, 30, 45, 61} <= set(group) for group in groups)


def test_large_corpus_uses_wider_partitions():
    assert partition_widths(10**6, 2) == [21, 21, 22]
    assert partition_widths(3 * 10**10, 2) == [32, 32]


def test_components_are_merged_across_tasks(spark):
    nodes = random.Random(0).sample(range(-400, 400), 700)
    chain = pairwise(nodes[:300])
    star = ((nodes[300], node) for node in nodes[301:600])
    edges = [*chain, *star, *zip(nodes[600:650], nodes[650:])]
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    assert dict(
        connected_components(edges_df, links_per_task=100).collect()
    ) == reference_connected_components(edges)


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = prose(0, 8_000)
    rows = [
        (5, long_text),
        (3, long_text.upper().replace("É", "é")),
        (9, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (8, " "),
    ]
    docs_df = make_documents(
        spark, [*rows, (4, prose(1)), (4, prose(1)), (None, prose(2))]
    )
    assert collect_column(near_duplicate_groups(docs_df), "component_id")[:7] == [
        3,
        4,
        4,
        3,
        7,
        7,
        3,
    ]
    assert collect_column(drop_near_duplicates(docs_df), "text") == [
        rows[1][1],
        prose(1),
        None,
        prose(2),
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = collect_rows(simhash_groups(spark, sample_dir))
    fingerprints = {row["doc_id"]: int(row["fingerprint"], 16) for row in rows}
    pairs = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2
    ]
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == reference_connected_components(pairs)
    assert {len(row["fingerprint"]) for row in rows} == {16}
