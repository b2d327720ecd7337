"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobstrata.llm.components import connected_components
from jobstrata.llm.frames import (
    join_lookup,
    document_key,
    pack_columns,
    stored,
    unpack_columns,
)
from jobstrata.llm.pigeonhole import find_hamming_edges
from jobstrata.llm.tasks import make_row_udf
from jobstrata.llm.words import to_utf8_bytes

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the group's minimum id) for each input row.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes, so a tie gives 0. ASCII letters
    are lowercased first, and a text shorter than a shingle counts as one shingle. Groups are the connected components
    of fingerprints within Hamming distance ``max_distance``. Fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint 0, so they are grouped together. Rows with a null id are grouped but never
    supply the ``component_id``, which is null if the group has only such rows. Duplicate rows produce duplicate
    results, empty input returns an empty DataFrame, and other columns are ignored.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    joined_df = join_lookup(
        fingerprints_df, groups_df, ["fingerprint"], spread_by="doc"
    )
    return joined_df.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per :func:`near_duplicate_groups` group, choosing the minimum id with nulls last."""
    _, groups_df = _group_fingerprints(docs, shingle_words, max_distance)
    canonical_df = groups_df.filter(F.col("first") == F.col("keeper")).select(
        F.col("keeper").alias("doc")
    )
    deduped_df = pack_columns(docs, doc=document_key()).dropDuplicates(["doc"])
    return unpack_columns(
        deduped_df.join(canonical_df.hint("merge"), "doc", "left_semi")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each ``doc`` and a lookup table with one row per fingerprint.

    In the lookup, ``first`` is the fingerprint's minimum document key and ``keeper`` is its group's canonical document.
    """
    simhash_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = stored(
        docs.select(
            document_key().alias("doc"),
            simhash_udf(to_utf8_bytes("text")).alias("fingerprint"),
        )
    )
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    canonical_df = (
        labelled_df.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    groups_df = join_lookup(
        labelled_df, stored(canonical_df), ["component"], spread_by="fingerprint"
    )
    return fingerprints_df, stored(
        groups_df.select(
            "fingerprint", "first", F.coalesce("keeper", "first").alias("keeper")
        )
    )
