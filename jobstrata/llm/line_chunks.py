"""Deduplicate blocks of lines across a corpus using content-defined chunking. No Python runs on executors.

A rolling hash is computed over each text's line hashes, and a chunk starts at every local minimum. Boundaries depend
only on nearby lines, so a shared block is split the same way wherever it occurs, except at its two ends. Chunks are
first matched by hash, and only those candidates are compared byte for byte.

Only non-blank lines are hashed and counted. Blank lines attach to the preceding line, or else to the first chunk.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.sharing import expand_struct, let
from jobstrata.llm.frames import document_key, pack_columns, stored, unpack_columns
from jobstrata.operators.salting import with_group_totals

_MULTILINE_TEXT_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    The rolling hash covers ``window`` lines, and a boundary's hash must be lower than its ``radius`` neighbours on each
    side. Chunks have at least ``radius + 1`` non-blank lines (if the text does) and ``2 * radius + 1`` on average.
    """

    window: int = 2
    radius: int = 1

    def chunks(self, text: Column) -> Column:
        """Split text into chunks that reproduce it when joined with newlines. Return null for null text."""

        def split(lines: Column, starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(lines))
            return F.zip_with(
                starts,
                ends,
                lambda i, end: F.array_join(F.slice(lines, i + 1, end - i), "\n"),
            )

        return let(
            F.split(text, "\n"),
            lambda lines: let(self._starts(lines), lambda starts: split(lines, starts)),
        )

    def _starts(self, lines: Column) -> Column:
        def find_boundaries(nonblank_indices: Column) -> Column:
            rolling = let(
                F.transform(nonblank_indices, lambda i: F.xxhash64(lines[i])),
                self._rolled,
            )
            return let(
                rolling,
                lambda hashes: F.filter(
                    nonblank_indices, lambda _, i: self._is_cut(hashes, i)
                ),
            )

        return F.array_prepend(
            let(
                F.filter(_array_indices(lines), lambda i: lines[i].rlike(r"\S")),
                find_boundaries,
            ),
            0,
        )

    def _rolled(self, hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash (Buzhash), rotating each hash in the window by its lag."""

        def rotate_hash(index: Column, lag: int) -> Column:
            value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
            return F.shiftleft(value, lag).bitwiseOR(
                F.shiftrightunsigned(value, 64 - lag)
            )

        def hash_window(current_hash: Column, index: Column) -> Column:
            return reduce(
                lambda acc, lag: acc.bitwiseXOR(rotate_hash(index, lag)),
                range(1, self.window),
                current_hash,
            )

        return F.transform(hashes, hash_window)

    def _is_cut(self, hashes: Column, index: Column) -> Column:
        in_bounds = index.between(self.radius + 1, F.size(hashes) - self.radius - 1)
        offsets = (offset for offset in range(-self.radius, self.radius + 1) if offset)
        return reduce(
            and_,
            (
                F.get(hashes, index) < F.get(hashes, index + offset)
                for offset in offsets
            ),
            in_bounds,
        )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and add ``n_chunks_removed`` and ``n_lines_removed``.

    A chunk with two or more non-blank lines is removed if a byte-identical chunk occurs earlier in the corpus: in a
    document with a smaller ID (nulls last), or earlier in the same document. Everything else is preserved byte for
    byte, so null text stays null, and a later duplicate of a whole multiline text becomes empty. Rows with the same ID
    and text count as one document and get the same result. Different texts that share an ID are ordered by hash.
    Empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    # Both joins below use the whole row struct, so Spark shuffles the text once and reuses the exchange.
    packed = pack_columns(docs, doc=document_key())
    chunks = let(F.col("row"), lambda row: chunking.chunks(row["text"]))

    hashes = F.posexplode(
        F.transform(chunking.chunks(F.col("text")), lambda chunk: F.xxhash64(chunk))
    )
    hashed = stored(
        docs.select(document_key().alias("doc"), "text").select(
            "doc", hashes.alias("place", "hash")
        )
    )
    hash_counts = with_group_totals(hashed, ["hash"], "doc", times=(F.sum, F.lit(1)))
    hash_matches = _collect_positions_by_document(hash_counts.filter("times > 1"))

    indexed_chunks = F.arrays_zip(
        F.col("places"),
        let(chunks, lambda arr: _select_by_indices(arr, F.col("places"))),
    )
    candidates = packed.join(hash_matches, "doc").select(
        "doc", F.inline(indexed_chunks).alias("place", "chunk")
    )
    candidates = candidates.filter(
        F.col("chunk").rlike(_MULTILINE_TEXT_PATTERN)
    ).withColumn("at", F.struct("doc", "place"))
    compared = with_group_totals(
        candidates.select("at", "chunk"), ["chunk"], "at", first=(F.min, "at")
    )
    duplicates = _collect_positions_by_document(
        compared.filter(F.col("at") != F.col("first")).select("at.*")
    )

    unchanged = F.struct(
        F.col("row.text"),
        F.lit(0).alias("n_chunks_removed"),
        F.lit(0).alias("n_lines_removed"),
    )
    cleaned = F.when(F.isnull("places"), unchanged).otherwise(
        let(chunks, _remove_chunks)
    )
    result = packed.join(duplicates, "doc", "left").select(
        "row", expand_struct(cleaned)
    )
    return unpack_columns(result, "text", "n_chunks_removed", "n_lines_removed")


def _collect_positions_by_document(chunks: DataFrame) -> DataFrame:
    return (
        chunks.groupBy("doc").agg(F.collect_set("place").alias("places")).hint("merge")
    )


def _array_indices(items: Column) -> Column:
    return F.sequence(F.lit(0), F.size(items) - 1)


def _select_by_indices(items: Column, places: Column) -> Column:
    return F.transform(places, lambda i: items[i])


def _remove_chunks(chunks: Column) -> Column:
    removed = F.col("places")
    return F.struct(
        F.array_join(
            _select_by_indices(chunks, F.array_except(_array_indices(chunks), removed)),
            "\n",
        ).alias("text"),
        F.size(removed).alias("n_chunks_removed"),
        F.size(
            F.split(F.array_join(_select_by_indices(chunks, removed), "\n"), "\n")
        ).alias("n_lines_removed"),
    )
