"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its word count contributes two guaranteed copies of every document, plus a sample for
the remaining 0.4. Each document gets a uniform random draw, and its rank is the odds of that draw divided by the odds
of its inclusion probability. A fixed number of the lowest-ranked documents are selected.

Sampling is stratified by source and length class, so a fixed document count also gives a nearly fixed word count. Each
class's rounding remainder carries over to the next shorter class. Only each sample's rank cutoff is joined back to the
documents, so no text is shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstrata.llm.frames import join_lookup, pack_columns, stored, unpack_columns
from jobstrata.llm.words import word_count
from jobstrata.operators.ordered import row_number, scan_in_order

CLASSES_PER_DOUBLING = 2
RANK_BINS_PER_DOUBLING = 8

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document are needed to match the source weights.

    Adds ``size``, ``source_size``, the source's ``target``, ``inclusion`` (the probability of an extra copy) and
    ``copies``.

    ``weights`` maps each ``source`` to its weight (0 if absent), or is a sequence assigned round-robin to the sources
    in code point order, nulls last. A budget of ``total_share`` times the total size is split by weight. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed. ``size`` defaults to the word
    count. Within a stratum, inclusion probability is proportional to ``importance`` (by default the size), or as close
    to proportional as possible without exceeding 1.

    Draws are hashes of the seed, ID and size, so reruns and retries are deterministic. Rows that match on these, such
    as duplicates or rows with null IDs, tie and are included or excluded together. Null sources form one group. Null
    or negative sizes and importances are treated as 0, and a document of size 0 gets only the guaranteed copies. Empty
    input gives empty output. Output columns overwrite input columns of the same name.
    """
    size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    units = pack_columns(
        docs, size=size, **({} if importance is None else {"importance": importance})
    )
    length_class = F.coalesce(F.floor(F.log2("size") * CLASSES_PER_DOUBLING), F.lit(-1))
    units = units.withColumns(
        {
            "importance": F.greatest(
                "size" if importance is None else "importance", F.lit(0)
            ).cast("double"),
            "stratum": F.struct(
                F.col("row.source").alias("source"), length_class.alias("length_class")
            ),
            "draw": (
                F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "size"), 12)
                + 0.5
            )
            / 2**52,
        }
    )
    sampling_frame = stored(units.drop("row"))
    designs = stored(
        _build_sample_designs(sampling_frame, weights, total_share, max_copies)
    )
    designs_with_cutoffs = stored(
        designs.join(_find_rank_cutoffs(sampling_frame, designs), "stratum", "left")
    )
    joined = join_lookup(units, designs_with_cutoffs, ["stratum"], spread_by="draw")
    copies = F.col("certain") + F.when(
        _sampling_rank() <= F.col("last_rank"), 1
    ).otherwise(0)
    return unpack_columns(
        joined,
        "size",
        "source_size",
        "target",
        inclusion=_inclusion_probability(),
        copies=copies.cast("int"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of :func:`mix_sources` output ``copies`` times, adding a zero-based ``copy`` index."""
    copies = F.posexplode(F.array_repeat(F.lit(True), "row.copies")).alias(
        "copy", "is_taken"
    )
    return unpack_columns(pack_columns(mixed).select("row", copies), "copy")


def compute_source_targets(
    sources: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size`` by water-filling on words per unit of weight."""
    weighted = stored(_add_source_weights(sources, weights))
    max_target = (max_copies * F.col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") >= max_target
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_level = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted.withColumn(
                "target", F.least(level * F.col("weight"), max_target)
            )
        level = next_level


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add ``weight``. Sources can be as numerous as hosts, so they are numbered in blocks, not in a single task."""
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), weight)
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0)).cast("double"))
    packed = stored(
        pack_columns(
            sources, whole=F.lit(0), is_last=F.isnull("source"), source=F.col("source")
        )
    )
    numbered = scan_in_order(
        packed, ["whole"], ["is_last", "source"], place=row_number()
    )
    weight_index = (F.col("place") - 1) % len(weights)
    return unpack_columns(
        numbered, weight=F.lit(list(map(float, weights)))[weight_index]
    )


def _build_sample_designs(
    units: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Compute per-stratum guaranteed copies (``certain``), ``sample_size`` and :func:`_inclusion_probability` terms."""
    strata = stored(
        units.groupBy("stratum").agg(
            F.count("*").alias("n_docs"),
            F.sum("size").alias("words"),
            F.avg("importance").alias("mean"),
            F.max("importance").alias("greatest"),
            F.try_divide(
                F.sum(F.col("importance") * F.col("size")), F.sum("size")
            ).alias("centre"),
        )
    )
    sources = strata.groupBy("stratum.source").agg(F.sum("words").alias("source_size"))
    targets = compute_source_targets(sources, weights, total_share, max_copies)
    rate = F.coalesce(F.round(F.try_divide("target", "source_size"), 9), F.lit(0.0))
    designs = strata.join(
        targets, F.col("stratum.source").eqNullSafe(F.col("source"))
    ).withColumns({"certain": F.floor(rate), "fraction": rate % 1})

    # Importance is centred on its size-weighted mean, so the slope (``tilt``) does not change the expected word count.
    fraction = F.col("fraction")
    centre = F.col("centre")
    slope = F.least(
        F.try_divide(fraction, centre),
        F.try_divide(1 - fraction, F.abs(F.col("greatest") - centre)),
    )
    designs = designs.withColumn("tilt", slope).fillna(0.0, ["tilt", "centre"])
    return designs.select(
        "stratum",
        "source_size",
        "target",
        "certain",
        "fraction",
        "tilt",
        "centre",
        _sample_size().alias("sample_size"),
    )


def _sample_size() -> Column:
    """Round each source's expected sample sizes from longest to shortest class, carrying over the word remainder."""
    target_words = F.col("fraction") * F.col("words")
    expected_docs = F.col("n_docs") * (
        F.col("fraction") + F.col("tilt") * (F.col("mean") - F.col("centre"))
    )
    words_per_doc = F.coalesce(F.try_divide(target_words, expected_docs), F.lit(0.0))
    stratum = F.struct(
        "n_docs", target_words.alias("wanted"), words_per_doc.alias("words_per_pick")
    )
    running_strata = F.collect_list(stratum).over(
        Window.partitionBy("source").orderBy(F.desc("stratum.length_class"))
    )

    def allocate(acc: Column, current: Column) -> Column:
        word_budget = acc["owed"] + current["wanted"]
        avg_words = current["words_per_pick"]
        n_sampled = F.least(
            F.greatest(F.round(F.try_divide(word_budget, avg_words)), F.lit(0.0)),
            current["n_docs"],
        )
        return F.struct(
            (word_budget - n_sampled * avg_words).alias("owed"),
            n_sampled.alias("picks"),
        )

    initial_state = F.struct(F.lit(0.0).alias("owed"), F.lit(0.0).alias("picks"))
    return F.aggregate(running_strata, initial_state, allocate)["picks"].cast("long")


def _find_rank_cutoffs(units: DataFrame, designs: DataFrame) -> DataFrame:
    """Find the highest sampled rank per stratum. A histogram locates its bin, so only that bin needs sorting."""
    ranked = (
        join_lookup(units, designs, ["stratum"], spread_by="draw")
        .select("stratum", "sample_size", "draw", _sampling_rank().alias("rank"))
        .withColumn("bin", F.floor(F.log2("rank") * RANK_BINS_PER_DOUBLING))
    )
    offset = F.sum("count").over(Window.partitionBy("stratum").orderBy("bin")) - F.col(
        "count"
    )
    bins = (
        ranked.groupBy("stratum", "sample_size", "bin")
        .count()
        .withColumn("wanted", F.col("sample_size") - offset)
    )
    cutoff_bins = stored(
        bins.filter("wanted BETWEEN 1 AND count").select("stratum", "bin", "wanted")
    )
    candidates = stored(
        join_lookup(ranked, cutoff_bins, ["stratum", "bin"], spread_by="draw").filter(
            "wanted IS NOT NULL"
        )
    )
    numbered = scan_in_order(candidates, ["stratum"], ["rank"], place=row_number())
    return numbered.filter("place = wanted").select(
        "stratum", F.col("rank").alias("last_rank")
    )


def _inclusion_probability() -> Column:
    probability = F.col("fraction") + F.col("tilt") * (
        F.col("importance") - F.col("centre")
    )
    return F.when(
        F.col("size") > 0, F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0))
    ).otherwise(0.0)


def _sampling_rank() -> Column:
    def odds(probability: Column) -> Column:
        return (probability + 1e-18) / (1 - probability + 1e-18)

    return odds(F.col("draw")) / odds(_inclusion_probability())
