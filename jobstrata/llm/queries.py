"""Jobs that run the corpus operators with production settings on full tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. A ``.sql`` file named after
a job defines its expected result as a DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.frames import stored
from jobstrata.llm.host_quality import apply_host_rules, add_quality_metrics
from jobstrata.llm.identifiers import IDENTIFIER_KINDS
from jobstrata.llm.line_chunks import remove_repeated_chunks
from jobstrata.llm.mixing import mix_sources
from jobstrata.llm.sanitising import sanitise_documents
from jobstrata.llm.sentence_pieces import encode_documents
from jobstrata.llm.simhash import near_duplicate_groups
from jobstrata.llm.substrings import remove_repeated_substrings
from jobstrata.llm.toxicity import fit_toxicity, score_toxicity
from jobstrata.llm.vector_search import exact_top_k, quantize_embeddings
from jobstrata.llm.words import normalize_whitespace, word_count
from jobstrata.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_EVERY, NEIGHBOURS = 50, 5
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether to keep it, given its source's failure rate."""
    metrics_df = add_quality_metrics(
        read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    )
    return apply_host_rules(stored(metrics_df.drop("text")), F.col("source")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "style_failed",
        "host_failure_rate",
        "host_verdict",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted source mix of the same size as the corpus."""
    sizes_df = stored(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed_df = mix_sources(sizes_df, SOURCE_WEIGHTS, size=F.col("size"))
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus from each document's text."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 or more words seen in earlier documents; return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_substrings(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the round trip is lossless."""
    return encode_documents(_read_texts(spark, data_dir), verify=True).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by inner product, excluding self-matches."""
    vectors_df = stored(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    )
    return exact_top_k(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's identifier and revealing-term spans, with per-kind counts and a hash of the identifier spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise_documents(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
