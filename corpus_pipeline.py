"""A five-stage pipeline that turns raw documents into a weighted, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each stage's operator for how it handles nulls, empty and long texts, ties, duplicate
rows and empty tables. Columns that a stage does not use pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.frames import pack_columns, stored, unpack_columns
from jobstrata.llm.host_quality import apply_host_rules, add_quality_metrics
from jobstrata.llm.line_chunks import remove_repeated_chunks
from jobstrata.llm.mixing import mix_sources, explode_copies
from jobstrata.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from jobstrata.llm.sentence_pieces import encode_documents
from jobstrata.llm.simhash import drop_near_duplicates

_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. ``source`` is used as the host."""
    return _restore_passthrough_columns(
        apply_host_rules(
            add_quality_metrics(_pack_passthrough_columns(docs)), F.col("source")
        ).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` for modified documents, and drop any that become blank."""
    is_modified = F.col("n_chunks_removed") > 0
    cleaned_df = remove_repeated_chunks(_pack_passthrough_columns(docs)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
        ).otherwise(F.col("row.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _restore_passthrough_columns(cleaned_df)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero to three times and keeps its original id."""
    return _restore_passthrough_columns(
        explode_copies(mix_sources(_pack_passthrough_columns(docs), SOURCE_WEIGHTS))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` verification flag."""
    return encode_documents(docs, verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared Parquet files."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all other columns into ``row`` so operator outputs cannot overwrite them."""
    packed_df = pack_columns(
        docs, **{name: F.col(name) for name in _INPUT_COLUMNS if name in docs.columns}
    )
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _restore_passthrough_columns(packed_df: DataFrame) -> DataFrame:
    return unpack_columns(packed_df, "text")
