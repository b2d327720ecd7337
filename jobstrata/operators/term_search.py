"""Whole-word, ASCII case-insensitive search of texts for a table of terms.

Each text is tokenised once and joined to the terms on their first word, so the cost scales with text
size rather than the number of terms. Only terms with symbols or spaces need a check against the full text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import (
    WORD_CHARACTER,
    WORD_SEPARATOR,
    ascii_lower,
    contains_word,
)
from jobstrata.operators.salting import fits_broadcast


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per text ``id`` and distinct pair of lower-cased ``term`` and ``skill`` matched in its ``text``.

    A small term table is broadcast to avoid shuffling the texts. With a large one, the term join shuffles
    only words, and the texts are joined to the candidate matches afterwards.
    """
    search_terms = (
        terms.select(ascii_lower("term").alias("term"), "skill")
        .filter(F.col("term") != "")
        .distinct()
    )
    # A symbol-only term has an empty join key, so an empty word is also added to every text.
    search_terms = search_terms.withColumn(
        "word", F.regexp_extract("term", f"{WORD_CHARACTER}+", 0)
    )
    texts = texts.filter(F.col("text").isNotNull())
    distinct_words = F.array_union(
        F.split(ascii_lower("text"), WORD_SEPARATOR), F.lit([""])
    )
    words = texts.withColumn("word", F.explode(distinct_words))

    if fits_broadcast(terms):
        candidates = words.join(F.broadcast(search_terms), "word")
    else:
        candidates = words.drop("text").join(search_terms, "word").join(texts, "id")
    is_match = (F.col("word") == F.col("term")) | contains_word("text", F.col("term"))
    return candidates.filter(is_match).select("id", "term", "skill")
