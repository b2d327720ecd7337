"""Document toxicity scoring based on clauses matched by an abuse grammar.

A small built-in lexicon maps words to token classes. Labelled documents are used to extend it with corpus-specific
insults (words and stems) and to calibrate the logistic curve that maps total clause weight and weight density to a
probability.
"""

import re
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.abuse_grammar import (
    INSULT,
    NEGATOR,
    PAUSE,
    REPORTER,
    TARGET,
    THREAT,
    WORD,
    ClauseGrammar,
    GrammarWeights,
)
from jobstrata.llm.frames import pack_columns, stored, unpack_columns
from jobstrata.llm.tasks import make_row_udf
from jobstrata.llm.words import to_utf8_bytes

# Words for each token class in English, German, French and Spanish. "'t" is the contraction suffix in "don't".
DEFAULT_LEXICON = {
    INSULT: "idiot idiots imbecile moron stupid bastard asshole dummkopf arschloch connard crétin idiota imbécil",
    THREAT: "kill murder stab strangle shoot hurt töten umbringen tuer égorger matar mataré",
    TARGET: "you your yours yourself du dich dir dein tu te toi vous eres usted",
    NEGATOR: "not never nobody cannot 't ’t nicht nie kein keine pas jamais no nunca",
    REPORTER: "said says wrote called calling shouted claimed quoted sagte nannte schrieb dit traité dijo llamó",
    PAUSE: ", : ( ) but aber mais pero",
}

STEM_LENGTHS = (6, 5, 4)
# A learned insult must occur in MIN_CONTEXTS distinct contexts and be MIN_RATIO times more frequent in toxic documents.
# Its strength saturates at FULL_RATIO. A stem must be a prefix of MIN_WORDS_PER_STEM words seen in toxic documents.
MIN_CONTEXTS = 6
MIN_RATIO = 30
FULL_RATIO = 200
MIN_WORDS_PER_STEM = 3
# Density is the weight per this many characters, or the total weight for shorter texts.
PARAGRAPH_CHARS = 500

_CLAUSE_PATTERN = re.compile(
    r'(?:[^.!?;\n"“„«]+|"[^"\n]{0,500}+"|[“„«][^”“»\n]{0,500}+[”“»]|["“„«])++'
)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|['’]t\b|[,:()]")
_CLAUSES_SCHEMA = "array<struct<start int, end int, pattern string, weight double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` and their strengths (stems end in ``*``), grammar weights and logistic coefficients.

    ``curve`` holds the intercept, then the coefficients for log total clause weight and log weight density.
    """

    insults: dict[str, float] = field(default_factory=dict)
    grammar: GrammarWeights = GrammarWeights()
    curve: tuple[float, float, float] = (-3.0, 4.0, 2.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_insults: int = 50_000,
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` documents are sampled by id hash, which bounds the broadcast size. The model keeps the
    ``max_insults`` entries with the highest support. Label rows containing a null are ignored, and an id with
    conflicting labels is treated as toxic. Returns ``prior`` unless both classes are present.
    """
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
    )
    sampled_labels = stored(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    word_stats = stored(_compute_word_stats(examples))
    n_toxic_contexts, n_clean_occurrences = word_stats.agg(
        F.sum("contexts"), F.sum("clean_uses")
    ).first()
    if not n_toxic_contexts or not n_clean_occurrences:
        return prior

    model = replace(
        prior,
        insults=_learn_insults(
            word_stats, n_clean_occurrences / n_toxic_contexts, max_insults
        )
        | prior.insults,
    )
    scored = score_toxicity(examples, model)
    bins = scored.groupBy(
        *(F.round(feature, 1) for feature in _build_features("text"))
    ).agg(F.count("*"), F.count_if("toxic"))
    return replace(
        model,
        curve=_fit_logistic_regression(
            np.array(sorted(bins.collect()), float), np.array(prior.curve)
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the matched ``clauses`` (``start``, ``end``, ``pattern``, ``weight``) and a ``score`` between 0 and 1.

    Scoring uses the full text and no other column, and needs no shuffle. Texts with no matched clause, including null
    and empty ones, get the model's minimum score. Identical texts get identical scores, and empty input gives empty
    output. Output columns overwrite existing columns of the same name.
    """
    matched = pack_columns(
        docs,
        clauses=make_row_udf(ClauseMatcher(model).matches, _CLAUSES_SCHEMA)(
            to_utf8_bytes("text")
        ),
    )
    intercept, *coefs = model.curve
    log_odds = sum(
        (coef * feature for coef, feature in zip(coefs, _build_features("row.text"))),
        intercept,
    )
    return unpack_columns(matched, "clauses", score=1 / (1 + F.exp(-log_odds)))


class ClauseMatcher:
    """Applies the grammar to clauses that may contain a head word (insult or threat). Quotations are not split."""

    def __init__(self, model: ToxicityModel):
        self._grammar = ClauseGrammar(model.grammar)
        self._lexicon = {
            entry: (INSULT, strength) for entry, strength in model.insults.items()
        }
        self._lexicon |= {
            word: (token_class, 1.0)
            for token_class, words in DEFAULT_LEXICON.items()
            for word in words.split()
        }
        self._heads = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, (token_class, _) in self._lexicon.items():
            if token_class in (INSULT, THREAT):
                self._heads.add_word(entry.removesuffix("*"))
        self._heads.make_automaton()

    def matches(self, text_bytes: bytes) -> list[tuple[int, int, str, float]]:
        """Return the span in code points, matched rules and weight of each clause that the grammar accepts."""
        text = text_bytes.decode(errors="replace")
        matched_clauses = []
        for clause in (
            _CLAUSE_PATTERN.finditer(text) if self._may_have_head(text) else ()
        ):
            if self._may_have_head(clause[0]):
                paths = self._grammar.read(
                    map(self._classify, _TOKEN_PATTERN.findall(clause[0].lower()))
                )
                if paths:
                    matched_clauses.append(
                        (*clause.span(), " ".join(paths.rules), paths.weight)
                    )
        return matched_clauses

    def _may_have_head(self, text: str) -> bool:
        return any(self._heads.iter(text.lower()))

    def _classify(self, word: str) -> tuple[str, float]:
        for entry in (word, *(f"{word[:length]}*" for length in STEM_LENGTHS)):
            if entry in self._lexicon:
                return self._lexicon[entry]
        return WORD, 1.0


def _build_features(text_col: str) -> tuple[Column, Column]:
    total_weight = F.aggregate(
        "clauses", F.lit(0.0), lambda acc, clause: acc + clause["weight"]
    )
    return F.log1p(total_weight), F.log1p(
        total_weight / F.greatest(F.length(text_col) / PARAGRAPH_CHARS, F.lit(1.0))
    )


def _compute_word_stats(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences in clean texts and its distinct contexts in toxic texts.

    A context is the pair of adjacent words, so duplicated passages count once.
    """
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = examples.select(
        "toxic",
        F.when(F.col("toxic"), F.xxhash64("text")).alias("text"),
        words.alias("words"),
    )
    occurrences = tokenized.select(
        "*", F.posexplode_outer("words").alias("at", "word")
    ).filter("word IS NOT NULL")
    context = F.when(
        F.col("toxic"),
        F.hash(F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)),
    )
    context_stats = occurrences.groupBy("word", context.alias("context")).agg(
        F.count_if(~F.col("toxic")).alias("clean_uses"),
        F.min("text").alias("first"),
        F.max("text").alias("last"),
    )
    return context_stats.groupBy(F.lower("word").alias("word")).agg(
        F.count("context").alias("contexts"), *_word_stat_aggregates()
    )


def _word_stat_aggregates() -> list[Column]:
    return [
        F.sum("clean_uses").alias("clean_uses"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _learn_insults(
    word_stats: DataFrame, clean_to_toxic_ratio: float, max_insults: int
) -> dict[str, float]:
    word = F.col("word")
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    entries = (
        word_stats.withColumn(
            "entry", F.explode(F.array_compact(F.array("word", *stems)))
        )
        .groupBy("entry")
        .agg(
            F.sum("contexts").alias("contexts"),
            F.count_if(F.col("contexts") > 0).alias("words"),
            *_word_stat_aggregates(),
        )
        .withColumn(
            "ratio",
            F.col("contexts") * clean_to_toxic_ratio / (F.col("clean_uses") + 1),
        )
    )
    in_multiple_texts = F.col("first") != F.col("last")
    is_word_or_shared_stem = ~F.col("entry").endswith("*") | (
        F.col("words") >= MIN_WORDS_PER_STEM
    )
    is_discriminative = (F.col("contexts") >= MIN_CONTEXTS) & (
        F.col("ratio") >= MIN_RATIO
    )
    insults = (
        entries.filter(in_multiple_texts & is_word_or_shared_stem & is_discriminative)
        .orderBy(F.desc("contexts"), "entry")
        .limit(max_insults)
    )
    return dict(
        insults.select(
            "entry", F.least(F.log(float(FULL_RATIO), "ratio"), F.lit(1.0))
        ).collect()
    )


def _fit_logistic_regression(
    bins: np.ndarray, prior: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps, regularized towards ``prior``.

    Each row of ``bins`` holds the feature values, the document count and the toxic document count.
    """
    *features, n_docs, n_toxic = bins.T
    design_matrix = np.column_stack([np.ones(len(bins)), *features])
    coefs = prior
    for _ in range(100):
        prob = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        gradient = design_matrix.T @ (n_docs * prob - n_toxic) + coefs - prior
        step = np.linalg.solve(
            design_matrix.T * (n_docs * prob * (1 - prob)) @ design_matrix + np.eye(3),
            gradient,
        )
        coefs = coefs - step / max(1.0, np.abs(step).max())
    return float(coefs[0]), *np.maximum(coefs[1:], 0).tolist()
