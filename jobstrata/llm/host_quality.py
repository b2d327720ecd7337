"""Document quality rules whose strictness depends on the host's failure rate.

Rule failures are counted per host. A beta prior, fitted to the failure rates of all hosts, shrinks each rate towards
the global mean, so that a few bad pages do not get a small host blocked. The smoothed rate determines the verdict:

* ``blocked``: drop all documents, even those that pass the rules;
* ``screened``: drop documents that fail any rule;
* ``trusted``: drop only documents that fail a base rule, since the host's tables and formulas are unlikely to be spam.
"""

from collections import Counter
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.llm.frames import (
    join_lookup,
    get_struct_fields,
    pack_columns,
    stored,
    unpack_columns,
)
from jobstrata.llm.tasks import make_row_udf
from jobstrata.llm.words import to_utf8_bytes

# Bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = ascii_uppercase.encode()
_BLANKS_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, the four style rules and the host verdicts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_capital_share: float = 0.6
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    trusted_below: float = 0.02
    blocked_above: float = 0.6

    def base_failed(self) -> Column:
        """Flag documents whose metrics show they are too short or too repetitive, regardless of host."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def style_failed(self) -> Column:
        """Flag documents whose metrics are not typical of prose."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        return (
            (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_capitals") > self.max_capital_share * n_chars)
            | (F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines"))
            | ~n_chars.between(*(length * n_words for length in self.mean_word_length))
        )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full text. All are 0 for null or blank text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals`` (A to Z),
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier non-blank line) and ``n_repeat_words``
    (words in a repeated trigram). They overwrite input columns of the same name.
    """
    metrics_udf = make_row_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )
    metrics = pack_columns(docs, counts=metrics_udf(to_utf8_bytes("text")))
    return unpack_columns(metrics, **get_struct_fields(metrics, "counts"))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def classify_hosts(
    metrics: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``host`` with ``n_docs``, ``n_failed``, smoothed ``host_failure_rate``, ``host_verdict``."""
    n_failed = F.count_if(rules.base_failed() | rules.style_failed())
    hosts = stored(
        metrics.groupBy(host.alias("host")).agg(
            F.count("*").alias("n_docs"), n_failed.alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    verdict = F.when(rate > rules.blocked_above, "blocked").when(
        rate < rules.trusted_below, "trusted"
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_verdict": verdict.otherwise("screened")}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments and return ``(alpha, beta)``.

    Hosts are weighted equally regardless of size, and sampling variance is subtracted. Falls back to the weakest prior
    if the variance cannot be estimated (a single host, one document per host, or identical outcomes).
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, strength = mean or 0.0, WEAKEST_PRIOR
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(
            1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
        )
    return mean * strength, (1 - mean) * strength


def apply_host_rules(
    metrics: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``style_failed``, ``host_failure_rate``, ``host_verdict`` and ``kept`` to each row.

    ``metrics`` is the output of :func:`add_quality_metrics`. It is read twice to avoid shuffling the text, so
    materialise it if the text is no longer needed. Documents with a null host are grouped as one host. IDs do not
    affect the result, and rows are not deduplicated. A value exactly at a threshold passes. Empty input gives empty
    output. Output columns overwrite input columns of the same name.
    """
    host_key = F.struct(host.alias("host"))
    packed = pack_columns(
        metrics,
        key=host_key,
        base_failed=rules.base_failed(),
        style_failed=rules.style_failed(),
    )
    verdicts = classify_hosts(metrics, host, rules).select(
        F.struct("host").alias("key"), "host_failure_rate", "host_verdict"
    )
    joined = join_lookup(packed, verdicts, ["key"], spread_by="row.doc_id")
    verdict = F.col("host_verdict")
    should_keep = ~F.col("base_failed") & (
        (verdict == "trusted") | (verdict == "screened") & ~F.col("style_failed")
    )
    return unpack_columns(
        joined,
        "base_failed",
        "style_failed",
        "host_failure_rate",
        "host_verdict",
        kept=should_keep,
    )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _BLANKS_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
