"""Redact personal data (PII) and the terms it could be inferred from.

Follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). An entity c
carries ``-log p(c)`` bits of information, of which a term t discloses ``log p(c | t) - log p(c)``, their pointwise
mutual information. A term that discloses too large a fraction of any protected entity's information is replaced by its
most specific safe generalisation, or removed if there is none.

Probabilities are estimated over distinct texts, so duplicate documents do not affect what is redacted. A term co-occurs
with an entity if it appears anywhere in a text that mentions the entity.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobstrata.llm.frames import get_struct_fields, pack_columns, stored, unpack_columns
from jobstrata.llm.identifiers import Span, find_identifiers, normalize_identifier
from jobstrata.llm.tasks import Batches, make_batch_udf, make_row_udf
from jobstrata.llm.words import to_utf8_bytes
from jobstrata.operators.salting import lookup, with_group_totals
from jobstrata.storage.workspace import materialise

REDACTION_PLACEHOLDER = "[REMOVED]"
# Tasks receive a Bloom filter instead of the revealing terms, sized at four 64-bit words per term and capped at 16 MiB.
FILTER_WORDS_PER_TERM = 4
MOST_FILTER_WORDS = 1 << 21
# One byte per term is enough when a false positive shuffles only a count rather than a whole text.
COUNTING_WORDS_PER_TERM = 1 / 8
TERMS_PER_SLICE = 10_000

# Terms are hashed with Spark's xxhash64. The low 24 bits select four bit positions, and the rest select the filter word.
_HASH_SEED = 42
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_SANITISED_SCHEMA = "text string, spans array<struct<kind string, start int, end int, replacement string>>"
_SCREENED_SCHEMA = f"done struct<{_SANITISED_SCHEMA}>, terms array<string>"
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for what to redact and how strictly. A term is a lowercased run of letters and digits.

    All identifiers are protected, as are the terms in ``protected``. A term is revealing if it discloses at least
    ``max_disclosure`` of an entity's information and co-occurs with it in at least ``min_support`` distinct texts. With
    lower support, only full disclosure counts, e.g. a surname that appears only in texts containing one address.

    ``taxonomy`` maps a term to its parent term, which may have a parent of its own. Any other term is generalised to
    its first ``stem_letters`` characters, like truncating a postcode to its district.
    """

    max_disclosure: float = 0.8
    min_support: int = 3
    stem_letters: int = 3
    protected: frozenset[str] = frozenset()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, term: str) -> list[str]:
        """Return a term's generalisations, most specific first."""
        if term not in self.taxonomy:
            return list(self._stems([term]))
        ancestors = []
        while (term := self.taxonomy.get(term)) and term not in ancestors:
            ancestors.append(term)
        return [term for term in ancestors if term not in self.protected]

    def with_generalisations(self, terms: set[str]) -> set[str]:
        """Expand terms with their generalisations, so that a mention of "malaria" also counts towards "disease"."""
        taxonomy_terms = self.taxonomy.keys() & terms
        return terms.union(
            self._stems(terms - taxonomy_terms),
            *map(self.generalisations, taxonomy_terms),
        )

    def _stems(self, terms: Iterable[str]) -> set[str]:
        stem_length = self.stem_letters
        return {
            f"{stem}*"
            for stem in {
                term[:stem_length] for term in terms if len(term) > stem_length
            }
        }


def sanitise_documents(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Sanitise each row's ``text`` and add the replaced ``spans`` of the original text, ordered by start offset.

    A span's ``kind`` is ``email``, ``ip``, ``card``, ``phone``, ``protected``, or, for a revealing term,
    ``generalised`` or ``removed``. Revealing terms are redacted in every document, whether or not it mentions the
    entity. Texts without spans, including nulls, are unchanged. Texts are scanned in full regardless of length. Ids do
    not affect the result, duplicate rows get identical results, and empty input returns an empty DataFrame. Output
    columns overwrite existing columns of the same name.

    Bounded-size Bloom filters limit the shuffle to texts that may be duplicates or contain a revealing term.
    """
    replacements_df = stored(
        _choose_replacements(stored(find_revealing_terms(docs, policy)), policy)
    )
    bits = _bit_filter(replacements_df.select(F.xxhash64("term").alias("hash")))
    screen_udf = make_row_udf(partial(_screen_text, policy, bits), _SCREENED_SCHEMA)
    screened_df = pack_columns(docs, screened=screen_udf(to_utf8_bytes("text"))).select(
        "row", "screened.*"
    )

    candidates_df = materialise(
        screened_df.filter("done IS NULL").withColumn(
            "text_hash", F.xxhash64("row.text")
        )
    )
    terms_df = candidates_df.select(
        "text_hash", F.explode("terms").alias("term")
    ).distinct()
    matched_df = lookup(
        terms_df, replacements_df, ["term"], spread_by="text_hash"
    ).filter("replacement IS NOT NULL")
    text_replacements_df = matched_df.groupBy("text_hash").agg(
        F.collect_list(F.struct("term", "replacement")).alias("swaps")
    )
    replaced_df = lookup(
        candidates_df, text_replacements_df, ["text_hash"], spread_by="row.doc_id"
    ).select(
        "row",
        make_row_udf(partial(_replace_terms, policy), _SANITISED_SCHEMA)(
            to_utf8_bytes("row.text"), "swaps"
        ).alias("done"),
    )
    sanitised_df = (
        screened_df.filter("done IS NOT NULL")
        .select("row", "done")
        .unionByName(replaced_df)
    )
    result_columns = get_struct_fields(sanitised_df, "done")
    return unpack_columns(
        sanitised_df,
        **result_columns | {"text": F.coalesce(result_columns["text"], "row.text")},
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each revealing ``term`` or generalisation with its ``disclosure``.

    Disclosure is the largest fraction of any entity's information content that the term reveals.
    """
    texts_df = _deduplicate_texts(docs)
    num_texts = texts_df.count()
    extract_udf = make_row_udf(
        partial(_extract_entities_and_terms, policy),
        "entities array<string>, terms string",
    )
    extracted_df = (
        texts_df.select(extract_udf("text").alias("found"))
        .select("found.*")
        .filter(F.size("entities") > 0)
    )
    extracted_df = stored(
        extracted_df.withColumn("text_no", F.monotonically_increasing_id())
    )
    mentions_df = stored(_get_entity_mentions(extracted_df, num_texts, policy))
    candidates_df = _find_candidate_terms(extracted_df, mentions_df, policy)
    bloom_filter = _build_sized_bloom_filter(
        candidates_df.select(F.xxhash64("term").alias("hash")), COUNTING_WORDS_PER_TERM
    )
    batch_counts_df = texts_df.mapInArrow(
        lambda batches: _count_terms(policy, bloom_filter, batches),
        "term string, documents long",
    )
    doc_freqs_df = batch_counts_df.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )

    is_rare = F.col("with_term") <= F.col("most_with_term")
    rare_terms_df = stored(
        lookup(candidates_df, doc_freqs_df, ["term"], spread_by="text_no")
        .filter(is_rare)
        .drop("most_with_term")
    )
    pairs_df = rare_terms_df.join(mentions_df.hint("merge"), "text_no").filter(is_rare)
    support_df = pairs_df.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.count("*").alias("support")
    )

    information_content = F.log2(num_texts / F.col("with_entity"))
    supported_prob = F.when(
        F.col("support") >= policy.min_support, F.col("support") / F.col("with_term")
    )
    p_entity_given_term = F.when(F.col("support") == F.col("with_term"), 1.0).otherwise(
        supported_prob
    )
    disclosure = F.try_divide(
        F.log2(p_entity_given_term) + information_content, information_content
    )
    max_disclosure_df = support_df.groupBy("term").agg(
        F.max(disclosure).alias("disclosure")
    )
    return max_disclosure_df.filter(F.col("disclosure") >= policy.max_disclosure)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct ``text`` values as bytes. Only texts whose hash may be duplicated are shuffled for full comparison."""
    texts_df = docs.select(to_utf8_bytes("text").alias("text"))
    bits = _bit_filter(
        stored(
            texts_df.groupBy(F.xxhash64("text").alias("hash"))
            .count()
            .filter("count > 1")
        )
    )
    maybe_duplicate_udf = make_batch_udf(
        lambda hashes: _bloom_might_contain(bits, hashes.to_numpy()).tolist(), "boolean"
    )
    flagged_df = texts_df.withColumn(
        "doubtful", maybe_duplicate_udf(F.xxhash64("text"))
    )
    deduped_df = stored(flagged_df.filter("doubtful").select("text").distinct())
    return flagged_df.filter("NOT doubtful").select("text").union(deduped_df)


def _get_entity_mentions(
    extracted_df: DataFrame, size: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's entities with their document frequency and an upper bound on that of a revealing term.

    A revealing term needs ``p(c | t) >= p(c) ** (1 - max_disclosure)``, and ``p(c | t)`` is at most
    ``with_entity / with_term``, so the bound causes no false negatives. Entities unique to the same text have identical
    counts, so they are collapsed into one placeholder entity.
    """
    mentions_df = extracted_df.select("text_no", F.explode("entities").alias("entity"))
    mentions_df = with_group_totals(
        mentions_df, ["entity"], "text_no", with_entity=(F.sum, F.lit(1))
    )
    entity_doc_freq = F.col("with_entity")
    max_doc_freq = F.ceil(
        entity_doc_freq * F.pow(size / entity_doc_freq, 1 - policy.max_disclosure)
    )
    return mentions_df.withColumns(
        {
            "entity": F.when(entity_doc_freq > 1, F.col("entity")).otherwise(
                F.format_string("text:%d", "text_no")
            ),
            "most_with_term": F.when(
                entity_doc_freq >= policy.min_support, max_doc_freq
            ).otherwise(entity_doc_freq),
        }
    ).distinct()


def _find_candidate_terms(
    extracted_df: DataFrame, mentions_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per text and ``term`` that may be rare enough to reveal one of the text's entities."""
    bounds_df = mentions_df.groupBy("text_no").agg(
        F.max("most_with_term").alias("most_with_term")
    )
    rare_terms = make_batch_udf(partial(_find_rare_terms, policy), "array<string>")(
        "terms", "most_with_term"
    )
    candidates_df = extracted_df.join(bounds_df.hint("merge"), "text_no").select(
        *bounds_df.columns, rare_terms.alias("terms")
    )
    return stored(candidates_df).select(
        *bounds_df.columns, F.explode("terms").alias("term")
    )


def _choose_replacements(revealing_df: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Map each revealing term to its first non-revealing generalisation, falling back to the redaction placeholder."""
    hierarchy_df = revealing_df.select(
        "term",
        make_row_udf(policy.generalisations, "array<string>")("term").alias("ladder"),
    )
    options_df = hierarchy_df.select(
        "term",
        F.posexplode(F.array_append("ladder", REDACTION_PLACEHOLDER)).alias(
            "step", "option"
        ),
    )
    scored_df = lookup(
        options_df,
        revealing_df.withColumnRenamed("term", "option"),
        ["option"],
        spread_by="term",
    )
    return (
        scored_df.filter("disclosure IS NULL")
        .groupBy("term")
        .agg(F.min_by("option", "step").alias("replacement"))
    )


def _bit_filter(hashes_df: DataFrame) -> np.ndarray:
    return _build_sized_bloom_filter(hashes_df, FILTER_WORDS_PER_TERM)


def _build_sized_bloom_filter(
    hashes_df: DataFrame, words_per_hash: float
) -> np.ndarray:
    num_words = min(int(words_per_hash * hashes_df.count()) + 1, MOST_FILTER_WORDS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    words = (
        hashes_df.groupBy(F.pmod(F.shiftright("hash", _WORD_SHIFT), F.lit(num_words)))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    return bits


def _bloom_might_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    probed_bits = (
        bits[(hashes >> _WORD_SHIFT) % len(bits)]
        >> (hashes >> np.array(_BIT_SHIFTS)[:, None] & 63)
        & 1
    )
    return probed_bits.all(axis=0)


def _hash_terms(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, terms, repeat(_HASH_SEED)), np.uint64, len(terms)
    ).view(np.int64)


def _parse_text(raw: bytes) -> tuple[str, list[Span], str]:
    """Return the decoded text, its identifier spans, and a copy with identifiers and non-term characters masked by spaces."""
    text = raw.decode(errors="replace")
    spans = find_identifiers(text)
    cleaned_text = _OTHER_PUNCTUATION.sub(" ", text) if not text.isascii() else text
    parts, offset = [], 0
    for span in spans:
        parts += [
            cleaned_text[offset : span.start],
            " " * (span.end - max(span.start, offset)),
        ]
        offset = max(offset, span.end)
    return (
        text,
        spans,
        "".join([*parts, cleaned_text[offset:]])
        .encode()
        .translate(_ASCII_PUNCTUATION_TO_SPACE)
        .decode(),
    )


def _count_terms(
    policy: RedactionPolicy, bloom_filter: np.ndarray, batches: Batches
) -> Batches:
    """Yield per-batch document frequencies for the terms that pass ``bloom_filter``."""
    schema = pa.schema({"term": pa.string(), "documents": pa.int64()})
    for batch in batches:
        doc_freqs = Counter()
        for raw in batch["text"]:
            doc_freqs.update(
                policy.with_generalisations(
                    set(_parse_text(raw.as_py())[2].lower().split())
                )
            )
        for chunk in batched(doc_freqs, TERMS_PER_SLICE):
            terms = list(
                compress(
                    chunk,
                    _bloom_might_contain(
                        bloom_filter, _hash_terms([term.encode() for term in chunk])
                    ),
                )
            )
            yield pa.record_batch(
                [terms, [doc_freqs[term] for term in terms]], schema=schema
            )


def _extract_entities_and_terms(
    policy: RedactionPolicy, raw: bytes
) -> tuple[list[str], str]:
    """Return the entities a text mentions and, if there are any, its other terms as a space-separated string."""
    text, spans, masked_text = _parse_text(raw)
    terms = set(masked_text.lower().split()) if spans or policy.protected else set()
    entities = {normalize_identifier(text, span) for span in spans} | (
        terms & policy.protected
    )
    return sorted(entities), (
        " ".join(sorted(terms - policy.protected)) if entities else ""
    )


def _find_rare_terms(
    policy: RedactionPolicy, texts: pa.Array, bounds: pa.Array
) -> Iterator[list[str]]:
    """Yield each text's terms and generalisations whose document frequency in the batch is within the text's bound.

    A term's batch frequency never exceeds its corpus frequency, so no rare term is lost however the rows are batched.
    """

    def expand_terms(text: pa.Scalar) -> set[str]:
        return policy.with_generalisations(set(text.as_py().split()))

    doc_freqs = Counter(chain.from_iterable(map(expand_terms, texts)))
    for text, bound in zip(texts, bounds.to_pylist()):
        yield sorted(term for term in expand_terms(text) if doc_freqs[term] <= bound)


def _screen_text(policy: RedactionPolicy, bits: np.ndarray, raw: bytes) -> tuple:
    """Return the sanitised result if no term passes the Bloom filter, otherwise the candidate terms to look up."""
    text, spans, masked_text = _parse_text(raw)
    terms = masked_text.lower().encode().split()
    candidates = {
        terms[i].decode()
        for i in np.flatnonzero(_bloom_might_contain(bits, _hash_terms(terms)))
    }
    if candidates:
        return None, list(candidates)
    return (
        _replace_terms(policy, raw, [])
        if policy.protected
        else _redact_spans(text, spans)
    ), None


def _replace_terms(
    policy: RedactionPolicy, raw: bytes, swaps: list[dict] | None
) -> tuple:
    text, spans, masked_text = _parse_text(raw)
    replacements = {entry["term"]: entry["replacement"] for entry in swaps or []}
    for match in re.finditer("[^ ]+", masked_text):
        term = match[0].lower()
        if term in policy.protected:
            spans.append(Span("protected", *match.span(), REDACTION_PLACEHOLDER))
        elif replacement := replacements.get(term):
            spans.append(
                Span(
                    (
                        "removed"
                        if replacement == REDACTION_PLACEHOLDER
                        else "generalised"
                    ),
                    *match.span(),
                    replacement,
                )
            )
    return _redact_spans(text, sorted(spans, key=lambda span: span.start))


def _redact_spans(text: str, spans: list[Span]) -> tuple[str | None, list[Span]]:
    """Replace the spans in the text. Overlapping spans are merged and use the first span's replacement."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], span.replacement]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]]) if spans else None, spans
