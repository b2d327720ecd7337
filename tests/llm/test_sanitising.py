"""Tests for PII masking and revealing-term redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from jobstrata.llm import sanitising
from jobstrata.llm.identifiers import find_identifiers
from jobstrata.llm.queries import personal_data_spans
from jobstrata.llm.sanitising import (
    RedactionPolicy,
    find_revealing_terms,
    sanitise_documents,
)
from jobstrata.operators.salting import lookup
from tests.llm.corpus import (
    collect_column,
    make_documents,
    make_numbered_documents,
    prose,
    collect_rows,
    read_sample_rows,
)


def reference_identifiers(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_clinic_corpus():
    """Build a corpus where a patient's email co-occurs with her town, street and illness. Only the illness is common."""
    patient_notes = [
        f"{prose(n, 8)} Zorbington, Millrace: malaria ann@mail.example {prose(100 + n, 8)}"
        for n in range(4)
    ]
    background_texts = [
        f"{prose(n, 8)} malaria milk {prose(100 + n, 8)}" for n in range(60)
    ]
    return [*patient_notes, "She still lives in “ZORBINGTON”.", *background_texts]


def test_identifiers_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@@..+- (é😀01",
        "1.2",
        "255.",
        "256",
        "007",
        "4111 1111 1111 1111",
        "000000",
        "+49 30",
        "b@c.d",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert [span[:3] for span in find_identifiers(text)] == reference_identifiers(
            text
        )
        seen_kinds |= {kind for kind, _, _ in reference_identifiers(text)}
    assert seen_kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "+1(", "a@", "a."])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_identifiers(f"{unit * 300_000} @ x 999.1.1.1") == []


def test_masks_identifiers_including_overlapping_spans(spark):
    texts = [
        "é😀 a@b.example, 10.0.0.1!",
        "call +4111 1111 1117 now",
        "call é now",
        "",
        None,
    ]
    rows = collect_rows(sanitise_documents(make_numbered_documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        "é😀 [EMAIL], [IP]!",
        "call [PHONE] now",
        "call é now",
        "",
        None,
    ]
    assert [tuple(span.values())[:3] for span in rows[1]["spans"]] == [
        ("phone", 5, 20),
        ("card", 6, 20),
    ]


def test_disclosure_is_fraction_of_entity_information_content(spark):
    disclosures = dict(
        find_revealing_terms(
            make_numbered_documents(spark, make_clinic_corpus())
        ).collect()
    )
    town_disclosure = math.log((4 / 5) / (4 / 65)) / math.log(65 / 4)
    assert disclosures == pytest.approx(
        {"millrace": 1, "zorbington": town_disclosure, "zor*": town_disclosure}
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_revealing_term_is_generalised_if_safe_otherwise_removed(
    spark, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(sanitising, "_bit_filter", lambda terms: np.full(1, -1))
    texts = make_clinic_corpus()
    rows = collect_rows(sanitise_documents(make_numbered_documents(spark, texts)))
    assert (
        rows[0]["text"]
        == f"{prose(0, 8)} [REMOVED], mil*: malaria [EMAIL] {prose(100, 8)}"
    )
    assert [span["kind"] for span in rows[0]["spans"]] == [
        "removed",
        "generalised",
        "email",
    ]
    assert [row["text"] for row in rows[4:]] == [
        "She still lives in “[REMOVED]”.",
        *texts[5:],
    ]


def test_applies_protected_terms_and_taxonomy(spark):
    sensitive_texts = [f"{prose(n, 5)} Malaria quinine" for n in range(5)]
    background_texts = [f"{prose(n, 5)} aspirin" for n in range(40)]
    taxonomy = {
        "quinine": "antimalarial",
        "antimalarial": "medicine",
        "aspirin": "medicine",
    }
    policy = RedactionPolicy(protected=frozenset({"malaria"}), taxonomy=taxonomy)
    texts = collect_column(
        sanitise_documents(
            make_numbered_documents(spark, sensitive_texts + background_texts), policy
        ),
        "text",
    )
    assert (
        texts
        == [f"{prose(n, 5)} [REMOVED] medicine" for n in range(5)] + background_texts
    )


def test_duplicates_add_no_support_but_exclusive_terms_are_flagged(spark):
    texts = [f"{prose(0, 8)} Quibble ann@mail.example"] * 30 + [
        f"{prose(seed)} quick" for seed in range(60)
    ]
    assert find_revealing_terms(make_numbered_documents(spark, texts)).collect() == [
        ("quibble", 1.0)
    ]


@pytest.mark.parametrize("page", [0, 4, 5])
def test_duplicate_documents_do_not_change_revealing_terms(spark, page):
    texts = make_clinic_corpus()
    baseline = dict(
        find_revealing_terms(make_numbered_documents(spark, texts)).collect()
    )
    assert "zorbington" in baseline
    assert (
        dict(
            find_revealing_terms(
                make_numbered_documents(spark, texts + [texts[page]] * 999)
            ).collect()
        )
        == baseline
    )


@pytest.mark.parametrize("distances", [(30, 300, 3_000), (2, 300)])
def test_revealing_term_is_redacted_at_any_distance_from_entity(spark, distances):
    bodies = [prose(seed, n_words) for seed, n_words in enumerate(distances)]
    sensitive_texts = [f"Quibble {body} ann@mail.example" for body in bodies]
    background_texts = [f"quick {body}" for body in bodies] + [
        f"quick {prose(100 + n)}" for n in range(40)
    ]
    texts = collect_column(
        sanitise_documents(
            make_numbered_documents(spark, sensitive_texts + background_texts)
        ),
        "text",
    )
    assert texts == [f"qui* {body} [EMAIL]" for body in bodies] + background_texts


@pytest.mark.parametrize("max_disclosure", [0.3, 0.8])
def test_revealing_terms_match_brute_force(spark, max_disclosure):
    rng, texts = random.Random(0), set()
    for _ in range(300):
        people = [int(rng.paretovariate(0.5)) for _ in range(rng.randrange(4))]
        terms = [f"w{rng.randrange(99)}" for _ in range(50)]
        names = [f"n{person}" for person in people if rng.random() < 0.9]
        texts.add(
            " ".join(
                [
                    *names,
                    *terms,
                    *(
                        f"{person}@mail.example"
                        for person in people
                        if rng.random() < 0.8
                    ),
                ]
            )
        )
    docs_by_word = defaultdict(set)
    for text in texts:
        for word in text.split():
            docs_by_word[word].add(text)
    entities = {word for word in docs_by_word if "@" in word}
    expected = {}
    for entity, term in product(entities, docs_by_word.keys() - entities):
        cooccurrences = len(docs_by_word[entity] & docs_by_word[term])
        if cooccurrences >= 3 or cooccurrences == len(docs_by_word[term]):
            disclosure = 1 + math.log(
                cooccurrences / len(docs_by_word[term])
            ) / math.log(len(texts) / len(docs_by_word[entity]))
            if disclosure >= max_disclosure:
                expected[term] = max(disclosure, expected.get(term, 0))
    docs_df = make_numbered_documents(spark, sorted(texts) + sorted(texts)[::7])
    result_df = find_revealing_terms(
        docs_df, RedactionPolicy(max_disclosure=max_disclosure, stem_letters=99)
    )
    assert min(expected.values()) < 1 and dict(result_df.collect()) == pytest.approx(
        expected
    )


def test_only_candidate_terms_are_shuffled(spark, monkeypatch):
    join_keys = []

    def spy_lookup(df, lookup_df, *args, **kwargs):
        join_keys.extend(
            {row.term for row in side.collect()} for side in (df, lookup_df)
        )
        return lookup(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(sanitising, "lookup", spy_lookup)
    names = {f"n{i}" for i in range(60)}
    texts = [f"{prose(0)} {name} {name}@mail.example" for name in sorted(names)] + [
        prose(n) for n in range(1, 41)
    ]
    assert dict(
        find_revealing_terms(make_numbered_documents(spark, texts)).collect()
    ) == dict.fromkeys(names, 1.0)
    probe_terms, lookup_terms = join_keys
    assert probe_terms == names
    assert (
        names <= lookup_terms
        and len(lookup_terms) < len(set(" ".join(texts).split())) / 4
    )


@pytest.mark.parametrize(
    ("rows_per_batch", "filter_words"), [(1, 1 << 21), (2, 1), (10_000, 1 << 21)]
)
def test_edge_case_masking_is_independent_of_batch_and_filter_size(
    spark, configure, monkeypatch, rows_per_batch, filter_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    monkeypatch.setattr(sanitising, "MOST_FILTER_WORDS", filter_words)
    rows = [
        (1, "dear Ærø ann@mail.example", "dear small island [EMAIL]"),
        (1, "dear Ærø ann@mail.example", "dear small island [EMAIL]"),
        (1, "ÆRØ, dear ann@mail.example", "small island, dear [EMAIL]"),
        (None, "dear Bo bob@mail.example", "dear [REMOVED] [EMAIL]"),
        (2, "eve@mail.example", "[EMAIL]"),
        (3, "dear Fanø", "dear Fanø"),
        (4, "", ""),
        (None, None, None),
    ]
    policy = RedactionPolicy(taxonomy=dict.fromkeys(["ærø", "fanø"], "small island"))
    result_df = sanitise_documents(
        make_documents(spark, (row[:2] for row in rows)), policy
    ).select("doc_id", "text")
    assert Counter(map(tuple, result_df.collect())) == Counter(row[::2] for row in rows)


def test_reports_all_identifiers_in_sample(spark, sample_dir):
    for row, document in zip(
        collect_rows(personal_data_spans(spark, sample_dir)),
        read_sample_rows(sample_dir),
        strict=True,
    ):
        spans = [
            ":".join(map(str, span)) for span in reference_identifiers(document["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert set(spans) <= set(row["spans"].split(","))
