"""Table-driven tests for parsing and text functions. The malformed payloads are synthetic."""

import json
import math
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from jobstrata.functions.json_text import (
    compact_object,
    field_types,
    is_json_value,
    item_json,
    parse_list_items,
)
from jobstrata.functions.skills import skill_flag_columns
from jobstrata.functions.text import contains_word, contains_words
from jobstrata.functions.times import parse_iso, utc_date
from jobstrata.operators.parsing import parse_jobs
from tests.tables import make_df, make_message_df, make_messages

# (payload, expected fields) pairs. All other fields must be null.
PARSED_FIELDS = [
    ('{"id":12}', {"id": "12"}),
    ('{"id":true}', {"id": "true"}),
    ('{"id":""}', {"id": ""}),
    ('{"id":"a","salary_min":"5","salary_max":6}', {"id": "a", "salary_max": 6.0}),
    ('{"has_remote":"true","id":"a"}', {"id": "a"}),
    ('{"id":"a","salary_min":"NaN","salary_max":"Infinity"}', {"id": "a"}),
    (
        '{"id":"a","salary_min":"-INF","salary_max":Infinity}',
        {"id": "a", "salary_max": math.inf},
    ),
    (
        '{"id":"a","salary_min":5,"salary_min":"x","salary_max":"x","salary_max":6}',
        {"id": "a", "salary_max": 6.0},
    ),
    (
        '{"has_remote":true,"has_remote":1,"company":{"name":"Acme"},"company":"Acme"}',
        {},
    ),
    ('{"id":"a","_damaged":1}', {"id": "a"}),
    ('{"company":"Acme","id":"a"}', {"id": "a"}),
    ('{"company":[{"name":"Acme"}],"id":"a"}', {"id": "a"}),
    ('{"id":"a","company":{"name":5}}', {"id": "a", "company": {"name": "5"}}),
    ('{"id":"a","location":{"k": [1, 2]}}', {"id": "a", "location": '{"k":[1,2]}'}),
    ('{"id":"a"} junk', {"id": "a"}),
    ("{'id':'a'}", {"id": "a"}),
    ('{"id":"a","id":"b"}', {"id": "b"}),
    ('{\n "id": " a "\n}', {"id": " a "}),
    (b'{"id":"a\xff"}', {"id": "a\ufffd"}),
    ('{"ID":"a","title":"t"}', {"title": "t"}),
    ('[{"id":"a"}]', {}),
    ('"{\\"id\\":\\"a\\"}"', {}),
    ("null", {}),
    ("", {}),
    (None, {}),
]


def evaluate(spark, expression, texts):
    return (
        make_df(spark, "text string", [(text,) for text in texts])
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def parse_non_null_fields(spark, *payloads):
    messages_df = make_message_df(spark, make_messages(*payloads))
    rows = parse_jobs(messages_df).drop(*messages_df.columns).toArrow().to_pylist()
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_payloads_are_parsed_leniently(spark):
    payloads, expected = zip(*PARSED_FIELDS)
    assert parse_non_null_fields(spark, *payloads) == list(expected)


def test_truncated_payloads_parse_to_all_nulls(spark):
    payload = '{"id":"a","location":{"k":"v"},"salary_min":1.5e3,"company":{"name":"A\\u00e9","domain":"c"},"l":[1]}'
    assert parse_non_null_fields(
        spark, *(payload[:end] for end in range(len(payload)))
    ) == [{}] * len(payload)


def test_salary_can_be_nan(spark):
    assert math.isnan(
        parse_non_null_fields(spark, '{"id":"a","salary_min":NaN}')[0]["salary_min"]
    )


def test_parse_iso_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    cases = {
        "2026-04-03T23:58:12Z": "2026-04-03T23:58:12Z",
        "\t2026-04-03 23:58:12\n": "2026-04-03T23:58:12Z",
        "2026-04-03T23:58:12.123456789+02:00": "2026-04-03T21:58:12.123456Z",
        "2026-04-03": "2026-04-03T00:00:00Z",
        "2026-04": "2026-04-01T00:00:00Z",
        "2026": "2026-01-01T00:00:00Z",
    }
    assert evaluate(spark, parse_iso("text"), cases) == list(
        map(datetime.fromisoformat, cases.values())
    )
    dates = evaluate(
        spark,
        utc_date(parse_iso("text")),
        ["1969-12-31T23:59:59.5Z", "2026-04-03T00:00:00Z"],
    )
    assert list(map(str, dates)) == ["1969-12-31", "2026-04-03"]


def test_parse_iso_returns_null_for_invalid_or_unsupported_input(spark):
    texts = [
        None,
        "",
        "now",
        "2026-W14-5",
        "2026-093",
        "20260403T235812Z",
        "2026-02-30",
        "2026-04-03T25:00:00Z",
    ]
    assert evaluate(spark, parse_iso("text"), texts) == [None] * len(texts)


def test_terms_match_as_whole_words(spark):
    cases = [
        ("Spark-SQL", "SQL", True),
        ("NoSQL or pl/sql", "SQL", True),
        ("NoSQL éSQL SQLé 𝒜SQL sql_x sql3", "SQL", False),
        ("😀SQL", "SQL", True),
        ("ſql", "SQL", False),
        ("C++ dev", "C++", True),
        ("ASP.NET", ".NET", False),
        ("aNET", ".NET", False),
        ("R&D", "R", True),
        ("100%s \\E", "100%s \\E", True),
        ("", "SQL", False),
        (None, "SQL", None),
    ]
    df = make_df(spark, "text string, term string, expected boolean", cases)
    assert (
        df.filter(
            ~contains_word("text", F.col("term")).eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_contains_words_matches_contains_word_for_each_term(spark):
    terms = ["Java", "JavaScript", "SQL", "Go", "k8s", "C", "C++", "Power BI"]
    fragments = [
        *terms,
        "jAVA",
        "ſql",
        "\u212a8s",
        "Jql",
        "é",
        "𝒜",
        "😀",
        "_",
        "\n",
        ",",
        " ",
        " ",
        " ",
    ]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3_000)),
    ]
    per_term_matches = F.array(*(contains_word("text", F.lit(term)) for term in terms))
    assert evaluate(spark, F.array(*contains_words("text", terms)), texts) == evaluate(
        spark, per_term_matches, texts
    )


def test_flag_columns_are_named_after_skills(spark):
    assert list(skill_flag_columns("text", ["Power BI", "Node.js"])) == [
        "requires_power_bi",
        "requires_node_js",
    ]


def test_json_array_items_round_trip(spark):
    items = [
        5,
        "5",
        None,
        True,
        'a "b" \\',
        "[x]",
        "it's",
        [],
        {"k": None, "line": "a\nb", "n": [1.5]},
    ]
    encoded = F.transform(parse_list_items(F.col("text")), item_json)
    [texts] = evaluate(spark, encoded, [json.dumps(items, indent=2)])
    assert list(map(json.loads, texts)) == items
    assert not any("\n" in text for text in texts)


def test_numbers_exceeding_double_range_or_precision_are_preserved(spark):
    def parse_exact(text):
        return json.loads(text, parse_float=Decimal)

    job = '{"pay": 12345678901234567.89, "in": [1e400, -1E-400, 0], "s": "#1 \\" 2 s", "#": {"t": true, "n": null}}'
    page = f'{{"data": [{job}, 1e400, "#1e400", false, null]}}'
    [items] = evaluate(
        spark, F.transform(parse_list_items(F.col("text"), "data"), item_json), [page]
    )
    assert list(map(parse_exact, items)) == parse_exact(page)["data"]
    assert parse_exact(
        *evaluate(spark, compact_object(F.col("text")), [job])
    ) == parse_exact(job)


def test_is_json_value_requires_single_complete_value(spark):
    valid = ["null", " 5 ", '"a"', "[1]", "{}"]
    invalid = ["", "1,2", "1]", '"a', "[1", "nul", "a b", None]
    assert (
        evaluate(spark, is_json_value(F.col("text")), valid + invalid)
        == [True] * 5 + [False] * 8
    )


def test_field_types_uses_last_value_of_duplicate_key(spark):
    text = '{"a":"5","b":5,"a":null,"company":{"n":"true","n":false},"c":"{}"}'
    [actual] = evaluate(spark, field_types(F.col("text"), "company"), [text])
    expected = {
        "a": "null",
        "b": "number",
        "c": "string",
        "company": "object",
        "company.n": "boolean",
    }
    assert sorted(tuple(entry.values()) for entry in actual) == sorted(expected.items())
