"""Lenient JSON parsing built on ``from_json``.

``from_json`` has several pitfalls with dirty data. It can return partial results for a truncated object,
keeps an earlier value of a duplicate key if the last has the wrong type, and accepts ``"NaN"`` as a number.
When parsing to strings, it rounds long numbers and does not distinguish ``5`` from ``"5"``. These
functions correct that within the JVM by reparsing only the few records that need it.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobstrata.functions.quoting import quote_identifier, quote_literal
from jobstrata.functions.sharing import expand_struct, let

_CORRUPT_RECORD_COLUMN = "_damaged"
_OBJECT_SCHEMA = "map<string,string>"
_ARRAY_SCHEMA = "array<string>"
_OBJECT_ARRAY_SCHEMA = "array<struct<>>"

# Prefixing every string literal with a marker lets a value's first character identify its type.
_STRING_MARKER = "s"
_STRING_LITERAL = r"""(")((?:[^"\\]++|\\.)*+")|(')((?:[^'\\]++|\\.)*+')"""
_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
# The prefix a marked value must have to match each non-string field type.
_TYPE_PREFIX_PATTERNS = {
    "double": r"\A[^s{\[tf]",
    "boolean": r"\A[tf]",
    "struct": r"\A\{",
    "array": r"\A\[",
}

# Numbers are encoded as strings with a separate marker to preserve their precision.
_NUMBER_MARKER = "#"
_PRECISION_LOSS_PATTERN = r"[:,\[]\s*+-?(?:[\d.]{16}|[\d.]++[eE])"
_NEXT_NUMBER_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"'\d+NI-]++)*+)([\w.+-]++)"""
)
_MARKED_LITERAL = (
    rf'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}((?:[^"\\]++|\\.)*+")'
)


def object_keys(text: Column) -> Column:
    """Return the top-level keys of a complete JSON object, or null for any other input."""
    return F.map_keys(F.from_json(text, _OBJECT_SCHEMA))


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    with_sentinel = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"end"]')), _ARRAY_SCHEMA
    )
    return F.slice(with_sentinel, 2, 2).eqNullSafe(F.array(F.lit("end")))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a complete JSON object into a struct, with null for mistyped fields. Return null for any other input.

    Only records that have a parse error or a non-finite number are reparsed.
    """
    corrupt_col = _CORRUPT_RECORD_COLUMN
    while corrupt_col in map(str.lower, schema.fieldNames()):
        corrupt_col += "_"
    parsed = F.from_json(
        text,
        StructType(list(schema)).add(corrupt_col, "string"),
        {"columnNameOfCorruptRecord": corrupt_col},
    )
    expected_types = _get_type_checked_fields(schema)

    def nullify_mistyped_fields(record: Column, reversed_entries: Column) -> Column:
        def get_field_if_valid(name: str) -> Column:
            last_value = F.get(
                F.filter(
                    reversed_entries,
                    lambda entry: entry["key"] == _STRING_MARKER + name,
                ),
                0,
            )["value"]
            return F.when(
                last_value.rlike(_TYPE_PREFIX_PATTERNS[expected_types[name]]),
                record[name],
            )

        validated = record.dropFields(corrupt_col)
        for name in expected_types:
            validated = validated.withField(
                quote_identifier(name), get_field_if_valid(name)
            )
        return F.when(reversed_entries.isNotNull(), validated)

    def reparse_if_invalid(record: Column) -> Column:
        is_valid = record[corrupt_col].isNull()
        for name in (
            name for name in expected_types if expected_types[name] == "double"
        ):
            is_valid &= ~F.isnan(record[name] * 0)
        reversed_entries = F.reverse(
            F.map_entries(
                F.from_json(
                    _mark_strings(text) if expected_types else text, _OBJECT_SCHEMA
                )
            )
        )
        return F.when(is_valid, record.dropFields(corrupt_col)).otherwise(
            let(reversed_entries, partial(nullify_mistyped_fields, record))
        )

    return let(parsed, reparse_if_invalid)


def parse_object_sql(text: str, schema: StructType) -> str:
    """Return the Spark SQL equivalent of :func:`parse_object` for use in views. Field names must not need quoting."""
    expected_types = _get_type_checked_fields(schema)

    def get_field_if_valid(name: str) -> str:
        last_value = f"get(filter(last_first, entry -> entry.key = '{_STRING_MARKER}{name}'), 0).value"
        return f"if({last_value} RLIKE {quote_literal(_TYPE_PREFIX_PATTERNS[expected_types[name]])}, record.{name}, NULL)"

    field_exprs = {name: f"record.{name}" for name in schema.fieldNames()}
    parsed_fields, validated_fields = (
        ", ".join(f"'{name}', {expr}" for name, expr in exprs.items())
        for exprs in (
            field_exprs,
            field_exprs | {name: get_field_if_valid(name) for name in expected_types},
        )
    )
    finite_checks = "".join(
        f" AND NOT isnan(record.{name} * 0)"
        for name in expected_types
        if expected_types[name] == "double"
    )
    marked = f"regexp_replace({text}, {quote_literal(_STRING_LITERAL)}, '$1$3{_STRING_MARKER}$2$4')"
    options = f"map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
    return f"""transform(array(from_json({text}, '{schema.toDDL()}, {_CORRUPT_RECORD_COLUMN} string', {options})), record -> if(
        record.{_CORRUPT_RECORD_COLUMN} IS NULL{finite_checks},
        named_struct({parsed_fields}),
        transform(
            array(reverse(map_entries(from_json({marked}, '{_OBJECT_SCHEMA}')))),
            last_first -> if(last_first IS NULL, NULL, named_struct({validated_fields}))
        )[0]
    ))[0]"""


def parse_object_columns(text: Column, schema: StructType) -> Column:
    """Expand :func:`parse_object` into one column per field. The JSON is parsed once regardless of downstream use."""
    return expand_struct(parse_object(text, schema))


def parse_list_items(text: Column, key: str | None = None) -> Column:
    """Parse the items of a JSON array, or of the array under an object's ``key``. Return null if there is no array.

    Each item has a ``json_type`` and a ``text`` field. ``text`` holds the content of a string or the JSON of
    any other value, with numeric precision preserved.
    """

    def parse_array(json_text: Column, schema: str, prefix: str = "") -> Column:
        if key is None:
            return F.from_json(json_text, schema)
        return F.from_json(json_text, f"`{prefix}{key}` {schema}")[prefix + key]

    # Fast path: most arrays contain only objects, which an empty struct schema confirms while skipping their fields.
    fast_path_types = F.transform(
        parse_array(text, _OBJECT_ARRAY_SCHEMA),
        lambda item: F.nvl2(item, F.lit("object"), F.lit("null")),
    )
    types = F.coalesce(
        fast_path_types,
        F.transform(
            parse_array(_mark_strings(text), _ARRAY_SCHEMA, _STRING_MARKER),
            _infer_json_type,
        ),
    )
    items = F.arrays_zip(
        types.alias("json_type"), parse_array(text, _ARRAY_SCHEMA).alias("text")
    )
    lossless_items = F.transform(
        parse_array(_mark_numbers(_mark_strings(text)), _ARRAY_SCHEMA, _STRING_MARKER),
        _unmark_item,
    )
    return F.when(
        text.rlike(_PRECISION_LOSS_PATTERN)
        & parse_array(text, _ARRAY_SCHEMA).isNotNull(),
        lossless_items,
    ).otherwise(items)


def compact_object(text: Column) -> Column:
    """Minify a JSON object to a single line, preserving numeric precision."""
    lossless_json = _unmark(F.get_json_object(_mark_numbers(_mark_strings(text)), "$"))
    return F.when(text.rlike(_PRECISION_LOSS_PATTERN), lossless_json).otherwise(
        F.get_json_object(text, "$")
    )


def item_json(item: Column) -> Column:
    """Serialize an item from :func:`parse_list_items` as compact single-line JSON."""
    quoted = F.btrim(F.to_json(F.array(item["text"])), F.lit("[]"))
    return F.when(item["json_type"] == "string", quoted).otherwise(
        F.coalesce(item["text"], F.lit("null"))
    )


def item_object_or_null(item: Column) -> Column:
    """Return the JSON of an item from :func:`parse_list_items` if it is an object, otherwise null."""
    return F.when(item["json_type"] == "object", item["text"])


def parse_object_list(text: Column, schema: StructType) -> Column:
    """Parse a complete JSON array into structs, with null for non-object items. Return null for any other input."""
    parsed_array = F.from_json(text, ArrayType(schema))
    per_item_fallback = F.transform(
        parse_list_items(text),
        lambda item: parse_object(item_object_or_null(item), schema),
    )
    return F.when(text.rlike(r"\A\s*\["), F.coalesce(parsed_array, per_item_fallback))


def field_types(text: Column, nested_key: str) -> Column:
    """Return the ``field_path`` and ``json_type`` of each top-level key and each key under ``nested_key``."""

    def describe_field(prefix: str, entry: Column) -> Column:
        path = F.concat(
            F.lit(prefix), F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        )
        return F.struct(
            path.alias("field_path"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    def describe_all_fields(entries: Column) -> Column:
        nested_json = F.get(
            F.filter(
                entries, lambda entry: entry["key"] == _STRING_MARKER + nested_key
            ),
            0,
        )["value"]
        nested_fields = F.transform(
            _deduplicate_entries(nested_json),
            lambda entry: describe_field(f"{nested_key}.", entry),
        )
        top_level_fields = F.transform(entries, lambda entry: describe_field("", entry))
        return F.concat(top_level_fields, F.coalesce(nested_fields, F.array()))

    return let(_deduplicate_entries(_mark_strings(text)), describe_all_fields)


def _deduplicate_entries(text: Column) -> Column:
    """Return a JSON object's entries, keeping only the last occurrence of each key."""

    def keep_last_per_key(fields: Column) -> Column:
        keys = F.map_keys(fields)
        entries = F.map_entries(fields)
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - index,
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return let(F.from_json(text, _OBJECT_SCHEMA), keep_last_per_key)


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, _STRING_LITERAL, f"$1$3{_STRING_MARKER}$2$4")


def _mark_numbers(marked: Column) -> Column:
    return F.regexp_replace(marked, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _unmark(marked: Column) -> Column:
    return F.regexp_replace(marked, _MARKED_LITERAL, "$1$2$3")


def _unmark_item(marked: Column) -> Column:
    has_marker = marked.startswith(_STRING_MARKER) | marked.startswith(_NUMBER_MARKER)
    text = F.when(has_marker, F.substr(marked, F.lit(2))).otherwise(_unmark(marked))
    return F.struct(_infer_json_type(marked).alias("json_type"), text.alias("text"))


def _get_type_checked_fields(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.typeName()
        for field in schema
        if field.dataType.typeName() in _TYPE_PREFIX_PATTERNS
    }


def _infer_json_type(marked: Column) -> Column:
    json_type = F.when(marked.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(marked.startswith(first_char), type_name)
    return json_type.otherwise("number")
