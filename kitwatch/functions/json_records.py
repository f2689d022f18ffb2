"""Strict parsing of JSON record arrays, and typed access to records with an unknown schema.

Spark's JSON parser would round long numbers to doubles. To preserve their digits, all numbers
except short integers are *encoded* as strings prefixed with a U+0001 marker before parsing, and
decoded on output. Strings that already start with the marker are escaped by doubling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    left,
    length,
    lit,
    lpad,
    ltrim,
    parse_json,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    split,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_SCHEMA = "struct<seal:string>"

_MARK, _WRITTEN_MARK = "\x01", r"\u0001"
# The marker has only one JSON representation, and an opening quote never follows a backslash.
_MARKED_STRING_START = r'"(?<!\\")\\u0001'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"(?:-?+[1-9]\d{0,17}+|0)(?![\d.eE])"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+(?=\s*+[,\]}])"
_NEXT_LONG_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_INTEGER})*+)({_NUMBER})'
_PLAIN_NUMBER = r"-?+[\d.]{1,15}+(?:[eE][-+]?+\d\d?+)?+(?![\d.eE])"
_NEXT_RISKY_NUMBER = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_INTEGER}|{_PLAIN_NUMBER})*+)({_NUMBER})'
)
# Prefix length of a record's number literals, used to break ties between formatting variants.
_FORMAT_KEY_CHARS = 64


def starts_with_array(body: Column) -> Column:
    return body.rlike(r"\A\s*+\[")


def repair_json_array(body: Column) -> Column:
    """Rewrite ``{...},{...}[]`` as ``[{...},{...}]``; bodies that open an array are unchanged.

    Must run before parsing: a JSON parser reads only the first record of the malformed form.
    """
    repaired = concat(lit("["), regexp_replace(body, r"\[\]\s*+\z", "]"))
    return when(starts_with_array(body), body).otherwise(repaired)


def parse_records(text: Column) -> Column:
    """Parse exactly one JSON array of objects into variants; return null for any other input."""
    return _require_all_objects(_parse_array(text, "variant"))


def count_records(text: Column) -> Column:
    """Return the size of the ``parse_records`` result without materializing the records."""
    return array_size(_require_all_objects(_parse_array(text, _SENTINEL_SCHEMA)))


def parse_value(text: Column) -> Column:
    """Parse exactly one JSON value into a variant; return null for any other input."""
    values = _parse_array(concat(lit("["), text, lit("]")), "variant")
    return _once(values, lambda arr: when(array_size(arr) == 1, arr[0]))


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _encode_long_numbers(text: Column) -> Column:
    doubled_markers = regexp_replace(text, _MARKED_STRING_START, r"$0\\u0001")
    escaped = when(text.contains(_WRITTEN_MARK), doubled_markers).otherwise(text)
    return regexp_replace(escaped, _NEXT_LONG_NUMBER, r'$1"\\u0001$2"')


def _parse_array(text: Column, element_type: str) -> Column:
    # from_json ignores anything after the first complete value. To detect trailing content, wrap
    # the text in an outer array ending in a sentinel (the text's own hash), which the parser only
    # reaches if there is none.
    def parse(value: Column) -> Column:
        sentinel = xxhash64(value).cast("string")
        wrapped = concat(
            lit("["),
            _encode_long_numbers(value),
            lit(',[{"seal":"'),
            sentinel,
            lit('"}]]'),
        )

        def unwrap_if_complete(outer: Column) -> Column:
            has_sentinel = (
                get(get(outer, 1), 0).try_cast(_SENTINEL_SCHEMA)["seal"] == sentinel
            )
            return when(has_sentinel, get(outer, 0))

        parsed = from_json(
            wrapped, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS
        )
        return _once(parsed, unwrap_if_complete)

    return _once(text, parse)


def _require_all_objects(elements: Column) -> Column:
    def is_object(element: Column) -> Column:
        return element.try_cast(_SENTINEL_SCHEMA).isNotNull()

    return _once(elements, lambda arr: when(forall(arr, is_object), arr))


def _is_encoded_number(text: Column) -> Column:
    return text.startswith(_MARK) & ~text.startswith(2 * _MARK)


def _strip_marker(text: Column) -> Column:
    return when(text.startswith(_MARK), substr(text, lit(2))).otherwise(text)


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null. Other types are not coerced."""
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return _once(text, lambda s: when(~_is_encoded_number(s), _strip_marker(s)))


def integer_value(value: Column) -> Column:
    """Return a variant's value if it is a 64-bit JSON integer. Other types are not coerced."""
    spark_type = schema_of_variant(value)
    digits = regexp_extract(value.cast("string"), r"\A\x01(-?\d+)\z", 1)
    return when(spark_type == "BIGINT", value.cast("bigint")).when(
        spark_type == "STRING", digits.try_cast("bigint")
    )


def object_entries(value: Column) -> Column:
    """A variant as ``map<string,variant>`` in order of name, if it is a JSON object."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    return value.try_cast("array<variant>")


def decode_field_name(key: Column) -> Column:
    """Return the original field name for a key of ``object_entries``."""
    return _strip_marker(key)


def json_type(text: Column) -> Column:
    """Classify JSON as ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    return (
        when(text.startswith('"'), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "null", "null")
        .otherwise("number")
    )


def render_variant(value: Column, entries: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys.

    Pass the result to :func:`restore_number_literals` or :func:`normalize_numbers`. Spark
    serializes a large object several times faster from its ``object_entries``.
    """
    return coalesce(to_json(entries), to_json(value))


def build_json_object(names: Column, json_values: Column) -> Column:
    """Build a JSON object from arrays of field names and JSON-encoded values."""

    def format_member(name: Column, json_value: Column) -> Column:
        return concat(to_json(name.cast("variant")), lit(":"), json_value)

    return concat(
        lit("{"), array_join(zip_with(names, json_values, format_member), ","), lit("}")
    )


def restore_number_literals(text: Column) -> Column:
    """Decode ``render_variant`` output into JSON with the original number literals."""
    decoded = regexp_replace(text, rf'{_MARKED_STRING_START}([-\d][^"]*+)"', "$1")
    restored = regexp_replace(decoded, _MARKED_STRING_START, '"')
    return when(text.contains(_WRITTEN_MARK), restored).otherwise(text)


def normalize_numbers(text: Column) -> Column:
    """Rewrite the numbers in ``render_variant`` output in canonical form, for comparison by value.

    ``0.0001`` equals ``1e-4``, and ``60`` equals ``60.0``.
    """
    parts = split(text, rf"{_MARKED_STRING_START}(?=[-\d])")

    def normalize_part(part: Column, idx: Column) -> Column:
        return when(idx == 0, part).otherwise(_normalize_leading_number(part))

    normalized = array_join(transform(parts, normalize_part), "")
    return when(text.contains(_WRITTEN_MARK), normalized).otherwise(text)


def normalize_number(number: Column) -> Column:
    """Convert a single number to the canonical form used by :func:`normalize_numbers`."""
    return _normalize_leading_number(concat(number, lit('"')))


def _normalize_leading_number(part: Column) -> Column:
    """Normalize the leading, quote-terminated number and keep the remaining text.

    The number is written as a short integer, or as a significand and an exponent.
    """

    def build_normalized(groups: Column) -> Column:
        sign, integer_part, fraction, exponent, rest = (groups[idx] for idx in range(5))
        digits = ltrim(concat(integer_part, fraction), lit("0"))
        significand = rtrim(digits, lit("0"))
        shift = length(digits) - length(significand) - length(fraction)
        parsed_exponent = (
            when(exponent == "", "0").otherwise(exponent).try_cast("decimal(37,0)")
        )
        overflow_exponent = concat_ws(" ", exponent, shift)
        adjusted_exponent = coalesce(
            (parsed_exponent + shift).cast("string"), overflow_exponent
        )
        number = _once(
            concat(sign, significand, lit("e"), adjusted_exponent), _expand_whole_number
        )
        return concat(when(digits == "", "0").otherwise(number), rest)

    delimited = regexp_replace(
        part, r'\A(-?)(\d+)\.?(\d*)[eE]?([-+]?\d*)"', "$1;$2;$3;$4;"
    )
    return _once(split(delimited, ";", 5), build_normalized)


def _expand_whole_number(number: Column) -> Column:
    is_integer = number.rlike(r"\A-?\d{1,18}e1?\d\z")
    return coalesce(
        when(is_integer, number.try_cast("decimal(18,0)").cast("string")), number
    )


def number_format_sort_key(text: Column) -> Column:
    """Return a short tie-break key for rendered JSON of equal value, most integers first."""

    def build_sort_key(numbers: Column) -> Column:
        count = lpad(size(numbers).cast("string"), 9, "0")
        prefix = left(array_join(numbers, ","), lit(_FORMAT_KEY_CHARS))
        return concat_ws(" ", count, prefix, xxhash64(text))

    numbers = regexp_extract_all(text, lit(rf'{_MARKED_STRING_START}([-\d][^"]*+)"'))
    return when(text.contains(_WRITTEN_MARK), _once(numbers, build_sort_key)).otherwise(
        ""
    )


def json_to_cell_text(text: Column) -> Column:
    """Convert JSON to cell text: unquote strings, map JSON null to null and keep the rest as is."""
    unescaped = parse_json(text).cast("string")
    unquoted = when(text.contains("\\"), unescaped).otherwise(btrim(text, lit('"')))
    return when(text.startswith('"'), unquoted).when(text != "null", text)


def quote_long_numbers(text: Column) -> Column:
    """Quote the JSON numbers that could lose precision when parsed."""
    return regexp_replace(text, _NEXT_RISKY_NUMBER, '$1"$2"')


def count_leaves(text: Column) -> Column:
    """Count the strings, numbers and booleans at any depth of a compact JSON object or array."""
    return regexp_count(regexp_replace(text, _STRING, "0"), lit(r"[\de][,\]}]"))
