"""JSON parsing for raw and Silver pages, run in the JVM with explicit schemas.

A raw page is an object with an ``activities`` array; a Silver page is a top-level array of records.
All parsers return null for input with any other structure, so callers can report the file
instead of silently dropping it.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    left,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    upper,
    when,
)

from assaylake.schemas import ACTIVITY_FIELDS, TEXT_TYPES

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "maxStringLen": str(2**31 - 1),
}

# Matches a key's closing quote and colon, followed by an unquoted number. A quote after a word
# character must be a closing quote, so string contents never match. Positive integers are
# skipped because the parser already preserves their formatting.
_BARE_NUMBER = (
    r'"(?<=\w")\s*+:\s*+'
    r"(?![1-9]\d*+[^.eE])"
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity)"
)
_STRING = r'"((?:[^"\\]++|\\.)*+)"'

_RECORDS_KEY = "activities"
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_WRAPPER_KEYS = ["values", _SENTINEL]
_KIND_BY_FIRST_CHARACTER = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type. Never returns null."""
    return _parse_json_strict(text, "string").isNotNull()


def count_records(raw_page: Column) -> Column:
    """Return the length of a raw page's ``activities`` array."""
    # An empty struct skips object contents. Only pages with non-object elements need the fallback,
    # which copies each element as a string.
    sizes = [
        array_size(_parse_activities(raw_page, dtype))
        for dtype in ("struct<>", "string")
    ]
    return coalesce(*sizes)


def raw_records(
    raw_page: Column, source_keys: Mapping[str, str] | None = None
) -> Column:
    """Parse a raw page into nine-field activity records, uppercasing ``standard_type``.

    Measurements remain strings, exactly as written. ``source_keys`` maps field names to JSON keys
    where the service uses a different name.
    """
    json_keys = _resolve_json_keys(source_keys)

    def flatten_record(record: Column) -> Column:
        fields = _fields(record, json_keys)
        fields["standard_type"] = upper(fields["standard_type"])
        return _struct(fields)

    return transform(
        _elements(_quote_numbers(raw_page), _build_string_schema(json_keys)),
        flatten_record,
    )


def silver_records(
    silver_page: Column, source_keys: Mapping[str, str] | None = None
) -> Column:
    """Parse a Silver page's records as is. Returns null unless every element is an object."""
    json_keys = _resolve_json_keys(source_keys)
    parsed = _parse_json_strict(
        _quote_numbers(silver_page), f"array<{_build_string_schema(json_keys)}>"
    )
    return _bind(
        get(parsed, 0),
        lambda records: when(
            forall(records, lambda record: record.isNotNull()),
            transform(records, lambda record: _struct(_fields(record, json_keys))),
        ),
    )


def to_silver_page(records: Column) -> Column:
    """Serialise records to a compact JSON array, including null fields."""
    return to_json(records, {"ignoreNullFields": "false"})


def extract_invalid_ids(
    raw_page: Column, source_keys: Mapping[str, str] | None = None
) -> Column:
    """Return a raw page's non-integer activity IDs, which ``raw_records`` converts to null."""
    key = _resolve_json_keys(source_keys)["activity_id"]
    ids = _elements(_quote_numbers(raw_page), _build_string_schema({key: key}))[key]
    return F.filter(
        ids, lambda text: text.isNotNull() & text.try_cast("bigint").isNull()
    )


def parse_untyped_records(raw_page: Column) -> Column:
    """Parse a raw page's records into maps of all their top-level keys, for ``probe_key``.

    Every string, including keys, is first prefixed with ``s``. A value's first character then
    identifies its JSON type, so its contents do not need to be parsed.
    """
    prefixed_json = _quote_numbers(regexp_replace(raw_page, _STRING, '"s$1"'))
    return _elements(prefixed_json, "map<string, string>", key=f"s{_RECORDS_KEY}")


def probe_key(record: Column, key: Column) -> dict[str, Column]:
    """Look up ``key`` in an untyped record.

    Returns ``has_key`` (the key exists), ``is_filled`` (its value is non-null) and ``text`` (the
    value, if it is a string or number).
    """
    prefixed_key = concat(lit("s"), key)
    value = try_element_at(record, prefixed_key)
    is_number = ~left(value, lit(1)).isin(*_KIND_BY_FIRST_CHARACTER)
    return {
        "has_key": map_contains_key(record, prefixed_key),
        "is_filled": value.isNotNull(),
        "text": when(value.startswith("s"), substr(value, lit(2))).when(
            is_number, value
        ),
    }


def extract_field_kinds(raw_page: Column) -> Column:
    """Return ``(field_name, json_kind)`` for each top-level key of each record in a raw page."""

    def classify_entry(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        first_char = left(entry["value"], lit(1))
        cases = [
            when(first_char == char, kind)
            for char, kind in _KIND_BY_FIRST_CHARACTER.items()
        ]
        kind = coalesce(*cases, when(first_char.isNull(), "null"), lit("number"))
        return _struct({"field_name": name, "json_kind": kind})

    kinds_per_record = transform(
        array_compact(parse_untyped_records(raw_page)),
        lambda record: array_distinct(transform(map_entries(record), classify_entry)),
    )
    return flatten(kinds_per_record)


def _parse_json_strict(text: Column, value_type: str) -> Column:
    """Parse ``text`` into a one-element array, or null unless it is exactly one matching value.

    ``from_json`` stops after the first value and keeps partial results. To detect trailing content,
    the text is embedded in a wrapper object, where such content causes a parse error or an extra
    key. The wrapper uses a random sentinel key, so the input cannot forge a valid one.
    """
    wrapper_schema = f"{_SENTINEL} map<string, array<{value_type}>>, unparsed string"

    def wrap(body: Column) -> Column:
        prefix = f'{{"{_SENTINEL}":{{"values":['
        suffix = f'],"{_SENTINEL}":[]}}}}'
        return when(
            ~_has_nonstandard_infinity(body), concat(lit(prefix), body, lit(suffix))
        )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["unparsed"].isNull() & (
            map_keys(wrapper[_SENTINEL]) == lit(_WRAPPER_KEYS)
        )
        values = wrapper[_SENTINEL]["values"]
        return when(is_valid & (array_size(values) == 1), values)

    return _bind(from_json(_bind(text, wrap), wrapper_schema, _PARSER_OPTIONS), unwrap)


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect ``+INF``, ``-INF`` and ``+Infinity``, which Spark accepts but are not valid JSON."""

    def contains_infinity(value: Column) -> Column:
        return value.contains("INF") | value.contains("+Inf")

    return contains_infinity(text) & contains_infinity(
        regexp_replace(text, _STRING, "")
    )


def _parse_activities(
    raw_page: Column, element_type: str, key: str = _RECORDS_KEY
) -> Column:
    page = _parse_json_strict(raw_page, f"struct<{key}: array<{element_type}>>")
    return get(page, 0)[key]


def _elements(raw_page: Column, element_type: str, key: str = _RECORDS_KEY) -> Column:
    """Parse the elements of a page's records array.

    Falls back to per-element parsing so a non-object element does not invalidate the whole page.
    """
    parsed_individually = transform(
        _parse_activities(raw_page, "string", key),
        lambda element: from_json(element, element_type, _PARSER_OPTIONS),
    )
    return coalesce(_parse_activities(raw_page, element_type, key), parsed_individually)


def _quote_numbers(text: Column) -> Column:
    """Quote numbers to preserve formatting; otherwise a string field would read 1.50 as 1.5."""
    return regexp_replace(text, _BARE_NUMBER, '":"$1"')


def _resolve_json_keys(source_keys: Mapping[str, str] | None) -> dict[str, str]:
    json_keys = {name: name for name in ACTIVITY_FIELDS} | dict(source_keys or {})
    if unknown_fields := json_keys.keys() - set(ACTIVITY_FIELDS):
        raise ValueError(f"not activity fields: {sorted(unknown_fields)}")
    return json_keys


def _build_string_schema(json_keys: Mapping[str, str]) -> str:
    return "struct<" + ", ".join(f"`{key}`: string" for key in json_keys.values()) + ">"


def _fields(record: Column, json_keys: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: record[key].try_cast(TEXT_TYPES[name]) for name, key in json_keys.items()
    }


def _struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
