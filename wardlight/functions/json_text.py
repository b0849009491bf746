"""Strict JSON parsing and validation on top of ``from_json``.

``from_json`` stops after the first value, so it accepts ``{...} junk``, and it tolerates some syntax errors
inside objects. `is_json` rejects both cases and validates input for the other parsers in this module.
Unquoted NaN, Infinity and -Infinity are treated as numbers. Spark's parser rejects nesting deeper than 1,000
levels and numbers longer than 1,000 digits, so such input is treated as invalid JSON.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from wardlight.schema import READING_SCHEMA, VITALS, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_CHECKSUM_FIELD = "_checksum"
_CORRUPT_RECORD_FIELD = "_fault"

_FAST_PATH_SCHEMA = build_schema(
    READING_SCHEMA,
    **dict.fromkeys([_CHECKSUM_FIELD, _CORRUPT_RECORD_FIELD], StringType()),
)

_FIELD_MAP_TYPE = MapType(StringType(), StringType())

# Matches a JSON string, including the preceding colon if the string is a field value.
_JSON_STRING = r'(?:(:)\s*+)?"((?:[^"\\]++|\\.)*+)"'
# Matches the same in compact JSON after `parse_all_fields` has copied the colon inside the quotes.
_MARKED_STRING = r'(?:(:"):|("))((?:[^"\\]++|\\.)*+")'


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _are_null_or_finite(values: Iterable[Column]) -> Column:
    return greatest(lit(0.0), *map(F.abs, values)) < float("inf")


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for possible ``+INF``, ``-INF`` or ``+Infinity`` tokens, which Spark also parses as numbers."""
    return text.contains("INF") | text.contains("+Inf")


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type.

    The input is parsed as ``[text, checksum]``. The checksum is the second element only if the input is one value.
    """
    wrapped = concat(lit("["), text, lit(',"'), _checksum(text), lit('"]'))
    is_single_value = get(
        from_json(wrapped, ArrayType(StringType()), _STRICT_JSON_OPTIONS), 1
    ) == _checksum(text)
    has_invalid_number = _has_nonstandard_infinity(text) & _has_nonstandard_infinity(
        regexp_replace(text, _JSON_STRING, "")
    )
    return coalesce(is_single_value & ~has_invalid_number, lit(False))


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object."""
    return is_json(text) & ltrim(text, lit(" \t\r\n")).startswith("{")


def parse_reading_fast(text: Column) -> Column:
    """Parse the reading fields on a fast path that is cheaper than `parse_all_fields`.

    The result must be checked with `is_fast_parse_valid`. A checksum field is inserted before the final brace,
    so it is parsed only if that brace closes the first object.
    """
    unclosed_json = when(text.endswith("}"), left(text, length(text) - 1))
    with_checksum = concat(
        unclosed_json, lit(f',"{_CHECKSUM_FIELD}":"'), _checksum(text), lit('"}')
    )
    return from_json(
        with_checksum,
        _FAST_PATH_SCHEMA,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def is_fast_parse_valid(parsed: Column, text: Column) -> Column:
    """Check that `parse_reading_fast` parsed exactly one object and that all vitals are null or finite numbers."""
    is_single_object = parsed[_CHECKSUM_FIELD].eqNullSafe(
        _checksum(text)
    ) & ~_has_nonstandard_infinity(text)
    return (
        is_single_object
        & parsed[_CORRUPT_RECORD_FIELD].isNull()
        & _are_null_or_finite(parsed[vital] for vital in VITALS)
    )


def parse_all_fields(text: Column) -> Column:
    """Parse all top-level fields, including unknown ones, into a map for `field_value`.

    Returns null unless ``text`` is exactly one object. A string map cannot distinguish ``"72"`` from ``72``,
    so string values are prefixed with a colon as a type marker before parsing.
    """
    marked = regexp_replace(text, _JSON_STRING, '$1"$1$2"')
    return when(
        is_object(text), from_json(marked, _FIELD_MAP_TYPE, _STRICT_JSON_OPTIONS)
    )


def field_value(fields: Column, name: Column) -> Column:
    """Return the last value for the key ``name``, encoded as `json_type` and `string_value` expect."""
    position_from_end = array_position(reverse(map_keys(fields)), name).cast("int")
    return get(map_values(fields), size(fields) - position_from_end)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a `field_value` result."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def string_value(value: Column) -> Column:
    """Extract the string from a `field_value` result, or return null if it is not a JSON string."""
    return when(value.startswith(":"), substr(value, lit(2)))


def parse_reading_fallback(text: Column) -> Column:
    """Parse a typed reading, tolerating schema mismatches. Return null unless ``text`` is exactly one object.

    Vitals that are not JSON numbers become null. Non-string values in string fields are kept as JSON text.
    """

    def cast_field(value: Column, name: str) -> Column:
        if name in VITALS:
            # Only JSON numbers cast successfully. Trim quotes because the parser returns non-finite numbers quoted.
            return btrim(value, lit('"')).try_cast("double")
        return coalesce(
            string_value(value), regexp_replace(value, _MARKED_STRING, "$1$2$3")
        )

    def extract_values(fields: Column) -> Column:
        values = transform(
            lit(READING_SCHEMA.names), lambda name: field_value(fields, name)
        )
        return when(fields.isNotNull(), values)

    def build_reading(values: Column) -> Column:
        fields = (
            cast_field(values[index], name).alias(name)
            for index, name in enumerate(READING_SCHEMA.names)
        )
        return when(values.isNotNull(), struct(*fields))

    # Bind each intermediate result to a lambda argument so it is evaluated once, however often it is referenced.
    return transform(
        transform(array(parse_all_fields(text)), extract_values), build_reading
    )[0]


def field_count(text: Column) -> Column:
    """Count the top-level fields of a valid JSON object."""
    return size(from_json(text, _FIELD_MAP_TYPE, _STRICT_JSON_OPTIONS))


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where raw line breaks only occur between tokens."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def reading_to_json() -> Column:
    """Serialize the ten reading fields, including nulls, as a single line of JSON.

    Spark quotes NaN and infinite values. The quotes are removed so they are not read back as type mismatches.
    """
    line = to_json(struct(*READING_SCHEMA.names), {"ignoreNullFields": "false"})
    unquoted = regexp_replace(
        line, f'(,"(?:{"|".join(VITALS)})":)"(NaN|-?Infinity)"', "$1$2"
    )
    return when(_are_null_or_finite(map(col, VITALS)), line).otherwise(unquoted)
