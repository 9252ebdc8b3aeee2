"""Strict JSON parsing with Spark's built-in parser."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from treeline.functions.reuse import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Lowercase string representations of the non-finite numbers, which have no JSON literal.
_NON_FINITE_NAMES = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")

# Spark round-trips a number through a double when reading it as a string. This is lossy if the
# number exceeds a double's precision or exponent range.
_LOSSY_NUMBER_PREFILTER = r"[.eE][-+\d](?:(?<=\d[eE].)|\d*+(?<=[\d.]{17}))"
_LOSSY_NUMBER_PATTERN = r"-?+(?=[\d.]{16}[\deE]|[\d.]++[eE][-+]?\d{3})[-+\d.eE]++"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^-\d"]++|{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[-+\d.eE]++)*+)'
)

_TYPE_NAMES = {
    "n": "null",
    "t": "boolean",
    "0": "number",
    " ": "string",
    "[": "array",
    "{": "object",
}


def parse_json_strict(
    text: Column,
    schema: DataType,
    repair: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse `text` as `schema`, returning null unless it is exactly one JSON value of that shape.

    Fields with a type mismatch become null, and `repair` is then applied to the parsed value.
    Only such inputs are parsed more than once.
    """

    def extract_value(text: Column, parsed: Column) -> Column:
        # The parser also recovers from some syntax errors, so `misfit` may not be a type mismatch.
        value = F.get(parsed.values, 0)
        has_type_mismatch = value.isNotNull() & is_json(text)
        return F.when(_is_valid_parse(text, parsed), value).when(
            has_type_mismatch, repair(value)
        )

    return evaluate_once(
        text,
        lambda bound: evaluate_once(
            _parse_wrapped(bound, schema), partial(extract_value, bound)
        ),
    )


def parse_valid_json(text: Column, schema: DataType) -> Column:
    """Parse `text` as `schema`, assuming it is valid JSON."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Never returns null."""
    return evaluate_once(
        _parse_wrapped(text, StringType()), lambda parsed: _is_valid_parse(text, parsed)
    )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def as_number(marked: Column) -> Column:
    """Cast a `mark_strings` value to double if it is a number or a NaN or infinity string."""
    is_non_finite = F.lower(marked).isin(*(f" {name}" for name in _NON_FINITE_NAMES))
    # A number that overflows a double is read as a quoted infinity.
    return F.when(
        ~marked.startswith(" ") | is_non_finite,
        F.btrim(marked, F.lit('"')).try_cast("double"),
    )


def may_have_lossy_number(text: Column) -> Column:
    """Cheaply check for numbers that change when read as strings. May give false positives."""
    return text.rlike(_LOSSY_NUMBER_PREFILTER)


def protect_numbers(text: Column) -> Column:
    """Quote each lossy number in valid JSON, between sentinel tags that cannot occur in `text`."""
    quoted = F.concat(
        F.lit('$1"'), _sentinel_tag(text), F.lit("$2"), _sentinel_tag(text), F.lit('"')
    )
    return F.regexp_replace(
        text, F.lit(f"{_UP_TO_LOSSY_NUMBER_PATTERN}({_LOSSY_NUMBER_PATTERN})"), quoted
    )


def restore_numbers(value: Column, text: Column) -> Column:
    """Restore the original number literals in a string parsed from `protect_numbers(text)`."""
    tag, quote = _sentinel_tag(text), F.lit('"')
    return F.replace(
        F.replace(F.replace(value, F.concat(quote, tag)), F.concat(tag, quote)), tag
    )


def mark_strings(text: Column) -> Column:
    """Prefix every string in JSON text, including keys, with a space.

    Spark drops the quotes when it reads a value as a string, so `"12"` and `12` look alike. A
    space after every quote is harmless outside strings and distinguishes the two.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def unmark_string(marked: Column) -> Column:
    """Restore the original value of a string parsed from `mark_strings` output."""
    return F.replace(F.substr(marked, F.lit(2)), F.lit('" '), F.lit('"'))


def type_codes(marked: Column) -> Column:
    """Return a one-character type code per element of an array from `mark_strings` output."""
    first_chars = F.array_join(
        F.transform(marked, lambda value: F.substring(value, 1, 1)), "", "n"
    )
    return F.translate(first_chars, "-123456789f", "0000000000t")


def type_name(code: Column) -> Column:
    """Map one character of `type_codes` to its JSON type name."""
    return F.map_from_arrays(
        F.lit(list(_TYPE_NAMES)), F.lit(list(_TYPE_NAMES.values()))
    )[code]


def quote_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def _parse_wrapped(text: Column, schema: DataType) -> Column:
    # from_json stops after the first value and ignores trailing content. Inside an array, that
    # content is either a second element or a syntax error that leaves `complete` null.
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"complete":true}'))
    wrapper_schema = (
        StructType().add("values", ArrayType(schema)).add("complete", "boolean")
    )
    return F.from_json(
        wrapped, wrapper_schema.add("misfit", "string"), _STRICT_JSON_OPTIONS
    )


def _is_valid_parse(text: Column, parsed: Column) -> Column:
    # The input could close the wrapper array and inject a key, but that fails in an object wrapper.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    object_complete = parse_valid_json(
        wrapped, StructType().add("complete", "boolean")
    ).complete
    bracket_offset = F.octet_length(F.substring_index(text, "]", 1))
    suffix = F.substr(text.cast("binary"), bracket_offset + 1).cast("string")
    no_injected_key = (
        ~text.contains("]") | ~suffix.contains('"') | object_complete.isNotNull()
    )
    is_complete = parsed.complete.isNotNull() & parsed.misfit.isNull()
    return is_complete & (F.array_size(parsed.values) == 1) & no_injected_key


def _sentinel_tag(text: Column) -> Column:
    return F.concat(F.lit("<"), F.hex(F.xxhash64(text)), F.lit(">"))
