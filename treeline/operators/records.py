"""Convert tree records between JSON, nested, flat and analysis representations."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from treeline.functions.json_text import (
    as_number,
    may_have_lossy_number,
    mark_strings,
    parse_json_strict,
    parse_valid_json,
    protect_numbers,
    restore_numbers,
    decode_utf8,
)
from treeline.functions.reuse import evaluate_once, with_column_once
from treeline.schemas import (
    ANALYSIS_NAMES,
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    GIRTH,
    HEIGHT,
    NUMBER_COLUMNS,
    POINT_COLUMNS,
    POINT_FIELD,
    RECORD_SCHEMA,
)

RECORD = "record"


def with_parsed_record(
    messages: DataFrame,
    columns: Sequence[str] = FLAT_COLUMNS,
    extra: Sequence[StructField] = (),
) -> DataFrame:
    """Parse the payload into a `record` column, which is null if it is not a JSON object.

    Only the fields in `columns` and `extra` are parsed. A type mismatch sets only the affected
    field to null.
    """
    text = decode_utf8(F.col("payload"))
    schema = _build_nested_schema([*extra, *(FLAT_SCHEMA[name] for name in columns)])
    reparse = partial(
        _reparse_numeric_fields,
        text,
        [name for name in columns if name in NUMBER_COLUMNS],
    )
    record = evaluate_once(
        parse_json_strict(text, schema, reparse),
        partial(_reparse_text_fields, text, schema),
    )
    return with_column_once(messages, RECORD, record)


def record_fields(columns: Sequence[str] = FLAT_COLUMNS) -> list[str]:
    """Return the nested `record` field path of each flat column, for use in `select`."""
    return [f"{RECORD}.{_path(name)}" for name in columns]


def has_type_mismatch() -> Column:
    """Return true where a numeric field or the point in `record` had the wrong JSON type."""

    def has_invalid_type(raw_fields: Column) -> Column:
        values = [get_raw_value(raw_fields, name) for name in NUMBER_COLUMNS]
        has_non_numeric = F.exists(
            F.array(*values), lambda v: v.isNotNull() & as_number(v).isNull()
        )
        point = get_raw_value(raw_fields, POINT_FIELD)
        return has_non_numeric | (point.isNotNull() & ~point.startswith("{"))

    has_null_number = reduce(or_, map(F.isnull, record_fields(NUMBER_COLUMNS)))
    return has_null_number & evaluate_once(
        extract_raw_numbers(F.col("payload").cast("string")), has_invalid_type
    )


def parse_messages(
    messages: DataFrame,
    columns: Sequence[str] = FLAT_COLUMNS,
    keep: Sequence[str] = (),
    extra: Sequence[StructField] = (),
) -> DataFrame:
    """Parse each message into a flat row. A malformed payload produces a row of nulls.

    `keep` lists message columns to pass through, and `extra` declares payload fields to parse
    in addition to the tree record schema.
    """
    fields = record_fields([*(field.name for field in extra), *columns])
    return with_parsed_record(messages, columns, extra).select(*keep, *fields)


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize nested records to a JSON `payload` column, including null fields."""
    text = F.to_json(F.struct(*RECORD_SCHEMA.names), {"ignoreNullFields": "false"})
    return records.select(text.alias("payload"))


def flatten_point(records: DataFrame) -> DataFrame:
    """Replace the point struct with trailing `lon` and `lat` columns."""
    return records.select("*", f"{POINT_FIELD}.*").drop(POINT_FIELD)


def with_analysis_names(trees: DataFrame) -> DataFrame:
    """Rename the flat columns to their analysis names. Other columns come first, unchanged."""
    other_columns = [name for name in trees.columns if name not in FLAT_COLUMNS]
    renamed_columns = (
        F.col(flat_name).alias(name) for name, flat_name in ANALYSIS_NAMES.items()
    )
    return trees.select(*other_columns, *renamed_columns)


def swap_sizes(trees: DataFrame) -> DataFrame:
    """Swap height and girth, as happens when the analysis names are assigned by position.

    Files store girth first, while the analysis schema lists height first. This reproduces
    figures that were published with the columns swapped.
    """
    return trees.withColumns({HEIGHT: F.col(GIRTH), GIRTH: F.col(HEIGHT)})


def _build_nested_schema(fields: Sequence[StructField]) -> StructType:
    """Build the payload schema from flat fields, nesting the coordinates in the point struct."""
    schema = StructType([field for field in fields if field.name not in POINT_COLUMNS])
    point_fields = [field for field in fields if field.name in POINT_COLUMNS]
    return schema.add(POINT_FIELD, StructType(point_fields)) if point_fields else schema


def _path(name: str) -> str:
    return f"{POINT_FIELD}.{name}" if name in POINT_COLUMNS else name


def _parse_as_strings(text: Column, names: Iterable[str]) -> Column:
    return parse_valid_json(
        text, StructType([StructField(name, StringType()) for name in names])
    )


def extract_raw_numbers(text: Column) -> Column:
    """Extract girth, height and the point as raw text, with all strings (including keys) marked."""
    return _parse_as_strings(
        mark_strings(text), (f" {name}" for name in (GIRTH, HEIGHT, POINT_FIELD))
    )


def get_raw_value(raw_fields: Column, name: str) -> Column:
    """Return girth, height, the point or a coordinate from the `extract_raw_numbers` struct."""
    if name in POINT_COLUMNS:
        point = get_raw_value(raw_fields, POINT_FIELD)
        raw_fields = _parse_as_strings(
            F.when(point.startswith("{"), point), [f" {name}"]
        )
    return raw_fields[f" {name}"]


def _reparse_numeric_fields(
    text: Column, names: Sequence[str], record: Column
) -> Column:
    """Reparse the named numeric fields of `record`, respecting their original JSON types."""

    def replace_numbers(raw_fields: Column) -> Column:
        updated = record
        for name in names:
            updated = updated.withField(
                _path(name), as_number(get_raw_value(raw_fields, name))
            )
        return updated

    return (
        evaluate_once(extract_raw_numbers(text), replace_numbers) if names else record
    )


def _reparse_text_fields(text: Column, schema: StructType, record: Column) -> Column:
    """Reparse the string fields of `record` if a number in them may have lost precision."""
    fields = {name: record[name] for name in schema.names}
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    if not string_fields:
        return record

    def restore_values(raw_fields: Column) -> Column:
        values = F.array(*(raw_fields[name] for name in string_fields))
        return F.transform(values, lambda value: restore_numbers(value, text))

    def rebuild_record(values: Column) -> Column:
        updated = fields | {
            name: values[index] for index, name in enumerate(string_fields)
        }
        return F.struct(*updated.values()).cast(schema)

    # A number that was parsed as a double renders with a decimal point or as Infinity.
    parsed_text = F.concat_ws("", *map(fields.get, string_fields))
    has_double = F.replace(parsed_text, F.lit("Infinity"), F.lit(".")).contains(".")
    reparsed = evaluate_once(
        evaluate_once(
            _parse_as_strings(protect_numbers(text), string_fields), restore_values
        ),
        rebuild_record,
    )
    return F.when(has_double & may_have_lossy_number(text), reparsed).otherwise(record)
