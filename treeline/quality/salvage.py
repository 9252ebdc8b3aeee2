"""Recover records that a normal read of the landing folder drops or only partially parses.

Three types of data loss are recoverable:

- `refused`: a data file with no header, or with extra, missing, reordered or differently cased
  columns. Fields are mapped by name, or by position if there is no header.
- `unfinished`: an uncommitted file left in `_temporary` or with a `.tmp` suffix.
- `damaged`: a record in a valid file with a malformed number such as `80 cm` or `7,5`.

Dropped records are not recovered if they are truncated, since missing fields would be read as
nulls, or if they have no ID, since they cannot be deduplicated. Both are reported as unrecovered.
"""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.csv_text import (
    as_text,
    parse_record,
    split_fields,
    split_records,
)
from treeline.functions.reuse import with_column_once
from treeline.functions.values import is_non_empty
from treeline.operators.combine import union_all
from treeline.operators.landing_files import file_status
from treeline.schemas import FLAT_COLUMNS, FLAT_SCHEMA, GIRTH, HEIGHT
from treeline.sources.datasets import load
from treeline.sources.landing import LandingFolder
from treeline.sources.scratch import materialize, create_scratch_dir
from treeline.sources.tables import BatchTable

logger = logging.getLogger(__name__)

_TEMP_FILE_PATTERN = r"^(_temporary/(.*/)?part-[^/]*\.csv|part-[^/]*\.csv\.tmp)$"
_AMOUNT_AND_UNIT_PATTERN = r"^\s*([-+]?\d+(?:[.,]\d+)?)\s*(cm|m|)\s*$"

# Conversion factors from each unit suffix to the column's standard unit.
_UNIT_FACTORS = {
    GIRTH: {"": 1.0, "cm": 1.0, "m": 100.0},
    HEIGHT: {"": 1.0, "m": 1.0, "cm": 0.01},
    "lon": {"": 1.0},
    "lat": {"": 1.0},
}


def find_recoverable_records(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the distinct recoverable records in `files`, with their `loss` and `action`.

    Records already in a valid file or in `landed` are excluded, comparing only the columns in the
    record's source file. The action is `land` for a missing record, or `correct` for an existing
    record with a number parsed as null, since landing it again would double-count the tree.
    """
    return _find_lost_records(_reparse_files(files), landed)


def get_unrecovered_table(landing: LandingFolder) -> BatchTable:
    """Return the table where `recover_records` writes `incomplete` and `no_id` records."""
    schema = "file_path string, fault string, record_text string"
    return BatchTable(landing.spark, f"{landing.folder.uri}/_unrecovered", schema)


def recover_records(files: DataFrame, landing: LandingFolder) -> DataFrame:
    """Land missing records from `files`, correct damaged records and return both.

    Damaged files are not modified. Their repaired records are written to the folder's
    `corrections` table and applied on read. A rerun returns no records and changes nothing.
    """
    records = materialize(_reparse_files(files))
    recovered = materialize(_find_lost_records(records, landing.scan().records))
    landed_count = landing.append(recovered.filter(F.col("action") == "land"))

    damaged_files = records.filter("loss = 'damaged'").select("file_path").distinct()
    uncorrected_files = damaged_files.join(
        landing.corrections.read(), "file_path", "left_anti"
    )
    corrections = records.join(uncorrected_files, "file_path", "left_semi")
    landing.corrections.append(corrections, uuid4().hex, keep_empty=False)

    unrecovered_table = get_unrecovered_table(landing)
    unrecoverable = records.filter("fault IS NOT NULL").select(
        unrecovered_table.schema.names
    )
    if count := unrecovered_table.append(
        unrecoverable.subtract(unrecovered_table.read()), uuid4().hex, keep_empty=False
    ):
        logger.warning(
            "%d records cannot be recovered and are in %s",
            count,
            unrecovered_table.folder.uri,
        )
    logger.info("landed %d recovered records in %s", landed_count, landing.folder.uri)
    return recovered


def landing_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected, uncommitted and damaged landing files into a new folder."""
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"))
    return recover_records(load(spark, data_dir, "landing_files"), landing)


def _find_lost_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    existing = union_all([records.filter("loss IS NULL"), landed]).select(*FLAT_COLUMNS)
    recoverable = records.filter("loss IS NOT NULL AND fault IS NULL")
    # "damaged" sorts first, so it becomes the origin whenever any duplicate is damaged.
    deduplicated = (
        union_all([recoverable, existing])
        .groupBy(*FLAT_COLUMNS)
        .agg(
            F.bool_or(F.col("loss").isNull()).alias("is_there"),
            F.min(F.struct("loss", "file_path", "absent")).alias("origin"),
        )
    )
    known_records = deduplicated.filter("is_there").select(
        F.struct(*FLAT_COLUMNS).alias("known")
    )
    join_conditions = [F.col("idbase") == F.col("known.idbase")] + [
        F.array_contains("origin.absent", name)
        | F.col(name).eqNullSafe(F.col(f"known.{name}"))
        for name in FLAT_COLUMNS
    ]
    action = F.when(F.col("origin.loss") == "damaged", "correct").otherwise("land")
    return (
        deduplicated.filter("NOT is_there")
        .join(known_records, join_conditions, "left_anti")
        .select(
            "origin.file_path", "origin.loss", action.alias("action"), *FLAT_COLUMNS
        )
    )


def _reparse_files(files: DataFrame) -> DataFrame:
    """Parse and repair all records in valid, rejected and uncommitted files.

    `loss` is null if a normal read returns the same record. `fault` says why it is unrecoverable.
    """
    fields = F.col("fields")
    ordered_fields = F.transform("places", lambda index: F.get(fields, index))
    record = parse_record(F.array_join(ordered_fields, ",", ""), as_text(FLAT_SCHEMA))
    tokenized = with_column_once(
        _extract_raw_records(files), "fields", split_fields(F.col("record_text"))
    )
    parsed = with_column_once(tokenized, "record", record).select("*", "record.*")

    is_incomplete = F.col("may_be_cut") | (F.size(fields) != F.col("width"))
    failure_reason = F.when(is_incomplete, "incomplete").when(
        ~is_non_empty("idbase"), "no_id"
    )
    cast_values = {name: F.col(name).try_cast("double") for name in _UNIT_FACTORS}
    repaired = {
        name: F.when(cast_values[name].isNull(), _normalize_number(name))
        for name in _UNIT_FACTORS
    }
    damaged_label = F.when(F.coalesce(*repaired.values()).isNotNull(), "damaged")
    return (
        parsed.withColumn("fault", F.when(F.col("loss").isNotNull(), failure_reason))
        .withColumn(
            "record_text", F.when(F.col("fault").isNotNull(), F.col("record_text"))
        )
        .withColumn("loss", F.coalesce("loss", damaged_label))
        .withColumns(
            {
                name: F.coalesce(cast_values[name], repaired[name])
                for name in _UNIT_FACTORS
            }
        )
        .select(
            "file_path",
            "modified_at",
            "loss",
            "fault",
            "record_text",
            "absent",
            *FLAT_COLUMNS,
        )
    )


def _extract_raw_records(files: DataFrame) -> DataFrame:
    """Split valid and recoverable files into records, with each flat column's index in `places`."""
    status = file_status()
    text = F.col("file_text")
    expected_columns = F.lit(list(FLAT_COLUMNS))
    is_temp_file = F.col("file_path").rlike(_TEMP_FILE_PATTERN)
    loss_type = F.when(is_temp_file, "unfinished").when(
        status == "wrong_header", "refused"
    )
    first_line = F.lower(F.substring_index(text, "\n", 1))
    header = F.split(F.regexp_replace(first_line, r"[^\w,]", ""), ",")
    has_header = F.array_size(F.array_intersect("header", expected_columns)) > 1
    source_columns = F.when(has_header, F.col("header")).otherwise(expected_columns)
    layout = {
        "places": F.transform(
            expected_columns,
            lambda name: F.array_position("names", name).cast("int") - 1,
        ),
        "absent": F.array_except(expected_columns, "names"),
        "width": F.size("names"),
        "skipped": has_header.cast("int"),
        # An uncommitted file may be truncated in its last field without changing the field count.
        "cut_line": F.when(is_temp_file & ~text.endswith("\n"), F.size("lines") - 1),
    }
    trimmed_text = F.expr(
        r"if(loss IS NULL, record_text, trim(TRAILING '\r' FROM record_text))"
    )
    numbered_lines = F.posexplode_outer("lines").alias("line", "record_text")
    return (
        files.filter(loss_type.isNotNull() | (status == "ok"))
        .withColumns(
            {"loss": loss_type, "header": header, "lines": split_records(text)}
        )
        .withColumn("names", source_columns)
        .withColumns(layout)
        .select("file_path", "modified_at", "loss", *layout, numbered_lines)
        .filter("line >= skipped")
        .withColumns(
            {"record_text": trimmed_text, "may_be_cut": F.expr("line <=> cut_line")}
        )
    )


def _normalize_number(name: str) -> Column:
    """Parse a number with a decimal comma or unit suffix into the column's standard unit."""
    amount, unit = (
        F.regexp_extract(name, _AMOUNT_AND_UNIT_PATTERN, group) for group in (1, 2)
    )
    factors = F.map_from_arrays(
        F.lit(list(_UNIT_FACTORS[name])), F.lit(list(_UNIT_FACTORS[name].values()))
    )
    return F.translate(amount, ",", ".").try_cast("double") * factors[unit]
