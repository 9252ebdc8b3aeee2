"""Redrive quarantined messages that can be repaired unambiguously.

Three errors are repaired: a record wrapped in a single-element array, a latitude/longitude pair
encoded as an array or string, and a number encoded as a string. Anything else stays in quarantine.
"""

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.functions.json_text import as_number, decode_utf8
from treeline.functions.reuse import with_column_once
from treeline.operators.combine import union_all
from treeline.operators.records import (
    RECORD,
    get_raw_value,
    extract_raw_numbers,
    record_fields,
    with_parsed_record,
)
from treeline.quality.messages import Quarantine, ValidationCounts, land_checked
from treeline.schemas import (
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    MESSAGE_ID,
    NUMBER_COLUMNS,
    POINT_FIELD,
)
from treeline.sources.datasets import load
from treeline.sources.landing import LandingFolder
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope

logger = logging.getLogger(__name__)

# These patterns match the output of `extract_raw_numbers`, which prefixes strings with a space.
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?)"
_QUOTED_NUMBER_PATTERN = rf"\A {_NUMBER_PATTERN}\z"
_NUMBER_PAIR_PATTERN = (
    rf"\A(?:\[(?=.*\]\z)| (?!.*\])){_NUMBER_PATTERN} *, *{_NUMBER_PATTERN}\]?\z"
)

_BRACKETED_PATTERN = r"(?s)\A[ \t\n\r]*\[(.*)\][ \t\n\r]*\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return messages that are valid after repair, replacing `payload` with flattened columns."""
    # Stripping the brackets yields a JSON object only if it is the array's sole element.
    unwrapped = F.regexp_replace(
        decode_utf8(F.col("payload")), _BRACKETED_PATTERN, "$1"
    )
    records = with_parsed_record(with_column_once(messages, "payload", unwrapped))
    records = records.filter(F.col(f"{RECORD}.idbase").isNotNull())
    records = with_column_once(records, "sent", extract_raw_numbers(F.col("payload")))

    point = get_raw_value(F.col("sent"), POINT_FIELD)
    values = {
        name: _unquote_number(get_raw_value(F.col("sent"), name))
        for name in NUMBER_COLUMNS
    }
    for group, name in enumerate(["lat", "lon"], 1):
        coordinate = F.regexp_extract(point, _NUMBER_PAIR_PATTERN, group)
        values[name] = F.when(point.rlike(_NUMBER_PAIR_PATTERN), coordinate).otherwise(
            values[name]
        )
    is_valid_point = (
        point.isNull() | point.startswith("{") | point.rlike(_NUMBER_PAIR_PATTERN)
    )
    numeric_checks = (
        value.isNull() | as_number(value).isNotNull() for value in values.values()
    )
    return (
        records.filter(reduce(and_, numeric_checks, is_valid_point))
        .select("*", *record_fields())
        .withColumns({name: as_number(value) for name, value in values.items()})
        .select(*messages.drop("payload").columns, *FLAT_COLUMNS)
    )


def redrive(quarantine: Quarantine, landing: LandingFolder) -> ValidationCounts:
    """Land and release repairable messages; return the landed and still-quarantined counts.

    Each quarantine batch is landed under a deterministic name before it is released, so resuming
    an interrupted run writes no duplicates. Completed batches are skipped.
    """
    landed_count = 0
    for batch in sorted(
        set(quarantine.batches()).difference(quarantine.released.batches())
    ):
        with scratch_scope():
            repaired = materialize(repair_messages(quarantine.read([batch])))
            landed_count += landing.append(repaired, f"redriven_{batch}")
            quarantine.released.append(repaired, batch)
    counts = ValidationCounts(landed_count, quarantine.read().count())
    logger.info("landed %d mended messages; %d stay in quarantine", *counts)
    return counts


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's invalid messages, redrive repairable ones and report each outcome."""
    base_dir = create_scratch_dir(spark, "redrive")
    quarantine = Quarantine(spark, f"{base_dir}/quarantine")
    messages = load(spark, data_dir, "tree_messages")
    landing_schema = StructType([*messages.select(*MESSAGE_ID).schema, *FLAT_SCHEMA])
    landing = LandingFolder(spark, f"{base_dir}/landing", landing_schema)
    land_checked(messages, landing, quarantine.folder.uri)
    redrive(quarantine, landing)

    landed = quarantine.released.read().join(landing.scan().records, list(MESSAGE_ID))
    by_action = {"landed": landed, "held": quarantine.read()}
    report = union_all(
        df.withColumn("action", F.lit(action)) for action, df in by_action.items()
    )
    return report.select(*MESSAGE_ID, "reason", "action", *FLAT_COLUMNS)


def _unquote_number(value: Column) -> Column:
    return F.regexp_replace(value, _QUOTED_NUMBER_PATTERN, "$1")
