"""Data quality audit of the files in the landing folder."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.csv_text import MISFIT, as_text, parse_record, split_records
from treeline.functions.reuse import evaluate_once, with_column_once
from treeline.operators.combine import null_safe_join
from treeline.operators.landing_files import file_status
from treeline.operators.latest import first_by
from treeline.schemas import FLAT_SCHEMA, NUMBER_COLUMNS
from treeline.sources.datasets import load
from treeline.sources.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's `status` and, if `ok`, its record counts and any file it duplicates.

    A record is malformed if it has the wrong field count or an unparseable number. Among
    duplicate files, the earliest written is the original. Files are compared by SHA-256 to
    avoid shuffling their contents.
    """
    is_ok = F.col("status") == "ok"
    is_record = F.col("line") > 0
    text = F.when(is_ok, F.col("file_text"))
    lines = (
        files.withColumn("status", file_status())
        .withColumn("digest", F.sha2(text, 256))
        .select(
            "*", F.posexplode_outer(split_records(text)).alias("line", "record_text")
        )
    )
    file_stats = materialize(
        with_column_once(
            lines, "record", parse_record(F.col("record_text"), FLAT_SCHEMA)
        )
        .groupBy("file_path", "modified_at", "status", "digest")
        .agg(
            F.when(is_ok, F.count_if(is_record)).alias("records"),
            F.when(is_ok, F.count_if(is_record & _is_malformed())).alias(
                "malformed_records"
            ),
        )
    )
    has_records = F.zeroifnull("records") > 0
    original = first_by(["file_path"], ["modified_at", "file_path"]).file_path.alias(
        "original"
    )
    originals = file_stats.filter(has_records).groupBy("digest").agg(original)
    return (
        null_safe_join(file_stats.filter(has_records), originals, ["digest"])
        .unionByName(file_stats.filter(~has_records), allowMissingColumns=True)
        .withColumn("copy_of", F.nullif(F.col("original"), F.col("file_path")))
        .select("file_path", "status", "records", "malformed_records", "copy_of")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived landing file's status, record counts and any file it duplicates."""
    return audit_files(load(spark, data_dir, "landing_files"))


def _is_malformed() -> Column:
    # The parser also flags quoted empty strings in numeric fields, although they are valid.
    def has_parse_error(fields: Column) -> Column:
        parse_failures = (
            (fields[name] != "") & F.col(f"record.{name}").isNull()
            for name in NUMBER_COLUMNS
        )
        return reduce(or_, parse_failures, fields[MISFIT].isNotNull())

    raw_fields = parse_record(F.col("record_text"), as_text(FLAT_SCHEMA))
    return F.col(f"record.{MISFIT}").isNotNull() & evaluate_once(
        raw_fields, has_parse_error
    )
