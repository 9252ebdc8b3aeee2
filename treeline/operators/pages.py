"""Parse responses from a paginated API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from treeline.functions.json_text import (
    may_have_lossy_number,
    mark_strings,
    parse_json_strict,
    parse_valid_json,
    protect_numbers,
    quote_json_string,
    restore_numbers,
)
from treeline.functions.reuse import evaluate_once, with_column_once

FAILED_OUTCOMES = ("no_answer", "http_error", "bad_body")

_ENVELOPE_SCHEMA = StructType().add("results", ArrayType(StringType()))
_MARKED_ENVELOPE_SCHEMA = StructType().add(" results", ArrayType(StringType()))
_RAW_RESULTS_SCHEMA = StructType().add("results", StringType())


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each response `body` with `outcome`, `records` (a count) and `items` (their JSON).

    The outcome is `no_answer`, `http_error`, `bad_body`, `empty` or `ok`. Only `ok` pages
    have items; a truncated body yields no records.
    """
    status = F.col("http_status")
    body = F.col("body")
    envelope = F.col("envelope")
    parsed = with_column_once(
        pages,
        "envelope",
        parse_json_strict(F.when(status < 400, body), _ENVELOPE_SCHEMA),
    )
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(envelope.isNull(), "bad_body")
        .when(F.array_size(envelope.results) > 0, "ok")
        .when(envelope.results.isNotNull(), "empty")
        .when(
            parse_json_strict(body, _RAW_RESULTS_SCHEMA).results.isNotNull(), "bad_body"
        )
        .otherwise("empty")
    )
    output_cols = {
        "outcome": outcome,
        "records": F.zeroifnull(F.array_size(envelope.results)),
        "items": F.when(envelope.results.isNotNull(), _as_json(envelope.results, body)),
    }
    return parsed.withColumns(output_cols).drop("envelope", "body")


def has_failed() -> Column:
    """Return a predicate for parsed pages whose fetch failed. Empty pages are not failures."""
    return F.col("outcome").isin(*FAILED_OUTCOMES)


def pages_to_messages(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one message per record, keeping the request metadata."""
    return parsed_pages.select(
        "fetch_id",
        "page_offset",
        F.col("fetched_at").alias("msg_ts"),
        F.posexplode("items").alias("item_index", "payload"),
    )


def source_position() -> Column:
    """Return the zero-based offset of a message's record in the source."""
    return F.col("page_offset") + F.col("item_index")


def _as_json(elements: Column, body: Column) -> Column:
    # Elements parsed as strings are already JSON, except that nulls become SQL nulls, strings lose
    # their quotes and very long numbers lose precision. Reparse only pages that may be affected.
    all_objects = F.forall(elements, lambda item: item.startswith("{")) & ~(
        body.contains('"{') | body.contains('"\\u007')
    )

    def restore_raw_json(item: Column, marked: Column) -> Column:
        quoted = F.when(item.isNull(), "null").when(
            marked.startswith(" "), quote_json_string(item)
        )
        return restore_numbers(quoted.otherwise(item), body)

    def reparse_items(protected_body: Column) -> Column:
        marked = parse_valid_json(
            mark_strings(protected_body), _MARKED_ENVELOPE_SCHEMA
        )[" results"]
        return F.zip_with(
            parse_valid_json(protected_body, _ENVELOPE_SCHEMA).results,
            marked,
            restore_raw_json,
        )

    is_lossless = all_objects & ~may_have_lossy_number(body)
    return F.when(is_lossless, elements).otherwise(
        evaluate_once(protect_numbers(body), reparse_items)
    )
