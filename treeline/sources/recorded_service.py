"""Replay a run against the recorded responses of a paginated API."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.operators.pages import parse_pages
from treeline.sources.paged_service import PagedService


@dataclass(frozen=True)
class RecordedService:
    """A stand-in for `PagedService` that replays the `replies` recorded in one sweep.

    A page's responses are matched to successive attempts in `reply_id` order, and the last one
    is reused for any further attempts. A page with no responses is empty. A response slower than
    `timeout` seconds has the outcome `timeout`. A request's `fetch_id` is its `reply_id`.
    """

    replies: DataFrame
    limit: int = PagedService.limit
    timeout: float = PagedService.timeout
    attempts: int = PagedService.attempts

    def find_end(
        self, start: int = 0, stop: int | None = None, skip_failed: bool = False
    ) -> int:
        """Return the offset after the last recorded page, capped at `stop`."""
        end = self.replies.agg(F.max("page_offset") + self.limit).first()[0] or start
        return max(start, end if stop is None else min(end, stop))

    def ask(self, offsets: DataFrame, attempts: int | None = None) -> DataFrame:
        """Return each attempt's parsed response per `page_offset`, up to the first with records."""
        page_window = Window.partitionBy("page_offset")
        delay_ms = F.col("delay_ms")
        response_number = F.row_number().over(page_window.orderBy("reply_id"))
        outcome = (
            F.when(delay_ms.isNull() | F.isnull("http_status"), "no_answer")
            .when(delay_ms > self.timeout * 1000, "timeout")
            .otherwise(F.col("outcome"))
        )
        responses = parse_pages(self.replies).withColumns(
            {
                "outcome": outcome,
                "turn": response_number,
                "is_last": response_number == F.count("*").over(page_window),
            }
        )
        attempt_numbers = F.sequence(
            F.col("tried") + 1, F.col("tried") + (attempts or self.attempts)
        )
        matches_attempt = (F.col("turn") == F.col("attempt")) | F.expr(
            "is_last AND turn < attempt"
        )
        is_success = F.col("outcome") == "ok"
        return (
            offsets.join(responses, "page_offset", "left")
            .withColumn("attempt", F.explode(attempt_numbers))
            .filter(F.isnull("turn") | matches_attempt)
            .withColumn(
                "delivered_by",
                F.min(F.when(is_success, F.col("attempt"))).over(page_window),
            )
            .filter("delivered_by IS NULL OR attempt <= delivered_by")
            .select(
                F.col("reply_id").alias("fetch_id"),
                F.col("sweep_at").alias("fetched_at"),
                "page_offset",
                "http_status",
                "attempt",
                F.coalesce("outcome", F.lit("empty")).alias("outcome"),
                F.when(is_success, F.col("items")).alias("items"),
            )
        )
