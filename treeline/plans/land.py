"""Write the message log to the CSV landing folder in a single batch."""

import logging

from pyspark.sql import DataFrame, SparkSession

from treeline.operators.combine import ensure_parallelism
from treeline.operators.records import parse_messages
from treeline.schemas import FLAT_COLUMNS
from treeline.sources.datasets import table_path
from treeline.sources.landing import LandingFolder
from treeline.sources.message_log import ParquetLog, MessageLog
from treeline.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)


def land(log: MessageLog, landing: LandingFolder, batch_id: str | None = None) -> int:
    """Append one flat row for every message in the log. Returns the number of rows written.

    A malformed payload is written as a row of nulls. Each call reprocesses the entire log; see
    `treeline.streaming.landing` for incremental loads.
    """
    messages = log.read()
    if messages.isEmpty():
        logger.info("the log is empty; nothing was landed")
        return 0
    row_count = landing.append(parse_messages(ensure_parallelism(messages)), batch_id)
    logger.info("landed %d rows in %s", row_count, landing.folder.uri)
    return row_count


def land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entire message log to a new landing folder and read the CSV files back."""
    landing = LandingFolder(spark, create_scratch_dir(spark, "landing"))
    land(ParquetLog(spark, table_path(data_dir, "tree_messages")), landing)
    return landing.scan().records.select(*FLAT_COLUMNS)
