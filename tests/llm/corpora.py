"""Helpers for building small test corpora with edge cases. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.corpus import TABLE_SCHEMAS

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "key row size hash digest label spans kept repeats weight length host verdict".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "É é\u00a0x\x0by\x1cz",
    "a\x00 a",
    "😀 " * 70,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    syllables = "ta ri mo ne sü ka lo vi pé du".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and `extra_schema`, then add `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(2)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_table(
    spark: SparkSession, data_dir: Path, table_name: str, rows: Iterable[tuple]
) -> str:
    df = spark.createDataFrame(list(rows), TABLE_SCHEMAS[table_name])
    df.coalesce(2).write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def write_texts(
    spark: SparkSession, data_dir: Path, texts: Iterable[str | None]
) -> str:
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    return write_table(spark, data_dir, "documents", rows)
