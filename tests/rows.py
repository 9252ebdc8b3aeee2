"""Builders for small test inputs. All trees, locations and errors are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeline.schemas import (
    FILE_SCHEMA,
    FLAT_COLUMNS,
    FLAT_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_SCHEMA,
    PAGE_SCHEMA,
    POINT_COLUMNS,
    RECORD_ID,
)

NAN = float("nan")
INF = float("inf")
START = datetime(2025, 1, 13, 8)
HEADER = ",".join(FLAT_COLUMNS)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

# Strings that naive JSON or CSV handling would fail to round-trip.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "  padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends in \\",
    '\\"',
    "two\nlines",
    "\n",
    "carriage\rreturn",
    "both\r\nkinds",
    "tab\t",
    "#hash",
    "\ufeffmarked",
    "null",
    "\\N",
    "Érable",
    "E\u0301rable",
    "🌳",
    "x" * 5000,
)


def tree(idbase: object = "1", **fields: object) -> dict:
    """Build a flat tree record from valid defaults, overridden or extended by `fields`."""
    return {
        "idbase": idbase,
        "typeemplacement": "Arbre",
        "domanialite": "Jardin",
        "arrondissement": "NORD",
        "complementadresse": None,
        "adresse": "12, RUE D'ESSAI",
        "idemplacement": "000101",
        "libellefrancais": "Érable",
        "genre": "Acer",
        "espece": "campestre",
        "varieteoucultivar": None,
        "circonferenceencm": 150.0,
        "hauteurenm": 12.0,
        "stadedeveloppement": "Adulte",
        "remarquable": "NON",
        "lon": 3.1,
        "lat": 46.7,
        **fields,
    }


def flat(record: Mapping) -> tuple:
    """Return a record's values in `FLAT_COLUMNS` order, with None for missing columns."""
    return tuple(record.get(name) for name in FLAT_COLUMNS)


def nested(record: Mapping) -> dict:
    """Return a copy of a flat record with its coordinates nested under `geo_point_2d`."""
    scalars = {
        name: value for name, value in record.items() if name not in POINT_COLUMNS
    }
    return {"geo_point_2d": {name: record[name] for name in POINT_COLUMNS}, **scalars}


def to_json(record: Mapping) -> str:
    """Serialize a flat record to the service's JSON format, with NaN and infinities as strings."""
    return json.dumps(json.loads(json.dumps(nested(record)), parse_constant=str))


def corrupt_json_variants(text: str, count: int) -> list[str]:
    """Return all prefixes and suffixes of JSON text, plus `count` randomly mutated copies."""
    rng = Random(0)
    replacements = [*'{}[]",:\\ 0e-\n', "", "", "", "null", "{}", "[]", '""']
    variants = [
        part for index in range(len(text)) for part in (text[:index], text[index:])
    ]
    for index in rng.choices(range(len(text)), k=count):
        variants.append(
            text[:index] + rng.choice(replacements) + text[index + rng.randrange(6) :]
        )
    return variants


def message(
    offset: int, content: Mapping | str | bytes | None, minute: float = 0, part: int = 0
):
    """Build a message from a record or raw payload, timestamped `minute` minutes after `START`."""
    payload = to_json(content) if isinstance(content, Mapping) else content
    return {
        "msg_offset": offset,
        "msg_partition": part,
        "topic": "trees",
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "msg_ts": START + timedelta(minutes=minute),
        "msg_ts_type": 0,
    }


def page_body(records: Iterable[Mapping]) -> str:
    """Build a JSON response body containing `records`."""
    return f'{{"total_count": 99, "results": [{", ".join(map(to_json, records))}]}}'


def page(
    fetch_id: int, offset: int, content: Iterable | str | None, status=200, day=0
) -> dict:
    """Build a fetched page row from records or a raw response body."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": START + timedelta(days=day),
        "page_offset": offset,
        "page_limit": 20,
        "http_status": status,
        "body": (
            content
            if content is None or isinstance(content, str)
            else page_body(content)
        ),
    }


def replies(
    sweep_at: datetime,
    attempts_by_offset: Mapping[int, Sequence[tuple]],
    first_id: int = 0,
) -> list:
    """Build a sweep's reply rows from each offset's (records or raw body, status, delay) attempts."""
    rows = (
        {**page(0, offset, content, status), "sweep_at": sweep_at, "delay_ms": delay_ms}
        for offset, attempts in attempts_by_offset.items()
        for content, status, delay_ms in attempts
    )
    return [
        {"reply_id": reply_id, **row} for reply_id, row in enumerate(rows, first_id)
    ]


def csv_line(values: Iterable) -> str:
    """Format one record in the CSV dialect used by landing files."""

    def format_field(value: object) -> str:
        if not isinstance(value, str):
            return "" if value is None else json.dumps(value)
        if value.isalnum():
            return value
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return ",".join(map(format_field, values))


def csv_text(records: Iterable[Mapping], columns: Sequence[str] = FLAT_COLUMNS) -> str:
    """Format records as the contents of a CSV landing file, including the header."""
    lines = (csv_line(record.get(name) for name in columns) for record in records)
    return "".join(f"{line}\n" for line in (",".join(columns), *lines))


def make_landing_file(path: str, text: str, day: int = 0) -> dict:
    """Build a row for a landing file modified `day` days after `START`."""
    return {
        "file_path": path,
        "modified_at": START + timedelta(days=day),
        "file_text": text,
    }


def offset_position(
    east_m: float, north_m: float, lon: float = 3.1, lat: float = 46.7
) -> dict:
    """Return `lon` and `lat` shifted east and north by the given distances in metres."""
    lon += east_m / (METRES_PER_DEGREE * math.cos(math.radians(lat)))
    return {"lon": (lon + 180) % 360 - 180, "lat": lat + north_m / METRES_PER_DEGREE}


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(fields)), fields
    )


def make_pages_df(spark: SparkSession, pages: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, pages, PAGE_SCHEMA)


def make_messages_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, messages, MESSAGE_SCHEMA)


def make_files_df(spark: SparkSession, files: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, files, FILE_SCHEMA)


def make_trees_df(spark: SparkSession, trees: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, trees, FLAT_SCHEMA)


def make_landed_df(spark: SparkSession, trees: Iterable[Mapping]) -> DataFrame:
    """Create a landing DataFrame. A tree's optional `day` offsets its `landed_at` from `START`."""
    rows = (
        {
            "row_id": row_id,
            "landed_at": START + timedelta(days=row.get("day", 0)),
            **row,
        }
        for row_id, row in enumerate(trees)
    )
    return make_df(spark, rows, LANDED_SCHEMA)


def make_register_df(spark: SparkSession, trees: Iterable[Mapping]) -> DataFrame:
    """Create a flat export DataFrame, using each tree's index as its `record_id`."""
    rows = ({"record_id": record_id, **row} for record_id, row in enumerate(trees))
    return make_df(spark, rows, StructType([RECORD_ID, *FLAT_SCHEMA]))
