"""Schemas for nested and flattened tree records and their file, API and message envelopes."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Scalar fields of a tree record, in write order.
SCALAR_COLUMNS = (
    "idbase",
    "typeemplacement",
    "domanialite",
    "arrondissement",
    "complementadresse",
    "adresse",
    "idemplacement",
    "libellefrancais",
    "genre",
    "espece",
    "varieteoucultivar",
    "circonferenceencm",
    "hauteurenm",
    "stadedeveloppement",
    "remarquable",
)
POINT_FIELD = "geo_point_2d"
POINT_COLUMNS = ("lon", "lat")
FLAT_COLUMNS = SCALAR_COLUMNS + POINT_COLUMNS

GIRTH = "circonferenceencm"
HEIGHT = "hauteurenm"
NUMBER_COLUMNS = (GIRTH, HEIGHT, *POINT_COLUMNS)

# Maps analyst-facing column names to their flat source columns, in output order.
ANALYSIS_NAMES = {
    "idbase": "idbase",
    "type": "typeemplacement",
    "domanialite": "domanialite",
    "arrondissement": "arrondissement",
    "complement_adresse": "complementadresse",
    "adresse": "adresse",
    "id_location": "idemplacement",
    "nom": "libellefrancais",
    "genre": "genre",
    "espece": "espece",
    "variete": "varieteoucultivar",
    "hauteur": "hauteurenm",
    "circonference": "circonferenceencm",
    "stade_developpement": "stadedeveloppement",
    "remarquable": "remarquable",
    "lon": "lon",
    "lat": "lat",
}

FLAT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in NUMBER_COLUMNS else StringType())
        for name in FLAT_COLUMNS
    ]
)
POINT_SCHEMA = StructType([FLAT_SCHEMA[name] for name in POINT_COLUMNS])
RECORD_SCHEMA = StructType(
    [
        *(FLAT_SCHEMA[name] for name in SCALAR_COLUMNS),
        StructField(POINT_FIELD, POINT_SCHEMA),
    ]
)
LANDED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
        *FLAT_SCHEMA,
    ]
)
RECORD_ID = StructField("record_id", LongType())
EXPORT_SCHEMA = StructType([RECORD_ID, *RECORD_SCHEMA])

FILE_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("file_text", StringType()),
    ]
)

RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_ts", TimestampNTZType()),
        StructField("run_state", StringType()),
    ]
)

PAGE_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("page_offset", LongType()),
        StructField("page_limit", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

REPLY_SCHEMA = StructType(
    [
        StructField("reply_id", LongType()),
        StructField("sweep_at", TimestampNTZType()),
        StructField("page_offset", LongType()),
        StructField("delay_ms", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# The last three fields record lineage to the source API request, and are null if there was none.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", LongType()),
        StructField("topic", StringType()),
        StructField("msg_key", BinaryType()),
        StructField("payload", BinaryType()),
        StructField("msg_ts", TimestampNTZType()),
        StructField("msg_ts_type", IntegerType()),
        StructField("fetch_id", LongType()),
        StructField("page_offset", LongType()),
        StructField("item_index", IntegerType()),
    ]
)
MESSAGE_ORIGIN = ("fetch_id", "page_offset", "item_index")
MESSAGE_ID = ("msg_partition", "msg_offset")

# Sort keys that order messages and landed rows from earliest to latest.
MESSAGE_ORDER = ("msg_ts", *MESSAGE_ID)
LANDING_ORDER = ("landed_at", "row_id")
