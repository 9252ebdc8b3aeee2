"""Shared DuckDB SQL fragments for parsing messages, pages and landing files.

Each package's `sql` module reimplements its queries independently of the Spark code, and the
tests compare the results. This module holds the fragments they have in common.
"""

from treeline.schemas import ANALYSIS_NAMES, FLAT_COLUMNS, NUMBER_COLUMNS, POINT_COLUMNS

FLAT_SELECT_LIST = ", ".join(FLAT_COLUMNS)
ANALYSIS_SELECT_LIST = ", ".join(
    f'{flat_name} AS "{name}"' for name, flat_name in ANALYSIS_NAMES.items()
)


def json_object(text: str) -> str:
    """Return a SQL expression that yields `text` if it is a JSON object, or null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def changed_fields(before: str, after: str, columns: tuple[str, ...]) -> str:
    """Return a SQL expression listing the columns that differ between two rows, comma-separated."""
    comparisons = (
        f"if({before}.{c} IS DISTINCT FROM {after}.{c}, '{c}', NULL)" for c in columns
    )
    return f"concat_ws(',', {', '.join(comparisons)})"


def json_path(name: str) -> str:
    """Return the quoted JSON path of a flat column within a record."""
    return f"'$.geo_point_2d.{name}'" if name in POINT_COLUMNS else f"'$.{name}'"


def _json_field(name: str) -> str:
    text = f"(doc ->> {json_path(name)})"
    if name not in NUMBER_COLUMNS:
        return f"{text} AS {name}"
    return f"""CASE WHEN json_type(doc, {json_path(name)}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      OR regexp_full_match({text}, '(?i)nan|[-+]?inf(inity)?')
                    THEN {text}::DOUBLE END AS {name}"""


def _csv_field(position: int, name: str) -> str:
    text = f"fields[{position}]"
    value = f"TRY_CAST({text} AS DOUBLE)" if name in NUMBER_COLUMNS else text
    return f"{value} AS {name}"


# Select list that extracts the flat columns from a JSON column named `doc`.
FLAT_FROM_JSON = ", ".join(map(_json_field, FLAT_COLUMNS))

PARSED_DELIVERIES = f"""(
SELECT *, {FLAT_FROM_JSON}
FROM (SELECT *, try(decode(payload)) AS text, {json_object("text")} AS doc FROM tree_messages)
)"""

PARSED_MESSAGES = (
    f"(SELECT DISTINCT ON (msg_partition, msg_offset) * FROM {PARSED_DELIVERIES})"
)

DELIVERED_PAGES = f"""(
SELECT *, json_extract(doc, '$.results[*]') AS items
FROM (SELECT *, {json_object("body")} AS doc FROM api_pages WHERE http_status < 400)
WHERE json_type(doc, '$.results') = 'ARRAY'
)"""

PAGE_RECORDS = f"""(
SELECT *, {FLAT_FROM_JSON}
FROM (SELECT fetch_id, fetched_at, page_offset, unnest(range(len(items)))::INT AS item_index,
             unnest(items)::VARCHAR AS doc
      FROM {DELIVERED_PAGES})
)"""

FILE_STATES = f"""(
SELECT *, CASE WHEN NOT regexp_full_match(file_path, 'part-[^/]*[.]csv') THEN 'ignored'
               WHEN file_text = '' THEN 'empty'
               WHEN split_part(file_text, chr(10), 1) <> '{",".join(FLAT_COLUMNS)}'
                    THEN 'wrong_header'
               ELSE 'ok' END AS status
FROM landing_files
)"""

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"?'

FILE_RECORDS = rf"""(
WITH records AS (
    SELECT file_path, modified_at,
           unnest(regexp_extract_all(file_text, '(?s)(?:{_QUOTED_FIELD_PATTERN}|[^"\n])+')[2:]) AS line
    FROM {FILE_STATES} WHERE status = 'ok'
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, '(?s),({_QUOTED_FIELD_PATTERN}|[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"')
                       THEN regexp_replace(regexp_extract(f, '(?s)"((?:[^"\\]|\\.)*)', 1),
                                           '\\(["\\])', '\1', 'g')
                       ELSE nullif(f, '') END) AS fields
    FROM records
)
SELECT file_path, modified_at, fields,
       {", ".join(_csv_field(position, name) for position, name in enumerate(FLAT_COLUMNS, 1))}
FROM split
)"""

REGISTER = (
    "(SELECT *, geo_point_2d.lon AS lon, geo_point_2d.lat AS lat FROM tree_records)"
)

LATEST_REGISTER_RECORDS = f"""(
SELECT * FROM {REGISTER} WHERE idbase IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idbase ORDER BY record_id DESC) = 1
)"""

LATEST_LANDED_RECORDS = """(
SELECT * FROM landed_trees WHERE idbase IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idbase ORDER BY landed_at DESC, row_id DESC) = 1
)"""

COUNT_REMARKABLE = "count(*) FILTER (remarquable = 'OUI')"
