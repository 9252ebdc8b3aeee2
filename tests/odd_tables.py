"""Synthetic edge-case tables with many nulls, ties, duplicates and malformed records."""

from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.rows import (
    EDGE_CASE_STRINGS,
    HEADER,
    INF,
    NAN,
    csv_line,
    csv_text,
    flat,
    make_landing_file,
    message,
    offset_position,
    nested,
    page,
    page_body,
    replies,
    to_json,
    tree,
)
from treeline.schemas import FLAT_COLUMNS
from treeline.sources.datasets import TABLES

# The first timestamp falls in a daylight saving time gap in the test time zone.
_LANDING_TIMES = [
    datetime(2023, 3, 12, 2, 30) + timedelta(days=73 * step) for step in range(9)
]

_EDGE_CASE_VALUES = {
    "idbase": (None, "", " 7", "10", "9"),
    "arrondissement": (None, "", "  ", "nord", "NORD ", "🌳" * 50, "é" * 51, "\uffee"),
    "domanialite": (None, "", "Voirie"),
    "complementadresse": EDGE_CASE_STRINGS,
    "idemplacement": (None, "", "7"),
    "genre": (None, "", "Tilia"),
    "espece": (
        None,
        "",
        " Campestre",
        "campestra",
        "campestr",
        "inde\u0301t.",
        "s" * 101,
        "🌳",
    ),
    "circonferenceencm": (None, 0.0, -3.0, NAN, INF, 2000.0, 2001.0),
    "hauteurenm": (None, 0.0, -0.0, -1.0, NAN, 100.0, 1200.0, 7.25),
    "stadedeveloppement": (None, "", "Jeune", "Mature"),
    "remarquable": (None, "OUI", "OUI", "OUI", "oui", "OUI ", "not yet assessed"),
    "lon": (None, NAN, 709501.0, 180.0, -180.0, 0.0),
    "lat": (None, NAN, -INF, 86.0, 0.0),
}

_INVALID_PAYLOADS = (
    None,
    b"",
    b" ",
    b"\xff\xfe{}",
    "plain text",
    "[]",
    "[{}]",
    "7",
    "null",
    "{}",
)
_MISTYPED_FIELDS = (
    {"idbase": 7},
    {"espece": True},
    {"hauteurenm": "12"},
    {"circonferenceencm": "wide"},
    {"hauteurenm": False},
    {"lat": "north"},
    {"geo_point_2d": [3.1, 46.7]},
    {"geo_point_2d": "3.1,46.7"},
    {"geo_point_2d": None},
    {"ESPECE": "other", "planted": {"year": 1999}},
)
_INVALID_BODIES = (
    None,
    "",
    "<html>",
    "[]",
    "{}",
    '{"results": null}',
    '{"results": 3}',
)


def build_tables(seed: int) -> dict[str, list[dict]]:
    """Build each table's rows, skewed so one tree, species and location each cover about a third."""
    rng = Random(seed)
    landed_rows = [
        {"landed_at": rng.choice(_LANDING_TIMES), **row} for row in _trees(rng, 900)
    ]
    register_rows = [nested(row) for row in _trees(rng, 700)]
    register_rows.append({**register_rows[0], "geo_point_2d": None})
    return {
        "api_pages": list(_generate_pages(rng)),
        "tree_messages": list(_generate_messages(rng)),
        "landing_files": list(_files(rng)),
        "landed_trees": [
            {"row_id": row_id, **row} for row_id, row in enumerate(landed_rows)
        ],
        "tree_records": [
            {"record_id": 3 * n - 9, **row} for n, row in enumerate(register_rows)
        ],
        "publish_runs": list(_generate_runs()),
        "service_replies": replies(
            _LANDING_TIMES[0], dict(_generate_fetch_attempts(rng))
        ),
    }


def write(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _trees(rng: Random, count: int) -> list[dict]:
    trees = []
    for _ in range(count):
        tree_id = max(rng.randrange(-60, 120), 0)
        girth = rng.randrange(20, 300, 10)
        base_record = tree(
            str(tree_id),
            arrondissement=("NORD", "SUD", "EST")[tree_id % 3],
            idemplacement=f"{tree_id // 2 + rng.randrange(2) * (tree_id % 7 == 0):04d}",
            espece="campestre" if tree_id < 10 else f"species {tree_id % 70}",
            circonferenceencm=float(girth),
            hauteurenm=float(round(girth**0.5)),
            **offset_position(
                tree_id**1.3, tree_id % 11 * 3.7 + rng.choice((0, 0, 0.6))
            ),
        )
        overrides = {
            name: rng.choice(v)
            for name, v in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.1
        }
        candidates = [
            {**base_record, **overrides},
            dict.fromkeys(FLAT_COLUMNS),
            *trees[-1:],
        ]
        trees += rng.choices(candidates, [80, 2, 18][: len(candidates)])
    return trees


def _generate_source_records(rng: Random, count: int) -> list[dict]:
    overrides = [*_MISTYPED_FIELDS, *[{}] * 50]
    return [{**row, **rng.choice(overrides)} for row in _trees(rng, count)]


def _generate_fetch_attempts(rng: Random) -> Iterator[tuple[int, list[tuple]]]:
    for offset in range(0, 200, 20):
        failures = [(rng.choice(_INVALID_BODIES), rng.choice((200, 503, None)), 9)]
        yield offset, [
            *failures * rng.randrange(7),
            (_generate_source_records(rng, 20), 200, 9),
        ]


def _generate_pages(rng: Random) -> Iterator[dict]:
    for fetch_id in range(60):
        body = page_body(_generate_source_records(rng, rng.choice((0, 1, 7, 20, 25))))
        bodies = [body, body[:-1], body + "}", rng.choice(_INVALID_BODIES)]
        yield page(
            fetch_id,
            max(rng.randrange(-300, 900), 0),
            *rng.choices(bodies, [16, 1, 1, 4]),
            *rng.choices((200, 304, 400, 503, None), [16, 1, 1, 1, 1]),
            day=rng.choice((1, 3)),
        )
    yield page(60, 0, None, status=503, day=0)
    yield page(61, 0, [], day=2)


def _generate_messages(rng: Random) -> Iterator[dict]:
    for index, record in enumerate(_generate_source_records(rng, 800)):
        payloads = [record, to_json(record)[:-1], rng.choice(_INVALID_PAYLOADS)]
        minute = index // 4 * 2.5 - rng.choice((0, 0, 0, 0, 0.0001, 300))
        content = rng.choices(payloads, [40, 1, 3])[0]
        message_row = message(index // 2, content, minute, part=index % 2 * 5)
        yield from [message_row] * rng.choice((0, 1, 1, 1, 1, 2, 3))


def _files(rng: Random) -> Iterator[dict]:
    for index in range(40):
        text = csv_text(_trees(rng, rng.choice((0, 1, 12, 30))))
        yield make_landing_file(f"part-{index}.csv", text, day=-index % 9 * 5)
        if index % 7 == 0:
            yield make_landing_file(f"part-{index}-copy.csv", text, day=index % 3)
    valid_csv = csv_text([tree()])
    malformed_lines = [
        csv_line(flat(tree())[:4]),
        csv_line([*flat(tree()), "extra"]),
        "," * 16,
    ]
    text_by_path = {
        "_SUCCESS": "",
        ".part-0.csv.crc": "crc",
        "_temporary/0/part-0.csv": valid_csv,
        "part-1.csv.tmp": valid_csv,
        "part-empty.csv": "",
        "part-header.csv": HEADER,
        "part-longer-header.csv": HEADER + ",notes\n1",
        "part-reordered.csv": csv_text([tree()], FLAT_COLUMNS[::-1]),
        "part-misfits.csv": "\n\n".join([HEADER, *malformed_lines]),
        "part-numbers.csv": csv_text(
            tree(hauteurenm=text) for text in ("80 cm", "7,5", "")
        ),
        "part-open-quote.csv": valid_csv + '2,Arbre,"cut\noff',
    }
    yield from (make_landing_file(path, text) for path, text in text_by_path.items())


def _generate_runs() -> Iterator[dict]:
    hour = timedelta(hours=1)
    runs = [
        (_LANDING_TIMES[0] - 48 * hour, "failed"),
        (_LANDING_TIMES[0] - hour, "success"),
        (_LANDING_TIMES[0], "success"),
        (_LANDING_TIMES[2], "failed"),
        (_LANDING_TIMES[2] + hour, "success"),
        (_LANDING_TIMES[2] + hour, "success"),
        (_LANDING_TIMES[2] + 2 * hour, "failed"),
        (_LANDING_TIMES[2] + 30 * hour, "success"),
        (_LANDING_TIMES[5], "failed"),
        (_LANDING_TIMES[7] - hour, "success"),
    ]
    for run_id, (run_ts, state) in enumerate(runs):
        yield {"run_id": run_id, "run_ts": run_ts, "run_state": state}
