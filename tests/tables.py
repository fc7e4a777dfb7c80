"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wattlas.definitions import build_sql_definition
from wattlas.schema import (
    BUILT_SHARES,
    EXPORT_SCHEMA,
    FIELDS,
    GEO_COLUMNS,
    HEADER_NAMES,
    LINE_SCHEMA,
    MEASURES,
    REVISION_SCHEMA,
    SECTORS,
    SURFACE_SHARES,
)

TABLE_SCHEMAS = {
    "commune_year": to_arrow_schema(EXPORT_SCHEMA),
    "export_lines": to_arrow_schema(LINE_SCHEMA).insert(
        0, pa.field("line_id", pa.int64())
    ),
    "prepared_lines": to_arrow_schema(LINE_SCHEMA).insert(
        0, pa.field("line_id", pa.int64())
    ),
    "commune_revisions": to_arrow_schema(REVISION_SCHEMA),
    "commune_mergers": pa.schema(
        {"old_code": pa.string(), "new_code": pa.string(), "effective_year": pa.int32()}
    ),
    "departments": pa.schema(
        dict.fromkeys(
            ["department", "department_name", "region_code", "region_name"], pa.string()
        )
    ),
}

HEADER = ";".join(HEADER_NAMES)
MONDAY = datetime(2020, 1, 6, tzinfo=timezone.utc)


def make_commune_row(code: str = "01001", year: int = 2016, **overrides) -> dict:
    """Build a complete, valid row that defaults to residential consumption only."""
    row = dict.fromkeys(MEASURES, 0.0) | dict.fromkeys(GEO_COLUMNS)
    row |= {
        "year": year,
        "commune_name": "Villeneuve",
        "commune_code": code,
        "group_name": "Pays du Lac",
        "group_code": "G1",
        "group_type": "rural",
        "department_name": "Côte-Bleue",
        "department": "01",
        "region_name": "Nord",
        "region_code": "R1",
        "res_sites": 10.0,
        "res_total_mwh": 50.0,
        "res_avg_mwh": 5.0,
        "population": 100.0,
        "surface_gt100_pct": 100.0,
        "built_pre1919_pct": 100.0,
    }
    return row | overrides


def make_revision(
    revision_id: int, day: float, row: dict, withdrawn=False, hours_late=0.0
) -> dict:
    """Build a revision published ``day`` days after ``MONDAY``."""
    published_at = MONDAY + timedelta(days=day)
    return {
        "revision_id": revision_id,
        "published_at": published_at,
        "received_at": published_at + timedelta(hours=hours_late),
        "withdrawn": withdrawn,
        **{name: row[name] for name in FIELDS},
    }


def make_square_geometry(x: int, y: int) -> str:
    """Return a GeoJSON unit square that shares an edge with each of its four grid neighbours."""
    ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
    return f'{{"type": "Polygon", "coordinates": [{ring}]}}'


def as_line(row: dict, columns: list[str] = FIELDS) -> str:
    """Serialise a row as a prepared CSV line, or as an export line if given all 43 columns."""
    fields = []
    for value in (row[name] for name in columns):
        text = "" if value is None else "NaN" if value != value else str(value)
        fields.append(
            '"' + text.replace('"', '""') + '"' if {";", '"'} & set(text) else text
        )
    return ";".join(fields)


def export_line(row: dict) -> str:
    """Serialise a row as an export line, including the geometry columns."""
    return as_line(row, FIELDS + GEO_COLUMNS)


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Convert a mapping of file names to lines into line table rows."""
    records = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        dict(zip(TABLE_SCHEMAS["export_lines"].names, (i, *r)))
        for i, r in enumerate(records)
    ]


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write the given text files to ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_text(folder: Path) -> str:
    """Read and concatenate the part files of a text output in path order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(folder.rglob("part-*"))
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_row(rng: random.Random) -> dict:
    """Generate a random row from low-cardinality values so that ties are common.

    The data is skewed: one commune accounts for about a third of all rows.
    """
    index = 0 if rng.random() < 1 / 3 else rng.randrange(120)
    code = {1: "", 2: "\U0001f600", 3: "Ａ", 4: "00005 "}.get(index, f"{index:05}")
    departments = ["01", "01", "01", "1", "01 ", "2A", "2a", "99", "a\tb", ""]
    row = make_commune_row(
        code,
        rng.choice([2011, 2012, 2013, 2015, 2016] if rng.random() < 0.98 else [20140]),
        commune_name=rng.choice(
            ["Ville", " Ville ", 'La "Ville"; Haute', '"', "\\", "#"]
        ),
        group_code=f"G{index % 7}",
        department=(
            departments[index % 10] if rng.random() < 0.9 else rng.choice(departments)
        ),
        department_name=rng.choice(
            ["Côte-Bleue", " CÔTE-BLEUE", "Côte-Bleue", "Cote-Bleue"]
        ),
        region_code=rng.choice(["R1", "R2"]),
        res_avg_mwh=(
            rng.choice([0.0, -1.239, 0.29, 4.999]) if index % 9 == 0 else index % 31 / 4
        ),
        pro_avg_mwh=rng.choice([0.0, 4.0, 7.5]),
        population=rng.choice([-5.0, 0.0, 100.0, 1200.0, 1e7]),
        collective_housing_pct=rng.choice([0.0, 0.0, -0.0, 12.5, 104.0]),
        main_residence_pct=80.0,
        electric_heating_pct=rng.choice([10.0, 20.0, 30.0, 40.0, 50.0]),
    )
    for prefix in SECTORS:
        row[f"{prefix}_sites"] = rng.choice([0.0, 1.0, 2.0, 4.0, 8.0, 16.0])
        row[f"{prefix}_total_mwh"] = rng.choice([0.0, 0.0, 0.0, -3.0, 8.0, 30.0, 64.5])
    for share_columns in SURFACE_SHARES, BUILT_SHARES:
        values = rng.choice(
            [[], [100.0], [50.0, 50.0], [40.0, 40.005, 19.995], [0.5], [98.5]]
        )
        padded = values + [0.0] * (len(share_columns) - len(values))
        row.update(zip(share_columns, rng.sample(padded, len(share_columns))))

    # A quarter of the communes also use one of two adjacent placeholder geometries.
    geometry = make_square_geometry(index % 12, index // 12)
    placeholder = make_square_geometry(index % 8 // 4, 0)
    invalid_shapes = [
        None,
        "",
        geometry[:-1],
        geometry + " x",
        geometry.replace("Polygon", "MultiLineString"),
    ]
    valid_shapes = [geometry, placeholder] if index % 4 == 0 else [geometry]
    row["geo_shape"] = rng.choice(
        invalid_shapes if rng.random() < 0.3 else valid_shapes
    )
    if rng.random() < 0.15:
        row[rng.choice(FIELDS)] = None
    if rng.random() < 0.1:
        row[rng.choice([*MEASURES, "electric_heating_pct", "res_total_mwh"] * 2)] = (
            math.nan
        )
    return row


def damaged(line: str, rng: random.Random) -> str:
    """Corrupt a line with 20% probability to simulate malformed source data."""
    if rng.random() < 0.8:
        return line
    fields = line.split(";")
    edge_values = ["", '""', " ", "1,5", "1e999", "Inf", "1d", 'a"b']
    edge_values += [" 7 ", "+.5e1", "5.", '"3"', "007"]
    fields[rng.choice([0, 2, -3, -4, rng.randrange(len(fields))])] = rng.choice(
        edge_values
    )
    truncated = line[: rng.randrange(len(line))]
    return rng.choice(
        [";".join(fields)] * 6 + ["", HEADER, truncated, f"{line};x", f'{line};"x']
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write deterministic tables that exercise the rules for ties, missing values and bad input."""
    rng = random.Random(seed)
    rows = [generate_edge_case_row(rng) for _ in range(900)]
    rows += rng.sample(rows, 60)

    export_lines = [
        damaged(export_line(generate_edge_case_row(rng)), rng) for _ in range(500)
    ]
    prepared_lines = [
        damaged(as_line(generate_edge_case_row(rng)), rng) for _ in range(500)
    ]
    export_files = {
        "a.csv": [f"﻿{HEADER}", *export_lines[:400]],
        "without header.csv": export_lines[400:],
        "only_header.csv": [HEADER],
    }

    revisions = [
        make_revision(
            revision_id,
            rng.choice([-1e-6, 0, 1, 6.99, 7, 30]),
            (
                rng.choice(rows)
                if rng.random() < 0.5
                else generate_edge_case_row(rng) | {"year": 2019}
            ),
            withdrawn=rng.random() < 0.25,
            hours_late=rng.choice([0, 24, 24.0001, 500]),
        )
        for revision_id in rng.sample(range(1000), 300)
    ]

    codes = [f"{i:05}" for i in range(120)]
    mergers = [(old, new, 1990) for old, new in zip(codes[:40], codes[1:])]
    mergers += [
        (
            rng.choice(codes[45:]),
            rng.choice([None, *codes[30:]]),
            rng.choice([None, -1, 2000]),
        )
        for _ in range(90)
    ]
    mergers += [
        ("x", "y", 1),
        ("y", "x", 1),
        ("00044", "x", 2020),
        ("00043", "00043", 2020),
    ]

    departments = [("01", "Côte-Bleue", "R1", "Nord"), ("2A", "Île", "R2", "Sud")]
    return write_tables(
        folder,
        commune_year=rows,
        export_lines=make_line_rows(export_files),
        prepared_lines=make_line_rows(
            {"a.csv": prepared_lines[:100], "b.csv": prepared_lines[100:]}
        ),
        commune_revisions=revisions + rng.sample(revisions, 30),
        commune_mergers=[
            dict(zip(TABLE_SCHEMAS["commune_mergers"].names, m)) for m in mergers
        ],
        departments=[
            dict(zip(TABLE_SCHEMAS["departments"].names, d)) for d in departments
        ],
    )


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    def sort_rows(table: pa.Table) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [
                f"{v + 0.0:.6g}" if isinstance(v, float) else "" for v in row
            ]

        return sorted(zip(*table.to_pydict().values()), key=sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
