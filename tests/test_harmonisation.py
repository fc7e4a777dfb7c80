"""Tests that export columns are resolved by header name, regardless of column order."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.tables import (
    HEADER,
    as_line,
    assert_same_rows,
    generate_edge_case_row,
    make_commune_row,
    damaged,
    export_line,
    make_line_rows,
    read_text,
    run_sql_definition,
    write_files,
    write_tables,
)
from wattlas.functions import skew
from wattlas.operators.sectors import run_sector_analysis
from wattlas.plans import harmonisation
from wattlas.schema import FIELDS, GEO_COLUMNS, HEADER_NAMES

HEADER_BY_COLUMN = dict(zip(FIELDS + GEO_COLUMNS, HEADER_NAMES)) | {
    "remark": 'Remarque; "libre"'
}


def make_export_lines(rows: list[dict], columns: list[str]) -> list[str]:
    """Return a header and data lines for ``columns``, which may include a free-text ``remark``."""
    return [
        as_line(HEADER_BY_COLUMN, columns),
        *(as_line(row | {"remark": "a;b"}, columns) for row in rows),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_kept_rows_match_basic_cleaning_for_standard_header(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines_df = spark.read.parquet(f"{data_dir}/export_lines.parquet")
    headers_df = lines_df.filter(
        F.col("line_text").endswith(HEADER) & (F.col("line_no") == 1)
    )

    audit_df = harmonisation.harmonise_export_files(spark, data_dir)

    cleaned_df = spark.createDataFrame(run_sql_definition("scan_raw_csv", data_dir))
    cleaned_df = (
        cleaned_df.join(headers_df, "file_name", "left_semi").select(*FIELDS).dropna()
    )
    assert_same_rows(
        audit_df.filter(F.col("outcome") == "kept").select(*FIELDS), cleaned_df
    )


@pytest.mark.parametrize("max_broadcast_rows", [200_000, 0])
def test_results_are_independent_of_column_order(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_LOOKUP_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    rows = [generate_edge_case_row(rng) for _ in range(80)]
    layouts = [
        FIELDS + GEO_COLUMNS,
        FIELDS,
        FIELDS[::-1],
        rng.sample(list(HEADER_BY_COLUMN), len(HEADER_BY_COLUMN)),
    ]
    layouts.append([*FIELDS[:10], FIELDS[11], FIELDS[10], *FIELDS[12:], *GEO_COLUMNS])
    files = {
        f"{i}.csv": make_export_lines(rows, columns)
        for i, columns in enumerate(layouts)
    }

    export_dir = write_files(tmp_path / "export", files)
    audit_rows = harmonisation.run_harmonisation(
        spark, export_dir, str(tmp_path / "out")
    ).collect()

    rows_by_file = [
        sorted(row[1:] for row in audit_rows if row.file_name == name) for name in files
    ]
    assert Counter(row[1] for row in rows_by_file[0]).keys() == {"kept", "incomplete"}
    assert [row[0] for row in rows_by_file[0]] == list(range(2, 82))
    assert all(file_rows == rows_by_file[0] for file_rows in rows_by_file)


def test_malformed_lines_in_nonstandard_layouts_match_sql(spark, tmp_path):
    rng, files = random.Random(1), {}
    for i in range(4):
        columns = rng.sample([*FIELDS, *["remark"] * i], len(FIELDS) + i)
        header, *lines = make_export_lines(
            [generate_edge_case_row(rng) for _ in range(150)], columns
        )
        files[f"{i}.csv"] = [
            "﻿" * (i % 2) + header,
            *(damaged(line, rng) for line in lines),
        ]
    files["short.csv"] = make_export_lines([make_commune_row()], FIELDS[1:])
    data_dir = write_tables(tmp_path, export_lines=make_line_rows(files))

    audit_table = harmonisation.harmonise_export_files(spark, data_dir).toArrow()

    assert set(audit_table["outcome"].to_pylist()) == {
        "bad_header",
        "rejected",
        "incomplete",
        "kept",
    }
    assert_same_rows(
        audit_table, run_sql_definition("harmonise_export_files", data_dir)
    )


def test_every_line_is_kept_or_quarantined_and_rerun_overwrites_output(spark, tmp_path):
    row = make_commune_row()
    output_dir = tmp_path / "out"
    line = export_line(row)
    incomplete_line = export_line(row | {"population": float("nan")})
    files = {
        "twice.csv": [
            f"{HEADER};Habitants",
            f"{line};secret",
            line,
            f'{line};"x',
            f"{incomplete_line};7",
        ],
        "renamed.csv": [HEADER.replace("Habitants", "habitants"), line, ""],
        "unclosed.csv": [f'{HEADER};"x', f"{line};x"],
        "only_header.csv": [HEADER],
        "empty.csv": [],
    }
    previous_export_dir = write_files(
        tmp_path / "earlier", {"a.csv": [HEADER, line, line, "x"]}
    )
    harmonisation.run_harmonisation(spark, previous_export_dir, str(output_dir))

    harmonisation.run_harmonisation(
        spark, write_files(tmp_path / "export", files), str(output_dir)
    )

    outcomes = [("renamed.csv", 2, "bad_header"), ("renamed.csv", 3, "bad_header")]
    outcomes += [("twice.csv", 3, "rejected"), ("twice.csv", 4, "rejected")]
    outcomes += [("twice.csv", 5, "incomplete"), ("unclosed.csv", 2, "bad_header")]
    assert sorted(spark.read.parquet(f"{output_dir}/quarantine").collect()) == [
        (name, line_no, outcome, files[name][line_no - 1])
        for name, line_no, outcome in outcomes
    ]
    assert read_text(output_dir / "clean") == f"{as_line(row)}\n"
    assert (
        run_sector_analysis(
            spark, f"{output_dir}/clean", f"{output_dir}/sectors", strict=True
        ).count()
        == 1
    )
