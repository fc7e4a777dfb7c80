"""Tests for header validation and curation. All input files and their defects are synthetic."""

import pytest

from tests.tables import (
    HEADER,
    assert_same_rows,
    make_commune_row,
    export_line,
    read_text,
    run_sql_definition,
    write_files,
    write_tables,
)
from wattlas.__main__ import main
from wattlas.functions import skew
from wattlas.operators.sectors import run_sector_analysis
from wattlas.plans.curation import curate_dataset, run_curation
from wattlas.sources.delimited import (
    HeaderMismatchError,
    check_export_headers,
    compare_headers,
)


@pytest.fixture
def register(tmp_path):
    department = {
        "department": "01",
        "department_name": "Côte-Bleue",
        "region_code": "R1",
        "region_name": "Nord",
    }
    return f"{write_tables(tmp_path / 'tables', departments=[department])}/departments.parquet"


def test_headers_are_compared_with_most_common_header(spark, tmp_path):
    files = {
        "a.csv": ["code;year;note", "x;2016;1.5", "code;year;note", "too;few"],
        "b.csv": ['﻿"year";code', "2016;7", "2017;"],
        "c.csv": ["year;code"],
        "d.csv": ['year;"code', "2016;7"],
    }

    comparison_df = compare_headers(spark, write_files(tmp_path, files))

    assert sorted(map(tuple, comparison_df.collect())) == [
        ("a.csv", 0, "code", "year", "moved", "string", 1),
        ("a.csv", 1, "year", "code", "moved", "bigint", 0),
        ("a.csv", 2, "note", None, "unknown", "double", 0),
        ("b.csv", 0, "year", "year", "same", "bigint", 0),
        ("b.csv", 1, "code", "code", "same", "double", 0),
        ("c.csv", 0, "year", "year", "same", "double", 0),
        ("c.csv", 1, "code", "code", "same", "double", 0),
        ("d.csv", 0, None, "year", "absent", None, None),
        ("d.csv", 1, None, "code", "absent", None, None),
    ]


def test_strict_header_check_reports_mismatched_file_and_column(spark, tmp_path):
    mismatched_dir = write_files(
        tmp_path / "mixed", {"a.csv": ["year;code"], "b.csv": ["year;Code"]}
    )
    matching_dir = write_files(
        tmp_path / "alike", {"a.csv": ["year;code"], "b.csv": ["year;code"]}
    )

    with pytest.raises(
        HeaderMismatchError, match="Column 1 of b.csv is unknown: found 'Code'"
    ):
        main(["check-headers", mismatched_dir, str(tmp_path / "findings"), "--strict"])
    main(["check-headers", matching_dir, str(tmp_path / "findings"), "--strict"])

    assert spark.read.parquet(str(tmp_path / "findings")).count() == 4


def test_every_line_is_kept_or_quarantined_unchanged(spark, tmp_path, register):
    rows = [
        make_commune_row("01001"),
        make_commune_row("001002", population=None),
        make_commune_row("1002", department="1 ", region_name=None),
        make_commune_row("01003", department="99"),
        make_commune_row("01004", surface_gt100_pct=50.0),
        make_commune_row("01004", res_avg_mwh=50.0),
    ]
    files = {
        "a.csv": [HEADER, *map(export_line, rows), "cut;off"],
        "b.csv": [HEADER, export_line(make_commune_row("1001", population=120.0))],
    }
    export_dir = write_files(tmp_path / "export", files)

    audit_df = run_curation(spark, export_dir, register, str(tmp_path / "out"))

    assert sorted(map(tuple, audit_df.collect())) == [
        ("a.csv", 2, "superseded", "01001", 2016, "01", False),
        ("a.csv", 3, "incomplete", "001002", 2016, "01", False),
        ("a.csv", 4, "kept", "001002", 2016, "01", True),
        ("a.csv", 5, "unknown_department", "01003", 2016, "99", False),
        ("a.csv", 6, "kept", "01004", 2016, "01", False),
        ("a.csv", 7, "inconsistent", "01004", 2016, "01", False),
        ("a.csv", 8, "rejected", None, None, None, False),
        ("b.csv", 2, "kept", "01001", 2016, "01", True),
    ]
    quarantined_rows = sorted(
        spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    )
    assert [(row.line_no, row.line_text) for row in quarantined_rows] == [
        (line_no, files["a.csv"][line_no - 1]) for line_no in (2, 3, 5, 7, 8)
    ]
    curated_rows = [
        line.split(";") for line in read_text(tmp_path / "out/curated").splitlines()
    ]
    assert sorted((row[2], row[7], row[8], row[24]) for row in curated_rows) == [
        ("001002", "01", "Nord", "100.0"),
        ("01001", "01", "Nord", "120.0"),
        ("01004", "01", "Nord", "100.0"),
    ]
    report = run_sector_analysis(
        spark, f"{tmp_path}/out/curated", f"{tmp_path}/sectors", True
    )
    assert [row.report for row in report.collect()] == ["Département 01 (3)"]


def test_curation_rerun_overwrites_curated_and_quarantine_output(
    spark, tmp_path, register
):
    first_dir = write_files(
        tmp_path / "first", {"a.csv": [HEADER, export_line(make_commune_row()), ""]}
    )
    second_dir = write_files(
        tmp_path / "second", {"a.csv": [HEADER, export_line(make_commune_row("2"))]}
    )

    for export_dir in first_dir, second_dir:
        main(["curate", export_dir, register, str(tmp_path / "out")])

    curated_lines = read_text(tmp_path / "out/curated").splitlines()
    assert [line.split(";")[2] for line in curated_lines] == ["2"]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 0


@pytest.mark.parametrize("job", [curate_dataset, check_export_headers])
def test_results_match_sql_without_broadcast_lookups(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_LOOKUP_ROWS", 0)

    assert_same_rows(
        job(spark, awkward_dir), run_sql_definition(job.__name__, awkward_dir)
    )
