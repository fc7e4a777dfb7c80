"""Tests for validating, parsing and numbering the lines of input files."""

import gzip
import math
import random
import re
from collections import Counter

import pytest

from tests.tables import (
    HEADER,
    as_line,
    make_commune_row,
    export_line,
    make_line_rows,
    read_text,
    write_files,
    write_tables,
)
from wattlas.operators import sectors
from wattlas.plans import reports
from wattlas.schema import FIELDS, MEASURES
from wattlas.sources import delimited


def replace_field(line: str, name: str, text: str) -> str:
    fields = line.split(";")
    fields[FIELDS.index(name)] = text
    return ";".join(fields)


def reference_split_line(line: str) -> list[str] | None:
    """Split a line into fields character by character, or return None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ";":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def reference_parse_line(line: str, is_export: bool) -> tuple | None:
    """Parse a line into typed values, or return None if it is invalid."""
    fields = reference_split_line(line)
    if fields is None or (len(fields) != 43 if is_export else len(fields) < 41):
        return None
    values = []
    for name, text in zip(FIELDS + ["geo"] * 2 * is_export, fields):
        if text == "" or (text == "NaN" and name in MEASURES):
            if not is_export:
                return None
            values.append(None)
        elif name == "year":
            if not re.fullmatch("[0-9]{1,9}", text):
                return None
            values.append(int(text))
        elif name in MEASURES:
            try:
                values.append(float(text))
            except ValueError:
                return None
            if set(text) - set("0123456789+-.eE ") or math.isinf(values[-1]):
                return None
        else:
            values.append(text)
    return tuple(values)


def test_invalid_lines_report_rejection_reason(spark, tmp_path):
    valid = as_line(make_commune_row())
    # These lines are intentionally malformed.
    cases = [
        ("", "empty_line", None),
        (replace_field(valid, "commune_name", '"open'), "quoting", None),
        (replace_field(valid, "commune_name", '"closed" late'), "quoting", None),
        (valid.rpartition(";")[0], "field_count", None),
        (HEADER, "bad_number", "year"),
        (replace_field(valid, "year", "1234567890"), "bad_number", "year"),
        (replace_field(valid, "group_type", '""'), "empty_field", "group_type"),
        (replace_field(valid, "population", "1,5"), "bad_number", "population"),
        (replace_field(valid, "population", "NaN"), "bad_number", "population"),
        (replace_field(valid, "population", "1e999"), "bad_number", "population"),
        (replace_field(valid, "population", "9" * 400), "bad_number", "population"),
        (
            replace_field(replace_field(valid, "population", ""), "year", "x"),
            "bad_number",
            "year",
        ),
    ]
    lines = [line for line, _, _ in cases] + [valid, f"{valid};further;fields"]
    data_dir = write_tables(tmp_path, prepared_lines=make_line_rows({"a.csv": lines}))

    rejected = (
        delimited.validate_input_lines(spark, data_dir).orderBy("line_no").collect()
    )

    assert [(row.line_text, row.reason, row.column_name) for row in rejected] == cases


@pytest.mark.parametrize("is_export", [True, False])
def test_loading_matches_reference_parser(spark, tmp_path, is_export):
    # Fuzz one or two fields of each synthetic line.
    rng = random.Random(1)
    valid = (
        export_line(make_commune_row()) if is_export else as_line(make_commune_row())
    )
    tokens = [
        '"',
        '""',
        ";",
        " ",
        "\t",
        "\0",
        "\\",
        "é",
        "#",
        "a",
        "NaN",
        "\u0085",
        *"0159.e-+",
    ]
    lines = []
    for _ in range(20_000):
        fields = valid.split(";")
        for _ in range(rng.randint(1, 2)):
            fuzzed = "".join(
                rng.choices(rng.choice([tokens, tokens[:4]]), k=rng.randrange(6))
            )
            quoted = '"' + fuzzed.replace('"', '""') + '"'
            fields[rng.choice([0, 1, 1, 2, 9, 10, 40, -1])] = rng.choice(
                [fuzzed, quoted]
            )
        lines.append(";".join(fields))

    if is_export:
        data_dir = write_tables(
            tmp_path, export_lines=make_line_rows({"a.csv": [HEADER, *lines]})
        )
        loaded = delimited.scan_raw_csv(spark, data_dir)
    else:
        data_dir = write_tables(
            tmp_path, prepared_lines=make_line_rows({"a.csv": lines})
        )
        loaded = delimited.scan_clean_csv(spark, data_dir)

    expected = [row for line in lines if (row := reference_parse_line(line, is_export))]
    assert 2_000 < len(expected) < 18_000
    assert Counter(loaded.drop("file_name").collect()) == Counter(expected)
    if is_export:
        prepared = reports.prepare_dataset(spark, data_dir).collect()
        without_geometry = [row[: len(FIELDS)] for row in expected]
        assert Counter(prepared) == Counter(
            row for row in without_geometry if None not in row
        )


def test_long_quoted_geometry_parses_as_single_field(spark, tmp_path):
    geometry = '{"a": "b;c"}' * 50_000
    files = {
        "a.csv": [
            HEADER,
            export_line(make_commune_row(geo_shape=geometry, population=1e-5)),
        ]
    }
    export = write_files(tmp_path / "export", files)

    rows = delimited.load_export(spark, export, str(tmp_path / "rejected")).collect()

    assert [row.geo_shape for row in rows] == [geometry]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(delimited, "MAX_BROADCAST_SPLITS", max_broadcast)
    files = {
        "année 2014+.csv": [f"line {i}" if i % 7 else "" for i in range(3_000)],
        "small.csv": ["only"],
    }
    folder = write_files(tmp_path / "text", files)
    (tmp_path / "text" / "packed.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["packed.csv.gz"] = ["one", "two"]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    lines = delimited.read_lines(session, folder)

    expected = [
        (row["file_name"], row["line_no"], row["line_text"])
        for row in make_line_rows(files)
    ]
    assert lines.rdd.getNumPartitions() > 20
    assert sorted(
        map(tuple, delimited.materialize_with_line_numbers(lines).collect())
    ) == sorted(expected)


def test_only_first_export_line_is_treated_as_header(spark, tmp_path):
    first, second = (export_line(make_commune_row(code)) for code in ("01001", "2A004"))
    export = write_files(tmp_path / "export", {"a.csv": [first, HEADER, second]})
    quarantine = str(tmp_path / "rejected")

    rows = delimited.load_export(spark, export, quarantine).collect()

    assert [(row.file_name, row.commune_code) for row in rows] == [("a.csv", "2A004")]
    assert [row.line_no for row in spark.read.parquet(quarantine).collect()] == [2]


def test_strict_load_fails_on_any_rejected_line(spark, tmp_path):
    lines = make_line_rows({"a.csv": [as_line(make_commune_row()), ""]})
    data_dir = write_tables(tmp_path, prepared_lines=lines)

    assert delimited.scan_clean_csv(spark, data_dir).count() == 1
    with pytest.raises(delimited.RejectedLineError, match="a.csv .* empty_line"):
        delimited.scan_clean_csv(spark, data_dir, strict=True)


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    for year in "2017", "2018":
        write_files(tmp_path / "my exports" / year, {"export.csv": [HEADER, year]})

    def read_data_lines(path):
        lines = delimited.read_lines(spark, f"{tmp_path}/my exports{path}")
        return sorted(
            row
            for row in delimited.materialize_with_line_numbers(lines).collect()
            if row.line_no > 1
        )

    expected = [("2017/export.csv", 2, "2017"), ("2018/export.csv", 2, "2018")]
    assert (
        read_data_lines("")
        == read_data_lines("/")
        == read_data_lines("/*/*.csv")
        == expected
    )
    assert read_data_lines("/2017/export.csv") == [("export.csv", 2, "2017")]


def test_parquet_is_not_parsed_as_text_regardless_of_path_name(spark, tmp_path):
    lines = make_line_rows({"a.csv": [as_line(make_commune_row())]})
    table_dir = str(tmp_path / "lines")
    out = str(tmp_path / "out")
    spark.createDataFrame(lines).write.parquet(table_dir)

    sectors.run_sector_analysis(spark, f"{table_dir}/", out, input_format="parquet")
    with pytest.raises(Exception, match="is Parquet, not text"):
        sectors.run_sector_analysis(spark, table_dir, out)

    assert read_text(tmp_path / "out-final") == "Résidentiel\tDépartement 01 (1)\n"


def test_same_header_option_rejects_mismatched_headers(spark, tmp_path):
    line = export_line(make_commune_row())
    quarantine = str(tmp_path / "rejected")
    export = write_files(
        tmp_path / "in", {"a.csv": [HEADER, line], "b.csv": [f"\ufeff{HEADER}"]}
    )
    assert (
        delimited.load_export(spark, export, quarantine, same_header=True).count() == 1
    )

    names = HEADER.split(";")
    names[10], names[11] = names[11], names[10]
    write_files(tmp_path / "in", {"c.csv": [";".join(names), line]})

    with pytest.raises(ValueError, match="headers of a.csv and c.csv differ"):
        delimited.load_export(spark, export, quarantine, same_header=True)
    assert min(delimited.infer_types(spark, export).collect())[:5] == (
        0,
        "year",
        "bigint",
        0,
        2,
    )
