"""End-to-end tests of the report jobs on text files, with hand-computed expected results."""

import contextlib
import traceback
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.tables import (
    HEADER,
    as_line,
    make_commune_row,
    export_line,
    read_text,
    write_files,
)
from wattlas.operators import bands, profiling, sectors
from wattlas.plans import reports
from wattlas.schema import BUILT_SHARES, SURFACE_SHARES
from wattlas.sources.delimited import RejectedLineError
from wattlas.sources.storage import published_together


def make_sector_row(department, res_avg=5.0, pro_avg=8.0, **sector_values):
    row = make_commune_row(
        department=department, res_avg_mwh=res_avg, pro_avg_mwh=pro_avg
    )
    for prefix, (total, sites) in sector_values.items():
        row |= {f"{prefix}_total_mwh": total, f"{prefix}_sites": sites}
    return row


def make_housing_row(
    code, year, sites, consumption, housing, surface_ord, age_ord, heating, population
):
    shares = dict.fromkeys(SURFACE_SHARES + BUILT_SHARES, 0.0)
    shares[SURFACE_SHARES[[0, 2, 5][surface_ord]]] = shares[
        BUILT_SHARES[3 * age_ord]
    ] = 100.0
    return make_commune_row(
        code,
        year,
        res_sites=sites,
        res_avg_mwh=consumption,
        collective_housing_pct=housing,
        electric_heating_pct=heating,
        population=population,
        **shares,
    )


SECTOR_ROWS = [
    make_sector_row("Ain", ind=(200, 2), ter=(400, 8)),
    make_sector_row("Ain", ind=(300, 2), ter=(100, 4)),
    make_sector_row("Ain", ind=(90, 1)),
    make_sector_row("Ain", ter=(60, 2)),
    make_sector_row("Ain", ter=(80, 2)),
    # Aube leads the tertiary sector with one row, because Ain is ranked only for industry.
    make_sector_row("Aube", ter=(50, 1)),
    make_sector_row("Cher", res_avg=9, pro_avg=9),
    # Positive consumption with zero sites gives an infinite per-site average.
    make_sector_row("Cher", agri=(3, 0), ind=(900, 1)),
    make_sector_row("Doubs", ind=(70, 1)),
    make_sector_row("Eure", res_avg=0, pro_avg=0),
]

HOUSING_ROWS = [
    make_housing_row("A", 2015, 10, 1, 90, 0, 0, 5, 900),
    make_housing_row("A", 2016, 30, 3, 80, 1, 0, 10, 1000),
    make_housing_row("B", 2016, 10, 3.999, 60, 1, 0, 20, 800),
    make_housing_row("C", 2016, 10, 4.5, 40, 1, 1, 30, 600),
    make_housing_row("D", 2015, 10, 6, 20, 2, 1, 40, 400),
    make_housing_row("D", 2016, 0, 99, 99, 0, 0, 99, 9999),
    make_housing_row("E", 2016, 10, 7, 10, 2, 1, 50, 300),
    make_housing_row("F", 2016, 10, 8, 5, 2, 2, 25, 200),
    make_housing_row("G", 2016, 10, 9, 0, 1, 0, 15, 100),
    make_housing_row("H", 2016, 0, 0, 0, 0, 0, 0, 50),
]


def write_export(folder, rows):
    return write_files(folder, {"export.csv": [HEADER, *map(export_line, rows)]})


def stop_run(*_, **__):
    raise InterruptedError


def test_preparation_preserves_text_and_overwrites_output(spark, tmp_path):
    valid_row = make_commune_row(
        "01001", commune_name=' Le "Pré"; Haut ', geo_shape=None
    )
    rows = [
        valid_row,
        valid_row,
        make_commune_row(population=None),
        make_commune_row(population=float("nan")),
    ]
    export_dir = write_export(tmp_path / "export", rows)

    for _ in range(2):
        clean_df = reports.run_preparation(spark, export_dir, str(tmp_path / "out"))

    assert read_text(tmp_path / "out" / "clean") == f"{as_line(valid_row)}\n" * 2
    assert [row.commune_name for row in clean_df.collect()] == [
        valid_row["commune_name"]
    ] * 2


def test_exploration_writes_all_tables(spark, tmp_path):
    rows = [make_commune_row(population=float(n)) for n in (1, 2, 3)]
    rows += [
        make_commune_row("Z", population=4.0, built_pre1919_pct=0.5),
        make_commune_row(population=None),
    ]
    output_dir = tmp_path / "out"

    overview_df = profiling.run_exploration(
        spark, write_export(tmp_path / "export", rows), str(output_dir)
    )

    metrics = {(row.section, row.item): row.value for row in overview_df.collect()}
    assert [metrics["rows", item] for item in ("raw", "clean", "zero_share")] == [
        5,
        4,
        1,
    ]
    statistics = {
        row[0]: row
        for row in spark.read.parquet(str(output_dir / "statistics")).collect()
    }
    assert statistics["population"][4:] == (1, 1.75, 2.5, 3.25, 4)
    assert spark.read.parquet(str(output_dir / "columns")).count() == 85
    assert (
        spark.read.parquet(str(output_dir / "zero_shares")).first().commune_code == "Z"
    )
    assert read_text(output_dir / "clean").splitlines() == [
        as_line(row) for row in rows[:4]
    ]


def test_sector_analysis_writes_counts_and_leaders_in_byte_order(spark, tmp_path):
    lines = [as_line(row) for row in reversed(SECTOR_ROWS)]
    input_dir = write_files(
        tmp_path / "input", {"a.csv": lines[:4], "b.csv": lines[4:]}
    )

    sectors.run_sector_analysis(spark, input_dir, str(tmp_path / "out"))

    count_lines = read_text(tmp_path / "out").splitlines()
    assert [line.split("\t")[0] for line in count_lines] == [
        "Ain",
        "Aube",
        "Cher",
        "Doubs",
        "Eure",
    ]
    assert count_lines[0] == (
        "Ain\tRésidentiel:0,Professionnel:0,Agriculture:0,Industrie:3,Tertiaire:2,Autres:0"
    )
    assert read_text(tmp_path / "out-final") == (
        "Industrie\tDépartement Ain (3)\n"
        "Résidentiel\tDépartement Cher (1)\n"
        "Tertiaire\tDépartement Aube (1)\n"
    )


def test_consumption_analysis_writes_summary_thresholds_and_profiles(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"a.csv": [as_line(row) for row in HOUSING_ROWS]}
    )

    profiles_df = bands.run_consumption_analysis(
        spark, input_dir, str(tmp_path / "out")
    )

    summary = sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    assert [row.commune_code for row in summary] == list("ABCDEFG")
    assert tuple(summary[0]) == ("A", 2, 2016, 2, 80, 1, 0, 10, 1000)
    assert read_text(tmp_path / "out-minmax") == (
        "conso\t2.0\t9.0\t3.999\t4.5\t6.0\n"
        "heating\t10.0\t50.0\t15.0\t20.0\t25.0\n"
        "housing\t0.0\t80.0\t5.0\t10.0\t20.0\n"
        "population\t100.0\t1000.0\t300.0\t600.0\n"
    )
    assert [row[:4] for row in sorted(profiles_df.collect())] == [
        (1, 1, "Conso basse(>=3.99,<4.5MWh)", 1),
        (2, 2, "Conso modérée(>=4.5,<6MWh)", 1),
        (3, 0, "Conso très basse(<3.99MWh)", 1),
        (4, 3, "Conso élevée(>=6MWh)", 4),
    ]
    assert read_text(tmp_path / "out-final").endswith(
        "\nConso élevée(>=6MWh)\t\n"
        "\tTaux logements coll. très bas(<5%)\n"
        "\tSurfaces larges(>=100m2)\n"
        "\tRésidences âge moyen(>1970, <=2010)\n"
        "\tTaux chauff. électr. élevé(>=25%)\n"
        "\tNb habitants bas(<300)\n"
    )


def test_strict_analysis_fails_before_overwriting_report(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"a.csv": [as_line(make_commune_row())]}
    )
    sectors.run_sector_analysis(spark, input_dir, str(tmp_path / "out"), strict=True)
    write_files(tmp_path / "input", {"b.csv": [as_line(make_commune_row()), HEADER]})

    with pytest.raises(RejectedLineError):
        sectors.run_sector_analysis(
            spark, input_dir, str(tmp_path / "out"), strict=True
        )

    assert read_text(tmp_path / "out-final") == "Résidentiel\tDépartement 01 (1)\n"


@pytest.mark.parametrize(
    "output", ["data", "data/input", "notes [1]", "notes [1]/todo.txt"]
)
def test_rejects_output_path_containing_other_data(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "data" / "input", {"part-0.csv": [as_line(make_commune_row())]}
    )
    write_files(tmp_path / "notes [1]", {"todo.txt": ["keep"]})
    paths_before = sorted(tmp_path.rglob("*"))

    with pytest.raises(ValueError, match="would replace"):
        sectors.run_sector_analysis(spark, input_dir, str(tmp_path / output))

    assert sorted(tmp_path.rglob("*")) == paths_before


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    export_dir = write_export(tmp_path / "export", HOUSING_ROWS)
    output_dir = str(tmp_path / "out")
    expected = sorted(reports.run_all(spark, export_dir, output_dir).collect())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "run_consumption_analysis", stop_run)
        reports.run_all(spark, export_dir, output_dir)
    with pytest.raises(RuntimeError, match="not finished"):
        reports.read_final_reports(spark, output_dir)

    monkeypatch.setattr(reports, "run_preparation", stop_run)
    monkeypatch.setattr(reports, "run_sector_analysis", stop_run)
    assert sorted(reports.run_all(spark, export_dir, output_dir).collect()) == expected


def test_interrupted_run_is_not_resumed_when_input_changes(
    spark, tmp_path, monkeypatch
):
    export_dir = write_export(tmp_path / "export", SECTOR_ROWS)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "run_consumption_analysis", stop_run)
        reports.run_all(spark, export_dir, output_dir)

    write_export(tmp_path / "export", [make_commune_row(department="2A")])
    entries = reports.run_all(spark, export_dir, output_dir).collect()

    assert [row.report for row in entries if row.analysis == "sector"] == [
        "Département 2A (1)"
    ]


def test_stage_outputs_stay_consistent_after_any_write_failure(
    spark, tmp_path, monkeypatch
):
    stage_outputs = [
        ["clean"],
        ["sector-output", "sector-output-final"],
        ["conso-output", "conso-output-minmax", "conso-output-final"],
    ]
    output_dir = tmp_path / "out"

    def list_part_files(folder):
        return set((output_dir / folder).glob("part-*"))

    reports.run_all(
        spark, write_export(tmp_path / "export", SECTOR_ROWS), str(output_dir)
    )
    old_files = {
        folder: list_part_files(folder)
        for folders in stage_outputs
        for folder in folders
    }
    export_dir = write_export(tmp_path / "export", HOUSING_ROWS)
    expected = sorted(
        reports.run_all(spark, export_dir, str(tmp_path / "first")).collect()
    )

    # Fail each write once, identifying it by its call stack.
    failed_stacks = set()

    def fail_first_attempt(write):
        def write_or_fail(writer, path):
            write(writer, path)
            call_stack = tuple(
                (frame.filename, frame.lineno) for frame in traceback.extract_stack()
            )
            if call_stack not in failed_stacks:
                failed_stacks.add(call_stack)
                raise InterruptedError

        return write_or_fail

    for method in "csv", "json", "parquet", "text":
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            fail_first_attempt(getattr(DataFrameWriter, method)),
        )
    entries_df = None
    while entries_df is None:
        with contextlib.suppress(InterruptedError):
            entries_df = reports.run_all(spark, export_dir, str(output_dir))
        for folders in stage_outputs:
            assert all(map(list_part_files, folders))
            assert (
                len(
                    {list_part_files(folder) == old_files[folder] for folder in folders}
                )
                == 1
            )

    assert len(failed_stacks) == 14
    assert sorted(entries_df.collect()) == expected


def test_failed_move_rolls_back_to_previous_outputs(spark, tmp_path):
    outputs = [write_files(tmp_path / name, {"part-0": ["old"]}) for name in "ab"]

    with pytest.raises(Exception, match="_staging"):
        with published_together(spark, str(tmp_path / "input"), outputs) as (
            first_staging_dir,
            _,
        ):
            write_files(Path(first_staging_dir), {"part-0": ["new"]})

    assert [read_text(tmp_path / name) for name in "ab"] == ["old\n", "old\n"]


def test_quarantined_text_lines_include_line_numbers(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "input", {"a.csv": [as_line(make_commune_row()), "", "x"]}
    )

    for job in sectors.run_sector_analysis, bands.run_consumption_analysis:
        job(spark, input_dir, str(tmp_path / job.__name__))
        rejected_df = spark.read.parquet(str(tmp_path / f"{job.__name__}-rejected"))
        assert sorted(row[:2] for row in rejected_df.collect()) == [
            ("a.csv", 2),
            ("a.csv", 3),
        ]
