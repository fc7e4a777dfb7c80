"""Tests for the CLI and job working directories."""

from types import SimpleNamespace

import pytest

from tests.tables import (
    HEADER,
    as_line,
    make_commune_row,
    export_line,
    read_text,
    make_revision,
    write_files,
    write_tables,
)
from wattlas.__main__ import COMMANDS, main, discover_table_jobs
from wattlas.sources.storage import ensure_checkpoint_dir, new_work_dir


@pytest.fixture
def paths(spark, tmp_path):
    """Yield CLI paths with a small input of each type, then unset any newly added Spark configs."""
    rows = [
        make_commune_row(code, res_avg_mwh=4.0 + i) for i, code in enumerate("ABCD")
    ]
    revisions = [make_revision(1, 0, rows[0] | {"res_avg_mwh": 9.0})]
    data_dir = write_tables(
        tmp_path / "tables", commune_year=rows, commune_revisions=revisions
    )
    original_conf = spark.conf.getAll
    yield {
        "export": write_files(
            tmp_path / "export", {"a.csv": [HEADER, *map(export_line, rows)]}
        ),
        "prepared": write_files(
            tmp_path / "prepared", {"a.csv": [*map(as_line, rows), ""]}
        ),
        "data_dir": data_dir,
        "table": f"{data_dir}/commune_year.parquet",
        "register": f"{data_dir}/departments.parquet",
        "feed": f"{data_dir}/commune_revisions.*",
        **dict.fromkeys(
            ["output", "store", "quarantine", "findings"], f"{tmp_path}/out/"
        ),
    }
    for key in spark.conf.getAll.keys() - original_conf.keys():
        spark.conf.unset(key)


@pytest.mark.parametrize("command", [name for name in COMMANDS if name != "all"])
def test_every_command_writes_output(paths, tmp_path, command):
    _, arguments = COMMANDS[command]

    main([command, *[paths[name] for name in arguments.split()]])

    assert any((tmp_path / "out").rglob("part-*"))


def test_all_command_prints_both_reports(paths, tmp_path, capsys):
    main(["all", paths["export"], paths["output"]])

    sector, conso = (
        read_text(tmp_path / "out" / f"{x}-output-final") for x in ("sector", "conso")
    )
    assert sector == "Résidentiel\tDépartement 01 (4)\n"
    assert conso.startswith("Conso basse(>=5,<6MWh)\t\n\tTaux logements coll.")
    assert capsys.readouterr().out == sector + conso


def test_analyses_are_listed_and_run_by_name(spark, paths, capsys):
    main(["list"])
    main(["query", "rows_per_year", paths["data_dir"], paths["output"]])

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_table_jobs()
    )
    assert spark.read.parquet(paths["output"]).collect() == [(2016, 4)]


def test_work_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_work_dir(spark, "job")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
