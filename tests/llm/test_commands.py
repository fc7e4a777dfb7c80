"""Tests for the CLI that runs jobs on input tables and writes to an output directory."""

import pytest

from wattlas.llm.__main__ import COMMANDS, main


def test_archive_and_unarchive_round_trip(spark, sample_dir, tmp_path):
    pages_path = f"{sample_dir}/pages.parquet"

    main(["archive", pages_path, f"{tmp_path}/archives"])
    main(["unarchive", f"{tmp_path}/archives", f"{tmp_path}/payloads"])

    actual = spark.read.parquet(f"{tmp_path}/payloads").collect()
    expected = spark.read.parquet(pages_path).collect()
    assert sorted(
        (row.page_id, row.url, row.payload.decode()) for row in actual
    ) == sorted(expected)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_describes_inputs(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])

    assert COMMANDS[command][0] in capsys.readouterr().out
