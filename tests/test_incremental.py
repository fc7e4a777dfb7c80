"""Stored tables and streams give the same results across batch splits, replays and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.tables import (
    assert_same_rows,
    make_commune_row,
    make_revision,
    run_sql_definition,
    write_files,
    write_tables,
)
from wattlas.functions import skew
from wattlas.operators import bands
from wattlas.plans import stored_tables
from wattlas.schema import FIELDS, PREPARED_SCHEMA
from wattlas.sources import delimited
from wattlas.sources.storage import list_committed_versions
from wattlas.streaming import deliveries, revisions


@pytest.fixture
def export(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/commune_year.parquet")


@pytest.fixture
def loads(spark, awkward_dir):
    """Return three overlapping revision batches, out of publication order."""
    feed = spark.read.parquet(f"{awkward_dir}/commune_revisions.parquet")
    bucket = F.col("revision_id") % 3
    return [
        feed.filter(bucket == 2),
        feed.filter(bucket != 1),
        feed.filter(bucket == 1),
    ]


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test with defaults, then with key listing and broadcasts off and snapshots forced."""
    if request.param == "large":
        monkeypatch.setattr(skew, "MAX_BROADCAST_LOOKUP_ROWS", 0)
        monkeypatch.setattr(stored_tables, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(stored_tables, "MAX_LISTED_COMMUNES", 0)
        monkeypatch.setattr(stored_tables, "SNAPSHOT_EVERY", 1)


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Inject a failure after the next Parquet write to a path with the given suffix."""

    def inject_failure(suffix: str) -> None:
        original_write = DataFrameWriter.parquet

        def write_then_fail(writer, path):
            original_write(writer, path)
            if path.endswith(suffix):
                monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
                raise InterruptedError

        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)

    return inject_failure


def simulate_arrivals(data_dir, table_name, folder, num_batches=3):
    """Write a table's shuffled rows to a folder in batches, yielding the index after each write."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(2).sample(range(table.num_rows), table.num_rows)
    folder.mkdir()
    for batch in range(num_batches):
        pq.write_table(
            table.take(indices[batch::num_batches]), folder / f"{batch}.parquet"
        )
        yield batch


def table_to_text_files(data_dir, table_name):
    files = {}
    for line in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist():
        files.setdefault(line["file_name"], []).append(line["line_text"])
    return files


def test_merge_writes_only_changed_rows_and_recovers_from_partial_write(
    spark, tmp_path
):
    rows = [
        make_commune_row("A", 2015),
        make_commune_row("A", 2016),
        make_commune_row("B", 2016),
    ]
    feed = [make_revision(1, 5, rows[1], withdrawn=True), make_revision(2, 4, rows[1])]
    data_dir = write_tables(
        tmp_path / "data", commune_year=rows, commune_revisions=feed
    )
    export = spark.read.parquet(f"{data_dir}/commune_year.parquet")
    feed = spark.read.parquet(f"{data_dir}/commune_revisions.parquet")
    table_dir = tmp_path / "table"

    def merge_and_get_years(revision_id):
        batch_df = feed.filter(F.col("revision_id") == revision_id)
        merged_df = stored_tables.load_revisions(export, batch_df, str(table_dir))
        return sorted(
            row.year for row in merged_df.collect() if row.commune_code == "A"
        )

    assert merge_and_get_years(0) == [2015, 2016]
    # Simulate the truncated file left by a merge that was killed mid-write.
    write_files(table_dir / "version=1", {"part-0.parquet": ["cut off"]})
    assert merge_and_get_years(0) == [2015, 2016]
    assert merge_and_get_years(1) == [2015]
    latest_dir = (
        table_dir / f"version={list_committed_versions(spark, str(table_dir))[-1]}"
    )
    assert spark.read.parquet(str(latest_dir)).select(*stored_tables.KEY).collect() == [
        ("A", 2016)
    ]
    assert merge_and_get_years(2) == [2015]


def test_each_year_is_loaded_exactly_once(
    awkward_dir, export, tmp_path, stop_after_writing
):
    stop_after_writing("summary/loaded_year=2013")
    with pytest.raises(InterruptedError):
        stored_tables.load_years(export, str(tmp_path))

    for _ in range(2):
        thresholds = stored_tables.load_years(export, str(tmp_path))

    assert_same_rows(
        thresholds, run_sql_definition("append_year_to_summary", awkward_dir)
    )
    with pytest.raises(ValueError, match="Cannot load 2014"):
        stored_tables.load_years(export.withColumn("year", F.lit(2014)), str(tmp_path))


def test_stored_summary_is_cumulative_and_rejects_late_rows(spark, tmp_path):
    readings = [("A", 2015, 1e35), ("A", 2016, -1e35), ("A", 2016, 6)]
    readings += [("B", 2015, 1), ("C", 2015, 2)]
    rows = [
        make_commune_row(code, year, res_avg_mwh=conso)
        for code, year, conso in readings
    ]
    rows = spark.read.parquet(
        f"{write_tables(tmp_path, commune_year=rows)}/commune_year.parquet"
    )
    on_time_df = rows.filter(F.col("commune_code") != "C")
    store = str(tmp_path / "store")
    stored_tables.load_years(on_time_df.filter(F.col("year") == 2015), store)

    with pytest.raises(ValueError, match="Cannot load 2015"):
        stored_tables.load_years(rows, store)
    stored_tables.load_years(on_time_df, store)

    for year in 2015, 2016:
        expected = bands.summarise_communes(on_time_df.filter(F.col("year") <= year))
        assert_same_rows(
            stored_tables.read_yearly_summary(spark, store, year), expected
        )
    assert min(stored_tables.read_yearly_summary(spark, store).collect())[:4] == (
        "A",
        3,
        2016,
        2,
    )


def test_export_files_are_cleaned_exactly_once(
    spark, awkward_dir, tmp_path, stop_after_writing
):
    out = str(tmp_path / "out")
    for batch, (name, lines) in enumerate(
        table_to_text_files(awkward_dir, "export_lines").items()
    ):
        folder = write_files(tmp_path / "export", {name: lines})
        stop_after_writing(f"ledger/batch={batch}")
        with pytest.raises(StreamingQueryException):
            deliveries.start_preparation(spark, folder, out).awaitTermination()
        deliveries.start_preparation(spark, folder, out).awaitTermination()

    ledger = spark.read.parquet(f"{out}/ledger").drop("batch")
    assert_same_rows(ledger, run_sql_definition("stream_prepare_dataset", awkward_dir))
    clean = delimited.parse_lines(
        delimited.read_lines(spark, f"{out}/clean"), PREPARED_SCHEMA
    )
    assert_same_rows(
        clean.select(*FIELDS), run_sql_definition("prepare_dataset", awkward_dir)
    )
    rejected = delimited.validate_input_lines(spark, awkward_dir).filter(
        F.col("source") == "export"
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/rejected").drop("batch"), rejected.drop("source")
    )


def test_standings_count_each_file_once(
    spark, awkward_dir, tmp_path, stop_after_writing
):
    out = str(tmp_path / "out")
    for batch, (name, lines) in enumerate(
        table_to_text_files(awkward_dir, "prepared_lines").items()
    ):
        folder = write_files(tmp_path / "input", {name: lines})
        stop_after_writing(f"standings/batch={batch}")
        with pytest.raises(StreamingQueryException):
            deliveries.start_sector_standings(spark, folder, out).awaitTermination()
        deliveries.start_sector_standings(spark, folder, out).awaitTermination()

    standings = spark.read.parquet(f"{out}/standings/batch={batch}").drop("counts")
    assert_same_rows(
        standings, run_sql_definition("stream_sector_leaders", awkward_dir)
    )


def test_redelivered_revision_does_not_duplicate_alerts(
    spark, awkward_dir, export, tmp_path
):
    feed = tmp_path / "feed"
    store = str(tmp_path / "store")
    for _ in simulate_arrivals(awkward_dir, "commune_revisions", feed):
        revisions.start_band_alerts(export, str(feed), store).awaitTermination()
        # Restarting with a different export must not change the published bands.
        export = export.limit(10)

    alerts = spark.read.parquet(f"{store}/alerts").drop("batch")
    assert_same_rows(alerts, run_sql_definition("stream_band_revisions", awkward_dir))


def test_weekly_activity_is_exact_across_restarts(
    spark, awkward_dir, tmp_path, stop_after_writing
):
    feed = tmp_path / "feed"
    store = str(tmp_path / "store")
    for batch in simulate_arrivals(awkward_dir, "commune_revisions", feed):
        stop_after_writing("seen" if batch % 2 else f"weekly/batch={batch}")
        with pytest.raises(StreamingQueryException):
            revisions.start_revision_activity(
                spark, str(feed), store
            ).awaitTermination()
        revisions.start_revision_activity(spark, str(feed), store).awaitTermination()

    weekly = revisions.read_revision_activity(spark, store)
    assert_same_rows(
        weekly, run_sql_definition("stream_revision_activity", awkward_dir)
    )


def test_late_duplicate_counts_once_and_batch_writes_only_affected_weeks(
    spark, tmp_path
):
    first, second, third = (
        make_revision(week, 7 * week, make_commune_row()) for week in (0, 5, 9)
    )
    feed = f"{tmp_path}/load*/commune_revisions.parquet"
    store = str(tmp_path / "store")
    for batch, batch_rows in enumerate([[first], [second], [first, third]]):
        write_tables(tmp_path / f"load{batch}", commune_revisions=batch_rows)
        query = revisions.start_revision_activity(spark, feed, store)
        query.awaitTermination()

    weekly = revisions.read_revision_activity(spark, store)
    assert [row.revisions for row in weekly.collect()] == [1, 1, 1]
    assert spark.read.parquet(f"{store}/weekly/batch=2").count() == 1
    assert len(list((tmp_path / "store" / "seen").glob("week=*/batch=*"))) == 3
    assert query.lastProgress.stateOperators == []
