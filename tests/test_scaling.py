"""Data skew and scalability tests. Skew is measured with AQE and automatic broadcasts disabled."""

import math
import random
import sys
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.event_log import recorded_work
from tests.tables import (
    HEADER,
    make_commune_row,
    export_line,
    make_revision,
    make_square_geometry,
    write_files,
    write_tables,
)
from wattlas.functions import exact_sums, graph, skew
from wattlas.operators import bands, geography, profiling, quality, similarity, steps
from wattlas.plans import harmonisation, reports, stored_tables
from wattlas.sources import buckets
from wattlas.streaming import revisions

N_ROWS = 6000


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed tables: one commune, geometry, point and successor each cover a third or more."""
    rng = random.Random(0)
    rows = []
    for i in range(N_ROWS // 3):
        rates = {
            "collective_housing_pct": rng.random(),
            "electric_heating_pct": rng.random(),
        }
        rows.append(make_commune_row("hot", population=i))
        rows.append(
            make_commune_row(f"copy{i}", geo_shape=make_square_geometry(-5, -5))
        )
        rows.append(
            make_commune_row(
                f"own{i}", geo_shape=make_square_geometry(i % 50, i // 50), **rates
            )
        )
    successors = ["hub" if i % 2 else f"new{i}" for i in range(N_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        commune_year=rows,
        commune_revisions=[make_revision(i, i % 9, row) for i, row in enumerate(rows)],
        commune_mergers=[
            {"old_code": str(i), "new_code": new} for i, new in enumerate(successors)
        ],
    )


def assert_no_task_skew(metrics):
    large_stages = [
        task_rows
        for task_rows in metrics.rows_shuffled.values()
        if sum(task_rows) >= N_ROWS / 2
    ]
    assert large_stages
    assert max(max(task_rows) / sum(task_rows) for task_rows in large_stages) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join_without_skew(plain, tmp_path, how):
    id_col = F.col("id")
    join_key = F.when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    skewed_df = plain.range(N_ROWS).withColumn("key", join_key)
    lookup_df = plain.range(0, N_ROWS, 2).select(
        id_col.cast("int").alias("key"), -id_col
    )

    with recorded_work(plain, tmp_path / "log") as metrics:
        joined_rows = skew.salted_join(
            skewed_df, lookup_df, ["key"], ["id"], how
        ).collect()

    assert sorted(joined_rows, key=str) == sorted(
        skewed_df.join(lookup_df, "key", how).collect(), key=str
    )
    assert_no_task_skew(metrics)


@pytest.mark.parametrize(
    "job",
    [
        geography.neighbour_consumption_gap,
        geography.consumption_zones,
        geography.resolve_commune_successors,
        quality.repeated_commune_years,
        similarity.similar_communes,
        similarity.unusual_row_scores,
        stored_tables.revision_history,
    ],
)
def test_hot_keys_do_not_cause_task_skew(plain, hot_dir, tmp_path, monkeypatch, job):
    for module in skew, similarity:
        monkeypatch.setattr(module, "MAX_BROADCAST_LOOKUP_ROWS", 0)
    monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", 0)

    with recorded_work(plain, tmp_path / "log") as metrics:
        job(plain, hot_dir).write.format("noop").mode("append").save()

    assert_no_task_skew(metrics)


def test_shuffle_scales_linearly_with_shared_placeholder_geometry(spark, tmp_path):
    shuffled_row_counts = []
    for n in 450, 1800:
        # Each group of nine communes shares a geometry, and every commune also has the placeholder.
        shapes = [
            (i, shape)
            for i in range(n)
            for shape in (
                make_square_geometry(i // 9 * 2, 0),
                make_square_geometry(0, 9),
            )
        ]
        rows = [make_commune_row(str(i), geo_shape=shape) for i, shape in shapes]
        data_dir = write_tables(tmp_path / str(n), commune_year=rows)
        with recorded_work(spark, tmp_path / f"log-{n}") as metrics:
            gaps = geography.neighbour_consumption_gap(spark, data_dir).collect()
        assert {row[2:] for row in gaps} == {(n - 1, 5, 1)}
        shuffled_row_counts.append(sum(map(sum, metrics.rows_shuffled.values())))

    assert shuffled_row_counts[1] < 4.2 * shuffled_row_counts[0]


def test_connected_components_handles_long_paths_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_EDGES_PER_TASK", 40)
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(1000, leaf) for leaf in range(1001, 1400)]]
    edges += [(-1, -2), (-3, -3)]

    labels_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )

    components_df = labels_df.groupBy("label").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert sorted(row[1:] for row in components_df.collect()) == [
        (-2, -1, 2),
        (0, 199, 200),
        (1000, 1399, 400),
    ]


def test_exact_sums_match_rational_arithmetic(spark):
    rng = random.Random(2)
    groups = {}
    for group in range(200):
        large_values = [
            rng.uniform(-1, 1) * 10.0 ** rng.choice([9, 10, 18, 35, 300])
            for _ in range(4)
        ]
        groups[group] = [
            *large_values,
            *(-value for value in large_values[group % 3 :]),
            rng.randrange(99) / 8,
        ]
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "name int, value double")

    df = df.withColumn("parts", exact_sums.to_exact_parts(F.col("value"), 9))
    total = exact_sums.exact_sum_to_double(exact_sums.exact_sum("parts"), 9)
    actual = dict(df.groupBy("name").agg(total).collect())

    expected = {
        group: float(sum(map(Fraction, values))) for group, values in groups.items()
    }
    assert actual == pytest.approx(expected, rel=1e-14)


def test_no_precision_loss_at_limb_boundaries(spark):
    boundaries = [
        2.0 ** (32 * limb + offset) for limb in range(1, 32) for offset in (-1, 0, 1)
    ]
    values = [
        math.nextafter(boundary, towards)
        for boundary in boundaries
        for towards in (0, boundary, math.inf)
    ]
    values += [sys.float_info.max, -sys.float_info.max]
    df = spark.createDataFrame([(value,) for value in values], "value double")

    rows = df.select(
        "value", exact_sums.to_exact_parts(F.col("value"), 9)["high"]
    ).collect()

    for value, limbs in rows:
        high_part = sum(limb << 32 * index for index, limb in enumerate(limbs or [], 1))
        assert high_part == Fraction(value) - Fraction(math.fmod(value, 2**32))


@pytest.mark.parametrize("job", [bands.commune_summary, steps.commune_mean_consumption])
def test_summary_scans_input_once_with_nan_and_extreme_values(spark, tmp_path, job):
    readings = [
        ("A", 1e300),
        ("A", 3.0),
        ("A", -1e300),
        ("B", math.nan),
        ("B", 2.0**70),
    ]
    readings += [(str(i), 0.1) for i in range(500)]
    rows = [
        make_commune_row(code, res_avg_mwh=consumption)
        for code, consumption in readings
    ]
    # Spark omits Parquet statistics for a column containing NaN, so no scan can be skipped.
    df = spark.read.parquet(
        f"{write_tables(tmp_path, commune_year=rows)}/commune_year.parquet"
    )
    df.write.parquet(f"{tmp_path}/rewritten/commune_year.parquet")

    with recorded_work(spark, tmp_path / "log") as metrics:
        result_rows = job(spark, f"{tmp_path}/rewritten").collect()

    summary = {row.commune_code: row.conso for row in result_rows}
    assert metrics.rows_read == len(rows)
    assert (summary["A"], summary["B"], summary["0"]) == (1, 2.0**70, 0.1)


@pytest.mark.parametrize(
    "job", [reports.run_preparation, harmonisation.run_harmonisation]
)
def test_bytes_written_do_not_grow_with_geometry_size(spark, tmp_path, job):
    rng, bytes_written = random.Random(3), []
    for geometry_bytes in 10, 5000:
        shapes = [rng.randbytes(geometry_bytes).hex() for _ in range(200)]
        rows = [
            make_commune_row(str(i), geo_shape=x, geo_point=x)
            for i, x in enumerate(shapes)
        ]
        run_dir = tmp_path / f"{geometry_bytes:05}"
        export_dir = write_files(
            run_dir / "export", {"a.csv": [HEADER, *map(export_line, rows)]}
        )
        with recorded_work(spark, run_dir / "log") as metrics:
            assert job(spark, export_dir, str(run_dir / "out")).count() == len(rows)
        bytes_written.append(metrics.bytes_written)

    assert 0 < bytes_written[1] < 1.05 * bytes_written[0]


def test_preparation_scans_export_text_once(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "export", {"a.csv": [HEADER, export_line(make_commune_row()), ""]}
    )

    with recorded_work(spark, tmp_path / "log") as metrics:
        reports.run_preparation(spark, export_dir, str(tmp_path / "out"))

    assert sum(plan.count(") Scan text") for plan in metrics.plans) == 1


def test_exact_statistics_take_two_scans(spark, sample_dir, tmp_path):
    with recorded_work(spark, tmp_path / "log") as metrics:
        profiling.describe_numeric(spark, sample_dir).collect()

    assert sum(plan.count(") Scan parquet") for plan in metrics.plans) == 2


def test_small_batch_avoids_full_scan_of_large_store(spark, tmp_path):
    session = spark.newSession()
    # A lookup reads one Parquet page per file, and production files have at least 100 pages.
    session.conf.set("parquet.page.row.count.limit", "100")
    data_dir = write_tables(
        tmp_path, commune_year=[make_commune_row(f"{i:05}") for i in range(30_000)]
    )
    export_df = session.read.parquet(f"{data_dir}/commune_year.parquet")
    feed_glob = f"{tmp_path}/load*/commune_revisions.parquet"
    store_dir = str(tmp_path / "store")

    for batch_id in 1, 2:
        update = make_revision(
            batch_id, 0, make_commune_row(f"1500{batch_id}", res_avg_mwh=9)
        )
        write_tables(tmp_path / f"load{batch_id}", commune_revisions=[update])
        with recorded_work(spark, tmp_path / f"log{batch_id}") as metrics:
            revisions.start_commune_summary(
                export_df, feed_glob, store_dir
            ).awaitTermination()

    assert 0 < metrics.rows_read < 3_000
    assert (
        revisions.read_commune_summary(spark, store_dir)
        .filter(F.col("conso") == 9)
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "start", [revisions.start_commune_summary, revisions.start_band_alerts]
)
def test_large_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch, start):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 2000)
    single_row_dir = write_tables(tmp_path / "row", commune_year=[make_commune_row()])
    export_df = (
        spark.read.parquet(f"{single_row_dir}/commune_year.parquet")
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(99_999))))
        .withColumn("commune_code", F.format_string("%05d", "number"))
    )
    feed_glob = f"{tmp_path}/load*/commune_revisions.parquet"
    store_dir = str(tmp_path / "store")
    # The second batch covers both ends of the store's key range and one new commune.
    batches = [
        ["50000"],
        [*(f"{i:05}" for i in [*range(500), *range(99_501, 100_000)]), "new"],
    ]

    for batch_id, codes in enumerate(batches):
        rows = [make_commune_row(code, res_avg_mwh=1) for code in codes]
        updates = [
            make_revision(10 * batch_id + i, 0, row) for i, row in enumerate(rows)
        ]
        write_tables(tmp_path / f"load{batch_id}", commune_revisions=updates)
        with recorded_work(spark, tmp_path / f"log{batch_id}") as metrics:
            start(export_df, feed_glob, store_dir).awaitTermination()

    assert 0 < metrics.rows_read < 20_000
    if start is revisions.start_band_alerts:
        alerts_df = spark.read.parquet(f"{store_dir}/alerts")
        assert dict(alerts_df.groupBy("stored_ord").count().collect()) == {
            3: 1000,
            None: 1,
        }
    else:
        summary_df = revisions.read_commune_summary(spark, store_dir)
        assert dict(summary_df.groupBy("conso").count().collect()) == {
            1: 1001,
            5: 99_000,
        }
