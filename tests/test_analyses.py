"""Tests for batch analysis rules that differ from the behaviour of Spark's built-in functions."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import (
    assert_same_rows,
    make_commune_row,
    run_sql_definition,
    make_square_geometry,
    write_tables,
)
from wattlas.operators import band_studies, bands, geography, profiling, sectors, trends


def write_commune_values(tmp_path, column, values):
    rows = [
        make_commune_row(f"{i:05}", **{column: float(value)})
        for i, value in enumerate(values)
    ]
    return write_tables(tmp_path, commune_year=rows)


def test_zero_sites_gives_infinite_or_null_average_and_null_is_never_dominant(
    spark, tmp_path
):
    data_dir = write_commune_values(tmp_path, "agri_total_mwh", [3, -3, 0])

    rows = sectors.dominant_sector(spark, data_dir).orderBy("commune_code").collect()

    assert [(row.agri_avg_mwh, row.sector) for row in rows] == [
        (math.inf, "Agriculture"),
        (-math.inf, "Résidentiel"),
        (None, "Résidentiel"),
    ]


def test_infinite_ratio_propagates_to_mean_but_not_finite_mean(spark, tmp_path):
    rows = [
        make_commune_row(agri_total_mwh=4.0, agri_sites=2.0, ind_total_mwh=1.0),
        make_commune_row(agri_total_mwh=1.0, ind_total_mwh=-1.0),
    ]
    result = profiling.sector_means(spark, write_tables(tmp_path, commune_year=rows))

    means = {row.sector: row[1:] for row in result.collect()}
    assert means["Agriculture"] == (1, 1, math.inf, 2.0)
    assert means["Industrie"] == (0, 2, None, None)
    assert means["Autres"] == (0, 0, None, None)


def test_dominant_class_is_first_within_tolerance_of_max(spark):
    shares = [
        (40.0, 40.005, 19.995),
        (40.0, 40.02, 19.98),
        (0.0, 0.0, 0.0),
        (1.0, 2.0, 97.0),
    ]
    shares_df = spark.createDataFrame(shares, "a double, b double, c double")

    classes = shares_df.select(bands.dominant_class([["a"], ["b"], ["c"]])).collect()

    assert [row[0] for row in classes] == [0, 1, 0, 2]


@pytest.mark.parametrize(
    ("n", "quartiles", "tertiles"),
    [
        (3, [1, 1, 1], [2, 3]),
        (5, [2, 3, 4], [2, 3]),
        (7, [2, 3, 4], [3, 5]),
        (8, [3, 5, 7], [3, 5]),
    ],
)
def test_quantile_positions_use_integer_division_before_multiplying(
    spark, n, quartiles, tertiles
):
    value = F.col("id").cast("double")
    summary = spark.range(1, n + 1).select(
        value.alias("conso"), value.alias("population")
    )

    cuts = bands.compute_quantile_cuts(summary, {"conso": 4, "population": 3}).select(
        "metric", "cuts"
    )

    assert dict(cuts.collect()) == {"conso": quartiles, "population": tertiles}


def test_constant_values_are_assigned_to_top_band(spark, tmp_path):
    data_dir = write_commune_values(tmp_path, "res_avg_mwh", [5] * 9)

    assert {
        row.conso_ord for row in bands.classify_communes(spark, data_dir).collect()
    } == {3}
    for row in band_studies.factor_association(spark, data_dir).collect():
        assert (row.chi_square, row.dof, row.cramers_v) == (0, 0, None)


def test_department_bands_match_sql_without_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(band_studies, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    result = band_studies.consumption_profile_by_department(session, awkward_dir)

    assert_same_rows(
        result, run_sql_definition("consumption_profile_by_department", awkward_dir)
    )


def test_format_bound_truncates_without_padding(spark):
    expected = {
        0.0: "0",
        0.29: "0.29",
        4.999: "4.99",
        4.7: "4.7",
        1200.0: "1200",
        10.05: "10.05",
    }
    expected |= {-1.239: "-1.23", -0.004: "0", 2.99999999999: "3", 1e21: "1" + "0" * 21}
    bounds = spark.createDataFrame([(bound,) for bound in expected], "bound double")

    assert (
        dict(bounds.select("bound", bands.format_bound(F.col("bound"))).collect())
        == expected
    )


def test_mean_consumption_is_exact_and_handles_extreme_values(spark, tmp_path):
    rows = [make_commune_row("A", res_avg_mwh=value) for value in (1e9, 0.1, -1e9, 0.2)]
    rows += [make_commune_row("B", res_avg_mwh=value) for value in (1e40, 5.0)]

    summary = bands.commune_summary(spark, write_tables(tmp_path, commune_year=rows))

    assert dict(summary.select("commune_code", "conso").collect()) == {
        "A": 0.3 / 4,
        "B": 5e39,
    }


def test_mean_of_large_values_is_order_independent(spark, tmp_path):
    orderings = enumerate(itertools.permutations([1e18, 1e35, -1e35]))
    rows = [
        make_commune_row(str(i), res_avg_mwh=value)
        for i, values in orderings
        for value in values
    ]

    summary = bands.commune_summary(spark, write_tables(tmp_path, commune_year=rows))

    assert [row.conso for row in summary.collect()] == [1e18 / 3] * 6


def test_share_totals_round_half_to_even(spark, tmp_path):
    data_dir = write_commune_values(
        tmp_path, "built_pre1919_pct", [0.5, 98.5, 99.5, -0.5]
    )

    totals = (
        profiling.age_share_total(spark, data_dir).orderBy("commune_code").collect()
    )

    assert [row.total_residences for row in totals] == [0, 98, 100, 0]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_year_effects_match_dummy_variable_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql_definition("filter_served_rows", data_dir).to_pandas()
    keys = ["department", "commune_code", "year"]
    means = rows[rows.res_avg_mwh > 0].groupby(keys, as_index=False).res_avg_mwh.mean()

    result = (
        trends.year_effects(spark, data_dir)
        .toPandas()
        .set_index(["department", "year"])
    )

    assert (
        result.communes.to_dict()
        == means.groupby(["department", "year"]).size().to_dict()
    )
    for department, panel in means.groupby("department"):
        year_dummies = pd.get_dummies(panel.year).iloc[:, 1:]
        design = np.hstack([year_dummies, pd.get_dummies(panel.commune_code)]).astype(
            float
        )
        pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
        effects = pseudoinverse @ np.log(panel.res_avg_mwh)
        is_identified = np.isclose(np.diag(pseudoinverse @ design), 1)
        expected = [
            1,
            *np.where(is_identified, np.exp(effects), np.nan)[: year_dummies.shape[1]],
        ]
        actual = result.loc[department].sort_index().year_factor.tolist()
        assert actual == pytest.approx(expected, nan_ok=True)


def test_year_disconnected_from_base_year_has_null_factor(spark, tmp_path):
    series = [
        ("A", 2011, 2),
        ("A", 2012, 4),
        ("B", 2012, 3),
        ("B", 2014, 9),
        ("C", 2013, 5),
    ]
    rows = [
        make_commune_row(code, year, res_avg_mwh=float(value))
        for code, year, value in series
    ]

    result = trends.year_effects(spark, write_tables(tmp_path, commune_year=rows))

    factors = [row.year_factor for row in result.orderBy("year").collect()]
    assert factors == [1, pytest.approx(2), None, pytest.approx(6)]


def test_communes_sharing_only_a_vertex_are_not_neighbours(spark, tmp_path):
    positions = {"A": (0, 0), "B": (1, 0), "C": (2, 1)}
    rows = [
        make_commune_row(code, geo_shape=make_square_geometry(*xy))
        for code, xy in positions.items()
    ]

    result = geography.neighbour_consumption_gap(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    assert dict(result.select("commune_code", "neighbours").collect()) == {
        "A": 1,
        "B": 1,
        "C": 0,
    }


def test_neighbour_gap_matches_sql_when_many_communes_share_a_geometry(spark, tmp_path):
    rng = random.Random(5)
    positions = (
        [(0, 0)] * 6 + [(1, 0), (5, 5)] + [(x, y) for x in range(8) for y in (1, 4)]
    )
    shapes = [make_square_geometry(*xy) for xy in positions]
    rows = [
        make_commune_row(
            f"{i % 150:05}", res_avg_mwh=rng.random(), geo_shape=rng.choice(shapes)
        )
        for i in range(190)
    ]
    data_dir = write_tables(tmp_path, commune_year=rows)

    result = geography.neighbour_consumption_gap(spark, data_dir)

    assert_same_rows(result, run_sql_definition("neighbour_consumption_gap", data_dir))


@pytest.mark.parametrize("n", [2, 8, 9])
def test_neighbour_mean_keeps_precision_for_outlier_commune(spark, tmp_path, n):
    rows = [
        make_commune_row(str(i), geo_shape=make_square_geometry(0, 0)) for i in range(n)
    ]
    rows[0]["res_avg_mwh"] = 1e17

    result = geography.neighbour_consumption_gap(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    assert min(result.collect()) == ("0", 1e17, n - 1, 5.0, 2e16)


def test_long_chain_of_adjacent_communes_forms_one_zone(spark, tmp_path):
    codes = [f"{i:05}" for i in random.Random(6).sample(range(400), 400)]
    rows = [
        make_commune_row(code, geo_shape=make_square_geometry(i + i // 300, 0))
        for i, code in enumerate(codes)
    ]

    zones = geography.consumption_zones(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    sizes = dict(zones.select("zone_code", "zone_size").distinct().collect())
    assert sizes == {min(codes[:300]): 300, min(codes[300:]): 100}


def test_resolves_long_merger_chains_and_flags_cycles(spark, tmp_path):
    edges = [(f"c{i}", f"c{i + 1}") for i in range(300)] + [
        ("x", "y"),
        ("y", "x"),
        ("w", "x"),
    ]
    mergers = [{"old_code": old, "new_code": new} for old, new in edges]
    data_dir = write_tables(tmp_path, commune_mergers=mergers)

    result = geography.resolve_commune_successors(spark, data_dir).collect()

    expected = [(f"c{i}", "c300", 300 - i, False) for i in range(300)]
    expected += [(code, None, None, True) for code in "wxy"]
    assert sorted(map(tuple, result)) == sorted(expected)
