"""Test models against brute-force NumPy references and on held-out or synthetic data."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import make_commune_row, run_sql_definition, write_tables
from wattlas.functions.moments import compute_pairwise_moments
from wattlas.operators import models, similarity, trends
from wattlas.schema import BUILT_SHARES, FIELDS, SURFACE_SHARES


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_commune_summary(data_dir: str) -> pd.DataFrame:
    summary = run_sql_definition("commune_summary", data_dir).to_pandas()
    return summary.set_index("commune_code").assign(
        log_population=lambda df: np.log1p(df.population.clip(lower=0)),
        surface_small=lambda df: df.surface_ord == 0,
        surface_large=lambda df: df.surface_ord == 2,
        age_old=lambda df: df.age_ord == 0,
        age_recent=lambda df: df.age_ord == 2,
        intercept=1.0,
    )


def standardise(df: pd.DataFrame) -> pd.DataFrame:
    return ((df - df.mean()) / df.std(ddof=0)).loc[:, df.nunique() > 1]


def reference_linear_fit(
    summary: pd.DataFrame, terms: list[str]
) -> tuple[np.ndarray, float]:
    design = summary[["intercept", *terms]].to_numpy(dtype=float)
    coefficients = np.linalg.lstsq(design, summary.conso, rcond=None)[0]
    return coefficients, 1 - np.var(summary.conso - design @ coefficients) / np.var(
        summary.conso
    )


def test_regression_matches_ordinary_least_squares(spark, data_dir):
    summary = load_commune_summary(data_dir)
    varying = [term for term in models.TERMS if summary[term].nunique() > 1]
    coefficients, r_squared = reference_linear_fit(summary, varying)

    result = models.consumption_regression(spark, data_dir).collect()

    expected = dict.fromkeys(models.TERMS, 0) | dict(
        zip(["intercept", *varying], coefficients)
    )
    assert {row.term: row.coefficient for row in result} == pytest.approx(expected)
    assert [row[2:] for row in result] == [(len(summary), pytest.approx(r_squared))] * 8


def test_regression_handles_constant_and_collinear_terms(spark, tmp_path):
    rows = [
        make_commune_row(
            str(x),
            res_avg_mwh=1 + x,
            collective_housing_pct=x,
            electric_heating_pct=2 * x,
        )
        for x in (0.1, 0.7, 2.3)
    ]
    result = models.consumption_regression(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    coefficients = {row.term: row.coefficient for row in result.collect()}
    assert coefficients.pop("intercept") == pytest.approx(1)
    assert coefficients.pop("housing") + 2 * coefficients.pop(
        "heating"
    ) == pytest.approx(1)
    assert set(coefficients.values()) == {0}


def test_constant_consumption_has_no_r_squared_or_factor_importance(spark, tmp_path):
    rows = [
        make_commune_row(str(i), res_avg_mwh=0.1, population=float(i))
        for i in range(30)
    ]
    data_dir = write_tables(tmp_path, commune_year=rows)

    assert models.consumption_regression(spark, data_dir).first().r_squared is None
    assert models.factor_importance(spark, data_dir).collect() == []


def test_importance_is_mean_r_squared_gain_over_factor_permutations(spark, data_dir):
    summary = load_commune_summary(data_dir)
    expected = dict.fromkeys(models.FACTOR_TERMS, 0.0)
    for permutation in itertools.permutations(models.FACTOR_TERMS):
        terms, prev_r_squared = [], 0.0
        for factor in permutation:
            terms += models.FACTOR_TERMS[factor]
            _, r_squared = reference_linear_fit(summary, terms)
            expected[factor] += (r_squared - prev_r_squared) / 120
            prev_r_squared = r_squared

    result = models.factor_importance(spark, data_dir).collect()

    assert {row.factor: row.importance for row in result} == pytest.approx(
        expected, abs=1e-9
    )
    assert sum(row.share_pct for row in result) == pytest.approx(100)


def test_principal_components_match_svd(spark, data_dir):
    columns = SURFACE_SHARES + BUILT_SHARES
    shares = run_sql_definition("drop_incomplete_rows", data_dir).to_pandas()[columns]
    shares = shares[shares.any(axis=1)]
    _, singular_values, axes = np.linalg.svd(
        shares - shares.mean(), full_matrices=False
    )

    result = models.housing_stock_components(spark, data_dir).toPandas()

    assert len(result) == 39
    for number, component in result.set_index("column_name").groupby("component"):
        axis = axes[number - 1]
        variance = singular_values[number - 1] ** 2 / (len(shares) - 1)
        sign = np.sign(max(axis, key=abs))
        np.testing.assert_allclose(component.loading[columns], sign * axis, atol=1e-8)
        np.testing.assert_allclose(component.component_variance, variance)
        np.testing.assert_allclose(
            component.explained_pct, 100 * variance / shares.var().sum()
        )


def assert_exact_nearest_neighbours(spark, data_dir):
    summary = load_commune_summary(data_dir)
    points = standardise(summary[["housing", "heating", "log_population"]])

    result = (
        similarity.similar_communes(spark, data_dir).toPandas().sort_values("position")
    )

    assert len(result) == len(summary) * min(5, len(summary) - 1)
    for code, neighbours in result.groupby("commune_code"):
        distances = np.sqrt(((points - points.loc[code]) ** 2).sum(axis=1)).drop(code)
        assert neighbours.position.tolist() == list(range(1, len(neighbours) + 1))
        assert neighbours.similar_code.is_unique
        assert (
            neighbours.similar_conso.tolist()
            == summary.conso[neighbours.similar_code].tolist()
        )
        np.testing.assert_allclose(
            neighbours.distance, distances[neighbours.similar_code], atol=1e-9
        )
        np.testing.assert_allclose(
            neighbours.distance, np.sort(distances)[:5], atol=1e-9
        )
        ranking = [
            (row.distance, row.similar_code.encode()) for row in neighbours.itertuples()
        ]
        assert ranking == sorted(ranking)


@pytest.mark.parametrize("max_broadcast", [200, 200_000])
def test_similar_communes_are_exact_nearest_neighbours(
    spark, data_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr(similarity, "MAX_BROADCAST_LOOKUP_ROWS", max_broadcast)
    assert_exact_nearest_neighbours(spark, data_dir)


@pytest.mark.parametrize("populations", [[1], [1, 2, 900], [7] * 9])
def test_neighbours_and_typology_handle_few_or_identical_communes(
    spark, tmp_path, populations
):
    rows = [
        make_commune_row(str(i), population=float(n)) for i, n in enumerate(populations)
    ]
    data_dir = write_tables(tmp_path, commune_year=rows)

    assert_exact_nearest_neighbours(spark, data_dir)
    assignments = similarity.commune_typology(spark, data_dir).collect()
    assert {row.type_ord for row in assignments} == set(range(len(set(populations))))
    assert [row.distance for row in assignments] == pytest.approx([0] * len(rows))


def test_typology_has_six_converged_compact_clusters(spark, data_dir):
    points = standardise(
        load_commune_summary(data_dir)[
            ["conso", "housing", "heating", "log_population"]
        ]
    )

    result = (
        similarity.commune_typology(spark, data_dir)
        .toPandas()
        .set_index("commune_code")
    )

    labels = result.type_ord[points.index]
    centroids = points.groupby(labels).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert centroids.index.tolist() == list(range(6))
    assert centroids.conso.is_monotonic_increasing
    np.testing.assert_allclose(result.distance[points.index], assigned_distances)
    assert (
        assigned_distances <= distances.min(axis=1)
    ).mean() >= 1 - similarity.CONVERGENCE_THRESHOLD
    assert (
        len(points) < 500
        or (assigned_distances**2).sum() <= 0.4 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"),
    [("large_dir", 0.6), ("sample_dir", 0.5), ("awkward_dir", 0)],
)
def test_band_predictions_meet_held_out_accuracy_threshold(
    spark, request, tables, accuracy
):
    data_dir = request.getfixturevalue(tables)
    classes = (
        run_sql_definition("classify_communes", data_dir)
        .to_pandas()
        .set_index("commune_code")
    )

    result = (
        models.predict_consumption_band(spark, data_dir)
        .toPandas()
        .set_index("commune_code")
    )

    held_out = classes.conso_ord[classes.index.str.endswith(("0", "5"))]
    assert result.conso_ord.to_dict() == held_out.to_dict()
    assert result.probability.between(0.25, 1).all()
    assert (result.predicted_ord == result.conso_ord).mean() >= accuracy


def test_single_class_training_set_always_predicts_that_band(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, commune_year=[make_commune_row("1"), make_commune_row("5")]
    )

    assert models.predict_consumption_band(spark, data_dir).collect() == [
        ("5", 3, 3, 1.0)
    ]


def test_imputed_heating_rates_beat_mean_baseline(spark, data_dir):
    rows = (
        run_sql_definition("raw_rows", data_dir).to_pandas().dropna(subset=FIELDS[:-1])
    )
    impute_mask = (
        rows.commune_code.str.endswith(("0", "5")) | rows.electric_heating_pct.isna()
    )

    result = models.impute_heating_rate(spark, data_dir).toPandas()

    assert sorted(result.commune_code) == sorted(rows.commune_code[impute_mask])
    assert result.estimate.between(0, 100).all()
    mae = (result.estimate - result.actual).abs().mean()
    baseline_mae = (
        (rows.electric_heating_pct[~impute_mask].mean() - result.actual).abs().mean()
    )
    assert result.actual.count() < 500 or mae <= 0.8 * baseline_mae


def test_imputation_uses_observed_commune_rate_unless_held_out(spark, tmp_path):
    rates = [("1", 2015, 30.0), ("1", 2016, None), ("2", 2015, 50.0), ("5", 2015, 99.0)]
    rows = [
        make_commune_row(code, year, electric_heating_pct=rate)
        for code, year, rate in rates
    ]

    result = models.impute_heating_rate(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    assert sorted(result.collect()) == [
        ("1", 2016, None, 30),
        ("5", 2015, 99, pytest.approx(40)),
    ]


def test_forecasts_beat_last_value_baseline(spark, large_dir):
    yearly = (
        run_sql_definition("yearly_consumption", large_dir)
        .to_pandas()
        .sort_values("year")
    )
    is_latest_year = yearly.year == yearly.year.max()
    last_value = yearly[~is_latest_year].groupby("commune_code").conso.last()

    result = trends.forecast_commune_consumption(spark, large_dir).toPandas()

    result = result.set_index("commune_code")
    assert set(result.index) == set(yearly.commune_code[is_latest_year]) & set(
        last_value.index
    )
    error = (result.forecast - result.actual).abs()
    baseline = (last_value - result.actual).abs()
    assert error.mean() < baseline.mean()
    assert error.median() < baseline.median()


def test_held_out_year_does_not_leak_into_forecasts(spark, data_dir, tmp_path):
    rows = pq.read_table(f"{data_dir}/commune_year.parquet").to_pylist()
    latest_year = max(row["year"] or 0 for row in rows)
    for row in rows:
        if row["year"] == latest_year and row["res_avg_mwh"]:
            row["res_avg_mwh"] *= 3

    before, after = (
        {row.commune_code: row.forecast for row in forecast.collect()}
        for forecast in (
            trends.forecast_commune_consumption(spark, data_dir),
            trends.forecast_commune_consumption(
                spark, write_tables(tmp_path, commune_year=rows)
            ),
        )
    )

    assert before and all(map(math.isfinite, before.values()))
    assert after == pytest.approx(before)


def test_contributions_match_shapley_values_of_synthetic_interaction(spark, tmp_path):
    rng = np.random.default_rng(8)
    heating = rng.uniform(0, 60, 20_000)
    housing = rng.uniform(0, 60, 20_000)

    def true_model(h, f):
        return 3 + 0.05 * h + 0.002 * h * f

    rows = [
        make_commune_row(
            f"{i:05}",
            res_avg_mwh=true_model(h, f),
            electric_heating_pct=h,
            collective_housing_pct=f,
        )
        for i, (h, f) in enumerate(zip(heating, housing))
    ]
    result = models.explain_commune_consumption(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    contributions = (
        result.toPandas()
        .pivot(index="commune_code", columns="column_name")
        .contribution
    )
    baseline = true_model(heating, housing).mean()
    prediction = true_model(heating, housing)
    only_heating = true_model(heating, housing.mean())
    only_housing = true_model(heating.mean(), housing)
    heating_shap = (only_heating - baseline + prediction - only_housing) / 2
    np.testing.assert_allclose(
        contributions.pop("electric_heating_pct"), heating_shap, atol=0.05
    )
    housing_shap = prediction - baseline - heating_shap
    np.testing.assert_allclose(
        contributions.pop("collective_housing_pct"), housing_shap, atol=0.05
    )
    assert not contributions.any(axis=None)


def test_contributions_are_additive_and_explain_most_variance(spark, sample_dir):
    result = models.explain_commune_consumption(spark, sample_dir).toPandas()

    communes = result.groupby("commune_code")
    first = communes.first()
    assert communes.size().to_dict() == dict.fromkeys(
        load_commune_summary(sample_dir).index, 17
    )
    np.testing.assert_allclose(
        first.baseline + communes.contribution.sum(), first.predicted
    )
    np.testing.assert_allclose(first.baseline, first.conso.mean())
    assert (first.conso - first.predicted).var() < 0.4 * first.conso.var()


def test_anomalies_that_pass_audit_rules_get_highest_scores(
    spark, sample_dir, tmp_path
):
    rows = run_sql_definition("filter_served_rows", sample_dir).to_pylist()
    # Inject errors into populations and totals that no audit rule detects.
    multipliers = {
        "population": {"population": 100},
        "homes": {"res_sites": 100, "res_total_mwh": 100},
        "unit": {"pro_total_mwh": 10, "pro_avg_mwh": 10},
    }
    anomaly_keys = {kind: [] for kind in multipliers}
    for kind, row in zip(
        itertools.cycle(multipliers), random.Random(9).sample(rows, 30)
    ):
        anomaly_keys[kind].append((row["commune_code"], row["year"]))
        row.update(
            {name: row[name] * factor for name, factor in multipliers[kind].items()}
        )

    result = similarity.unusual_row_scores(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    scores = result.toPandas().set_index(["commune_code", "year"])
    assert 0.5 < scores.score.median() < 1.5
    for keys in anomaly_keys.values():
        assert (scores.score.rank(pct=True)[keys] > 0.95).all()
    population_anomalies = scores.loc[anomaly_keys["population"]]
    assert set(population_anomalies.suspect_column) == {"population"}
    assert (
        (population_anomalies.observed / population_anomalies.expected)
        .between(30, 300)
        .all()
    )
    assert set(scores.suspect_column[anomaly_keys["unit"]]) == {"pro_vs_own_median"}


def test_every_commune_and_year_gets_a_score(spark, data_dir):
    rows = run_sql_definition("raw_rows", data_dir).to_pandas()

    scores = similarity.unusual_row_scores(spark, data_dir).toPandas()

    key = ["commune_code", "year"]
    assert scores.set_index(key).n_rows.to_dict() == rows.groupby(key).size().to_dict()
    assert np.isfinite(scores.score).all()
    violations = (
        run_sql_definition("consistency_audit", data_dir).to_pandas().set_index(key)
    )
    assert set(scores[scores.breaks_rule].set_index(key).index) == set(violations.index)


def test_incorrect_restatement_and_negative_total_score_as_anomalies(
    spark, sample_dir, tmp_path
):
    rows = run_sql_definition("filter_served_rows", sample_dir).to_pylist()
    rows = [row | {"main_residence_pct": None} for row in rows]
    # Inject two errors: a restated row with the wrong population, and a negative total.
    restated, negative = [
        row for row in rows if row["ter_total_mwh"] > row["ter_sites"] > 0
    ][:2]
    rows.append(restated | {"population": restated["population"] / 100})
    negative["ter_total_mwh"] = -0.01

    result = similarity.unusual_row_scores(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    scores = result.toPandas().set_index(["commune_code", "year"]).score
    assert np.isfinite(scores).all()
    for row in restated, negative:
        assert scores.rank(pct=True)[row["commune_code"], row["year"]] > 0.99


def test_anomalies_are_detected_when_every_row_has_a_null_measure(
    spark, sample_dir, tmp_path
):
    rows = run_sql_definition("filter_served_rows", sample_dir).to_pylist()
    nullable_columns = ["population", "main_residence_pct", "electric_heating_pct"]
    rows = [row | {nullable_columns[i % 3]: None} for i, row in enumerate(rows)]
    # Inject one error into each measure that has nulls.
    errors = {
        "population": rows[1],
        "main_residence_pct": rows[2],
        "electric_heating_pct": rows[3],
    }
    for name, row in errors.items():
        row[name] = 1000 * row[name] + 1000

    result = similarity.unusual_row_scores(
        spark, write_tables(tmp_path, commune_year=rows)
    )

    scores = result.toPandas().set_index(["commune_code", "year"])
    for name, row in errors.items():
        assert scores.score.rank(pct=True)[row["commune_code"], row["year"]] > 0.98
        assert scores.suspect_column[row["commune_code"], row["year"]] == name


def test_pairwise_moments_match_pandas(spark):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.standard_normal((600, 3)) @ [[1, 0.5, 0], [0, 2, 1], [0, 0, 3]]
    values[np.arange(600), np.arange(600) % 3] = np.nan
    pdf = pd.DataFrame(values, columns=["a", "b", "c"]).assign(
        constant=0.1, empty=np.nan
    )

    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    n, mean, covariance = compute_pairwise_moments(df, list(pdf))

    stddev = pdf.std(ddof=0).round(12).fillna(0)
    assert n == 600
    assert mean == pytest.approx(pdf.mean().fillna(0))
    assert covariance == pytest.approx(pdf.corr().fillna(0) * np.outer(stddev, stddev))


def test_fit_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(models, "MAX_FIT_ITERATIONS", 2)
    monkeypatch.setattr(similarity, "MAX_K_MEANS_ROUNDS", 2)

    for job in models.predict_consumption_band, similarity.commune_typology:
        with pytest.raises(RuntimeError, match="after 2"):
            job(spark, sample_dir)


def test_each_department_gets_a_distinct_effect(spark):
    dept = F.col("id") % 2000
    df = spark.range(6000).select(
        "id",
        dept.alias("department"),
        F.lit("R1").alias("region_code"),
        F.lit(1.0).alias("size"),
    )

    features_df = models.with_feature_vector(
        df, F.when(F.col("id") >= 2000, dept), ["size"]
    )

    held_out = features_df.where(F.col("id") < 2000).orderBy("id").collect()
    assert np.diff([row.department_effect for row in held_out]) == pytest.approx(
        2 / 5, abs=1e-3
    )
