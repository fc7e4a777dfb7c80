"""Tests that estimates and samples stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.tables import assert_same_rows, run_sql_definition
from wattlas.operators import band_studies, bands, sketches
from wattlas.schema import FIELDS, MEASURES


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
):
    assert estimate in values
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_approx_cut_points_are_within_rank_tolerance(spark, data_dir):
    summary = run_sql_definition("commune_summary", data_dir).to_pandas()

    result = sketches.approx_cut_points(spark, data_dir).collect()

    assert sorted(row.metric for row in result) == sorted(bands.METRIC_BAND_COUNTS)
    for row in result:
        values = np.sort(summary[row.metric])
        n_bands = bands.METRIC_BAND_COUNTS[row.metric]
        assert row[1:4] == (len(values), values[0], values[-1])
        assert (row.cut3 is None) == (n_bands == 3)
        for j in range(1, n_bands):
            positions = np.flatnonzero(values == row[f"cut{j}"])
            assert (
                np.abs(positions - j * (len(values) // n_bands)).min()
                <= len(values) / 1000 + 4
            )


def test_yearly_profiles_estimate_quartiles_and_distinct_counts(spark, data_dir):
    rows_by_year = dict(
        list(run_sql_definition("raw_rows", data_dir).to_pandas().groupby("year"))
    )

    result = sketches.approx_describe_numeric(spark, data_dir).collect()

    assert sorted(row[:2] for row in result) == sorted(
        (y, m) for y in rows_by_year for m in MEASURES
    )
    for row in result:
        values = rows_by_year[row.year][row.column_name].dropna().to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(
            len(np.unique(values)), rel=0.05, abs=0.5
        )
        for name, quantile in sketches.QUARTILES.items():
            assert_percentile(row[name], values, quantile, 0.005)


def test_consumption_percentiles_cover_every_grouping_set(spark, data_dir):
    volumes = (
        run_sql_definition("sector_volumes", data_dir).to_pandas().query("sites > 0")
    )
    values_by_group = {}
    for row in volumes.itertuples():
        for group_key in [
            (d, y) for d in (row.department, None) for y in (row.year, None)
        ]:
            values_by_group.setdefault((row.sector, *group_key), []).append(
                row.mwh / row.sites
            )

    result = sketches.approx_consumption_quantiles(spark, data_dir).collect()

    assert len(result) == len(values_by_group)
    for row in result:
        values = np.array(values_by_group[row[:3]])
        assert (row.n, row.max_value) == (len(values), values.max())
        for name, quantile in sketches.TAIL_PERCENTILES.items():
            assert_percentile(row[name], values, quantile, 0.005)


def test_distinct_commune_counts_are_cumulative_by_year(spark, data_dir):
    expected, running_totals = {}, {}
    for row in (
        run_sql_definition("dominant_sector", data_dir).sort_by("year").to_pylist()
    ):
        for department in row["department"], None:
            counts = running_totals.setdefault(
                (department, row["sector"]), {"rows": 0, "codes": set()}
            )
            counts["rows"] += 1
            counts["codes"].add(row["commune_code"])
            expected[department, row["sector"], row["year"]] = counts["rows"], len(
                counts["codes"]
            )

    result = sketches.approx_distinct_communes(spark, data_dir).collect()

    assert len(result) == len(expected)
    for row in result:
        n_rows, n_communes = expected[row[:3]]
        assert (row.n_rows, row.communes) == (
            n_rows,
            pytest.approx(n_communes, rel=0.04, abs=0.5),
        )


def test_incremental_sketches_match_full_recomputation(spark, awkward_dir, tmp_path):
    df = spark.read.parquet(f"{awkward_dir}/commune_year.parquet")
    for batch_filter in df.year < 2015, df.year >= 2015, df.year == 2016:
        sketches.store_commune_sketches(df.where(batch_filter), str(tmp_path))

    incremental_df = sketches.estimate_cumulative_communes(spark, str(tmp_path))

    assert_same_rows(
        incremental_df, sketches.approx_distinct_communes(spark, awkward_dir)
    )


def test_samples_and_weights_ten_percent_of_each_stratum(spark, data_dir):
    commune_bands = run_sql_definition("classify_communes", data_dir)
    strata_columns = ["conso_ord", "population_ord"]

    result = band_studies.stratified_commune_sample(spark, data_dir)

    columns = ["commune_code", *strata_columns]
    assert_same_rows(result.select(columns), commune_bands.select(columns))
    result_pdf = result.toPandas()
    for _, stratum in result_pdf.groupby(strata_columns):
        assert stratum.sampled.sum() == math.ceil(len(stratum) / 10)
        assert set(stratum.weight) == {len(stratum) / stratum.sampled.sum()}
    sample = result_pdf[result_pdf.sampled]
    error = np.average(sample.conso, weights=sample.weight) - result_pdf.conso.mean()
    assert abs(error) <= 4 * result_pdf.conso.std() / math.sqrt(len(sample))


def test_written_sample_depends_on_seed_but_not_row_order(spark, sample_dir, tmp_path):
    complete_df = spark.read.parquet(f"{sample_dir}/commune_year.parquet").dropna(
        subset=FIELDS
    )
    communes = bands.assign_commune_bands(complete_df)
    samples = []
    for df, seed in (
        (communes, 0),
        (communes.repartition(5, "heating"), 0),
        (communes, 1),
    ):
        sample_dir = str(tmp_path / str(len(samples)))
        band_studies.write_stratified_sample(df, sample_dir, seed)
        samples.append(set(spark.read.parquet(sample_dir).collect()))

    assert samples[0] == samples[1] != samples[2]
    assert sum(row.weight for row in samples[0]) == pytest.approx(communes.count())
