"""Tests for correlation accuracy and shuffle volume. All test data is synthetic."""

import math
import random

import pytest

from tests.event_log import recorded_work
from tests.tables import (
    assert_same_rows,
    make_commune_row,
    run_sql_definition,
    write_tables,
)
from wattlas.operators import models
from wattlas.schema import CENSUS_MEASURES

N_FILES = 4


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled to mimic production-size tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def correlate(session, tmp_path):
    """Return a function that runs the correlation job on multi-file input.

    The function checks the result against the SQL definition and returns the execution metrics.
    """

    def run(rows):
        source_dir = write_tables(tmp_path / "whole", commune_year=rows)
        split_dir = tmp_path / "split"
        df = session.read.parquet(f"{source_dir}/commune_year.parquet")
        df.repartition(N_FILES, "commune_code").write.parquet(
            f"{split_dir}/commune_year.parquet"
        )
        with recorded_work(session, tmp_path / "log") as metrics:
            result = models.factor_correlations(session, str(split_dir)).toArrow()
        assert_same_rows(result, run_sql_definition("factor_correlations", source_dir))
        return metrics

    return run


def generate_census_measures(rng: random.Random) -> dict[str, float]:
    return {name: round(100 * rng.random(), 3) for name in CENSUS_MEASURES}


def test_repeated_census_values_are_shuffled_once_and_no_shuffle_is_reread(correlate):
    rng = random.Random(0)
    census_by_commune = {
        str(code): generate_census_measures(rng) for code in range(300)
    }
    rows = [
        make_commune_row(code, year, res_avg_mwh=rng.random(), **measures)
        for code, measures in census_by_commune.items()
        for year in range(2011, 2019)
    ]

    metrics = correlate(rows)

    # Allow for the few offset rows that ranking shuffles in addition to the values.
    assert max(map(sum, metrics.rows_shuffled.values())) < 1.02 * len(
        census_by_commune
    ) * len(CENSUS_MEASURES)
    assert metrics.shuffle_bytes_read == metrics.shuffle_bytes_written


def test_hot_consumption_key_does_not_skew_join(correlate):
    rows = [
        make_commune_row(str(i), res_avg_mwh=5 if i % 4 else i % 7, population=i % 10)
        for i in range(2000)
    ]

    metrics = correlate(rows)

    assert max(map(max, metrics.rows_shuffled.values())) < 1.2 * len(rows) / N_FILES


def test_counts_duplicates_skips_missing_values_and_ranks_signed_zeros_equally(
    correlate,
):
    rng = random.Random(1)
    values = [0.0, -0.0, -2.5, 1.0, 7.0, None, math.nan]
    rows = [
        make_commune_row(
            rng.choice([None, "", *"ABCDEFGH"]),
            res_sites=rng.choice([0, 1, 2]),
            res_avg_mwh=rng.choice(values),
            population=rng.choice(values),
        )
        for _ in range(300)
    ]

    correlate(rows + rows[:100])


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_correlation_is_undefined_for_constant_consumption(correlate, n_rows):
    rng = random.Random(2)

    correlate(
        [
            make_commune_row(str(i), **generate_census_measures(rng))
            for i in range(n_rows)
        ]
    )
