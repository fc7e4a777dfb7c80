"""Test the sector report's bootstrap probability estimates against exact probabilities."""

import math
from collections import Counter
from itertools import product

import pytest

from tests.tables import assert_same_rows, make_commune_row, write_tables
from wattlas.operators.sectors import (
    department_sector_counts,
    group_identical_votes,
    sector_leader_stability,
)
from wattlas.schema import SECTOR_LABELS

# Commune, department and dominant sector of each row. A is duplicated, and C spans two departments.
COMMUNE_SECTORS = [
    ("A", "01", 0),
    ("A", "01", 0),
    ("B", "01", 1),
    ("C", "01", 1),
    ("C", "02", 1),
]
COMMUNE_SECTORS += [("D", "02", 0)]
ROWS = [
    make_commune_row(code, department=department, pro_avg_mwh=9.0 * sector)
    for code, department, sector in COMMUNE_SECTORS
]


def compute_exact_probabilities() -> tuple[Counter, Counter]:
    """Enumerate Poisson weights 0-7 for the four communes, omitting under 0.01% of the probability."""
    win_probs, lead_probs = Counter(), Counter()
    for weights in product(range(8), repeat=4):
        probability = math.prod(
            math.exp(-1) / math.factorial(weight) for weight in weights
        )
        counts = {"01": [0, 0], "02": [0, 0]}
        for code, department, sector in COMMUNE_SECTORS:
            counts[department][sector] += weights["ABCD".index(code)]
        sectors_with_leader = set()
        for department, sector_counts in sorted(
            counts.items(), key=lambda item: -max(item[1])
        ):
            if max(sector_counts):
                sector = SECTOR_LABELS[sector_counts.index(max(sector_counts))]
                win_probs[department, sector] += probability
                lead_probs[department, sector] += probability * (
                    sector not in sectors_with_leader
                )
                sectors_with_leader.add(sector)
    return win_probs, lead_probs


def test_bootstrap_estimates_approximate_exact_probabilities(spark, tmp_path):
    win_probs, lead_probs = compute_exact_probabilities()

    data_dir = write_tables(tmp_path, commune_year=ROWS)
    rows = sector_leader_stability(spark, data_dir, redraws=20_000).collect()

    assert len(rows) == 12
    for row in rows:
        assert row.win_chance == pytest.approx(
            win_probs[row.department, row.sector], abs=0.015
        )
        assert row.lead_chance == pytest.approx(
            lead_probs[row.department, row.sector], abs=0.015
        )


def test_grouped_resampling_matches_per_commune_resampling(spark, tmp_path):
    rows = [
        make_commune_row(f"R{i}", department="01", pro_avg_mwh=0.0) for i in range(30)
    ]
    rows += [
        make_commune_row(f"P{i}", department="01", pro_avg_mwh=9.0) for i in range(12)
    ] * 2

    def poisson_pmf(mean, k):
        return math.exp(-mean) * mean**k / math.factorial(k)

    weight_pairs = product(range(100), repeat=2)
    exact_prob = sum(
        poisson_pmf(30, r) * poisson_pmf(12, p) for r, p in weight_pairs if r >= 2 * p
    )

    data_dir = write_tables(tmp_path, commune_year=rows)
    result_rows = sector_leader_stability(spark, data_dir, redraws=20_000).collect()

    win_probs = {row.sector: row.win_chance for row in result_rows}
    assert win_probs[SECTOR_LABELS[0]] == pytest.approx(exact_prob, abs=0.015)
    assert win_probs[SECTOR_LABELS[1]] == pytest.approx(1 - exact_prob, abs=0.015)


def test_groups_only_communes_with_identical_votes(spark):
    multi_department_rows = [
        (f"A{i:03}", department, 0, 2)
        for i in range(500)
        for department in ("01", "02")
    ]
    other_rows = [
        ("B", "01", 0, 2),
        ("C", "01", 0, 3),
        ("D", "01", 1, 2),
        ("E", "01", 0, 2),
    ]
    schema = "commune_code string, department string, sector_ord int, count long"

    grouped_df = group_identical_votes(
        spark.createDataFrame(multi_department_rows + other_rows, schema).checkpoint()
    )

    assert sorted(grouped_df.collect()) == [
        ("A000", "01", 0, 2, 500),
        ("A000", "02", 0, 2, 500),
        ("B", "01", 0, 2, 2),
        ("C", "01", 0, 3, 1),
        ("D", "01", 1, 2, 1),
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert sector_leader_stability(spark, empty_dir).collect() == []


def test_estimates_are_independent_of_row_order(spark, tmp_path):
    original_dir = write_tables(tmp_path / "forwards", commune_year=ROWS)
    reversed_dir = write_tables(tmp_path / "backwards", commune_year=ROWS[::-1])

    assert_same_rows(
        *(sector_leader_stability(spark, d) for d in (original_dir, reversed_dir))
    )


def test_estimates_are_valid_probabilities_consistent_with_sector_counts(
    spark, awkward_dir
):
    stability_df = sector_leader_stability(spark, awkward_dir)
    counts_df = department_sector_counts(spark, awkward_dir).drop("sector_ord")

    assert_same_rows(stability_df.select(*counts_df.columns), counts_df)
    pdf = stability_df.toPandas()
    assert pdf.lead_chance.between(0, pdf.win_chance).all()
    assert (pdf.win_chance[pdf.n == 0] == 0).all()
    assert pdf.groupby("department").win_chance.sum().max() <= 1 + 1e-9
    assert pdf.groupby("sector").lead_chance.sum().max() <= 1 + 1e-9
