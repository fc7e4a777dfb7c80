"""Small hand-computed test cases for tie-breaking, missing values and gaps."""

import math
from datetime import timedelta

import pytest

from tests.tables import (
    HEADER,
    MONDAY,
    TABLE_SCHEMAS,
    assert_same_rows,
    make_commune_row,
    export_line,
    make_line_rows,
    make_revision,
    write_tables,
)
from wattlas.operators import (
    band_studies,
    bands,
    geography,
    models,
    quality,
    sectors,
    trends,
    volumes,
)
from wattlas.plans import stored_tables
from wattlas.sources import delimited
from wattlas.streaming import revisions

RES, PRO = "Résidentiel", "Professionnel"
DEPARTMENT_ROWS = [
    dict(zip(TABLE_SCHEMAS["departments"].names, ["01", "Côte-Bleue", "R1", "Nord"]))
]

# Commune A has two rows for the same year, averaging 20 sites and 60 MWh.
RESTATED_ROWS = [
    make_commune_row("A", res_sites=20, res_total_mwh=mwh) for mwh in (50, 70)
]

# Thresholds 1, 2 and 2 put A and B in band 1, where their surface and age classes tie for the mode.
FOUR_COMMUNES = [
    make_commune_row("A", res_avg_mwh=1, surface_lt30_pct=100, surface_gt100_pct=0),
    make_commune_row(
        "B", res_avg_mwh=1, built_post2011_pct=100, built_pre1919_pct=0, population=200
    ),
    make_commune_row("C", res_avg_mwh=2, electric_heating_pct=20),
    make_commune_row("D", res_avg_mwh=2, electric_heating_pct=20),
]


def make_consumption_rows(*values: float, year: int = 2016) -> list[dict]:
    return [
        make_commune_row(code, year, res_avg_mwh=v)
        for code, v in zip("ABCDEFGHIJ", values)
    ]


def make_professional_row(code: str, year: int, department: str = "01") -> dict:
    return make_commune_row(code, year, department=department, pro_avg_mwh=9)


def timestamp_for_day(day_offset: float):
    return MONDAY + timedelta(days=day_offset)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on test tables and checks the rows matching ``filters``."""

    def assert_job_output(job, expected, rows=(), filters=None, **tables):
        result_df = job(
            spark, write_tables(tmp_path, commune_year=list(rows), **tables)
        )
        for column, values in (filters or {}).items():
            result_df = result_df.filter(result_df[column].isin(values))
        actual = result_df.toArrow()
        expected_records = [
            dict(zip(actual.schema.names, row, strict=True)) for row in expected
        ]
        assert_same_rows(actual, actual.from_pylist(expected_records, actual.schema))

    return assert_job_output


def test_commune_is_dropped_only_if_all_its_rows_are_incomplete(expect):
    rows = [
        make_commune_row("A"),
        make_commune_row("A", population=None),
        make_commune_row(None),
    ]
    rows += [
        make_commune_row("B", res_total_mwh=math.nan),
        make_commune_row("C", None, department=None),
    ]
    expected = [("01", 2016, 4, 3, 75, 2, 1, 100), (None, None, 1, 1, 100, 1, 1, 50)]
    expect(quality.cleaning_loss, expected, rows)


def test_missing_geometry_drops_no_rows_and_empty_string_is_not_missing(expect):
    empty_geometry = {"geo_shape": "", "geo_point": ""}
    rows = [
        make_commune_row(**empty_geometry),
        make_commune_row(None, population=math.nan, **empty_geometry),
    ]
    expected = [
        ("", 0, 1, 1, False),
        ("commune_code,population", 2, 1, 0, True),
        ("geo_shape,geo_point", 2, 2, 1, False),
    ]
    expect(quality.missing_value_patterns, expected, rows + [make_commune_row()] * 2)


def test_each_rule_violation_is_reported_once_per_complete_row(expect):
    rows = [
        make_commune_row("A", population=-1, ind_sites=-1),
        make_commune_row("B", electric_heating_pct=100.5, agri_total_mwh=3),
        make_commune_row("C", res_avg_mwh=5.02, built_post2011_pct=1.5),
        *[make_commune_row("D", surface_gt100_pct=98.5)] * 2,
        make_commune_row(
            "E", res_avg_mwh=5.005, surface_gt100_pct=99.5, built_post2011_pct=0.5
        ),
        make_commune_row("F", population=-1, group_name=None),
    ]
    expected = [
        ("A", 2016, "negative"),
        ("B", 2016, "rate_over_100"),
        ("B", 2016, "total_without_sites"),
        ("C", 2016, "average_mismatch"),
        ("C", 2016, "age_sum"),
        *[("D", 2016, "surface_sum")] * 2,
    ]
    expect(quality.consistency_audit, expected, rows)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_duplicate_detection_treats_nan_as_null_and_ignores_geometry(
    expect, monkeypatch, max_broadcast
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = [
        make_commune_row("A", population=None),
        make_commune_row("A", population=math.nan, geo_shape="x"),
    ]
    rows += [make_commune_row("B"), make_commune_row(None)] * 2
    rows += [
        make_commune_row("B", commune_name="x", population=None),
        make_commune_row("C"),
    ]
    expected = [("A", 2016, 2, 1, ""), ("B", 2016, 3, 2, "commune_name,population")]
    expect(quality.repeated_commune_years, expected, rows)


def test_department_codes_are_repaired_and_names_are_accent_sensitive(expect):
    rows = [make_commune_row(department=code) for code in ("01", "99", None)]
    rows += [make_commune_row(department_name=" CÔTE-BLEUE")]
    rows += [
        make_commune_row(
            department=" 1", department_name="Cote-Bleue", region_code="R2"
        )
    ]
    expected = [
        ("01", "01", "exact", 2, 1, 0, 0),
        (" 1", "01", "repaired", 1, 0, 1, 1),
        ("99", None, "unknown", 1, None, None, None),
        (None, None, "missing", 1, None, None, None),
    ]
    expect(quality.reconcile_departments, expected, rows, departments=DEPARTMENT_ROWS)


def test_volume_ties_break_by_department_and_zero_total_gives_null_shares(expect):
    other_volumes = [("03", 60), ("02", 60), ("04", 20)]
    rows = RESTATED_ROWS + [
        make_commune_row(d, department=d, res_total_mwh=mwh) for d, mwh in other_volumes
    ]
    leaders = [(1, "01", "Côte-Bleue"), (2, "02", None), (3, "03", None)]
    expected = [(2016, RES, *leader, 60, 30) for leader in leaders]
    expected += [(2016, PRO, *leader, 0, None) for leader in leaders]
    filters = {"sector": [RES, PRO]}
    expect(
        volumes.sector_leaders_by_volume,
        expected,
        rows,
        filters,
        departments=DEPARTMENT_ROWS,
    )


def test_unknown_departments_roll_up_to_null_region(expect):
    rows = [*RESTATED_ROWS, make_commune_row("B", department="99", res_total_mwh=60)]
    expected = [
        ("country", 2016, RES, None, None, None, 2, 30, 120, 4),
        ("region", 2016, RES, "R1", None, None, 1, 20, 60, 3),
        ("region", 2016, RES, None, None, None, 1, 10, 60, 6),
        ("department", 2016, RES, "R1", "01", None, 1, 20, 60, 3),
        ("department", 2016, RES, None, "99", None, 1, 10, 60, 6),
        ("group", 2016, RES, "R1", "01", "G1", 1, 20, 60, 3),
        ("group", 2016, RES, None, "99", "G1", 1, 10, 60, 6),
    ]
    expect(
        volumes.territory_rollup,
        expected,
        rows,
        {"sector": [RES]},
        departments=DEPARTMENT_ROWS,
    )


def test_top_communes_ranks_by_largest_row_and_limits_to_ten(expect):
    rows = [make_commune_row(code) for code in "kjihgfedcba"] + [
        make_commune_row("k", ind_total_mwh=450)
    ]
    expected = [
        ("01", 2016, rank, code, 50, 5) for rank, code in enumerate("abcdefghi", 2)
    ]
    expect(
        volumes.top_communes_per_department,
        [("01", 2016, 1, "k", 500, 50), *expected],
        rows,
    )


def test_concentration_counts_positive_values_only(expect):
    rows = RESTATED_ROWS + [
        make_commune_row(str(mwh), res_total_mwh=mwh) for mwh in (10, 30, 0, -5)
    ]
    expect(volumes.sector_concentration, [(2016, RES, 3, 100, 1 / 3, 60)], rows)


def test_growth_requires_commune_in_consecutive_years(expect):
    rows = [
        *RESTATED_ROWS,
        make_commune_row("A", 2015, res_total_mwh=40),
        make_commune_row("B"),
    ]
    expected = [
        ("01", 2016, RES, 1, 60, 40, 1.5, 2, 0.75),
        ("01", 2016, PRO, 1, 0, 0, None, None, None),
    ]
    filters = {"sector": [RES, PRO]}
    expect(
        volumes.like_for_like_growth,
        expected,
        [*rows, make_commune_row("B", 2014)],
        filters,
    )


def test_band_transitions_require_consecutive_years(expect):
    rows = make_consumption_rows(1, 2, 3, 4, 5, year=2015) + make_consumption_rows(
        40, 20, 30, 10, 50
    )
    transitions = [
        (0, 3, 1, 100),
        (1, 1, 1, 100),
        (2, 2, 1, 100),
        (3, 0, 1, 50),
        (3, 3, 1, 50),
    ]
    expected = [(2016, *transition) for transition in transitions]
    expect(
        band_studies.band_transitions,
        expected,
        rows + make_consumption_rows(1, year=2018),
    )


def test_equal_values_share_a_decile(expect):
    housing = (0, 0, 100, 100, 100)
    expected = [
        (4, 5, 1, 1, 1, *housing),
        (8, 4, 2, 2, 2, *housing),
        (9, 1, 3, 3, 3, *housing),
    ]
    expect(
        band_studies.consumption_deciles,
        expected,
        make_consumption_rows(1, 1, 1, 1, 1, 2, 2, 2, 2, 3),
    )


def test_natural_breaks_put_outlier_in_separate_band(expect):
    expected = [
        (0, None, 1.5, 1, 1, 0),
        (1, 1.5, 2.75, 1, 2, 0),
        (2, 2.75, 51.75, 2, 3.5, 1),
        (3, 51.75, None, 1, 100, 0),
    ]
    expect(
        band_studies.natural_break_bands,
        expected,
        make_consumption_rows(1, 2, 3, 4, 100),
    )


def test_association_rules_require_50_percent_confidence(expect):
    expected = [
        ("housing=3", 1, 4, 2, 0.5, 1),
        ("housing=3", 3, 4, 2, 0.5, 1),
        ("surface=2", 3, 3, 2, 2 / 3, 4 / 3),
        ("surface=2,age=0", 3, 2, 2, 1, 2),
    ]
    filters = {"combination": ["housing=3", "surface=2", "surface=2,age=0"]}
    expect(band_studies.band_association_rules, expected, FOUR_COMMUNES, filters)


def test_typical_communes_break_ties_by_population_then_code(expect):
    rows = [*FOUR_COMMUNES, FOUR_COMMUNES[3] | {"commune_code": "E", "population": 300}]
    expected = [(1, 1, "A", 5, 100, 1), (1, 2, "B", 3, 200, 1)]
    expected += [(3, 1, "E", 5, 300, 3), (3, 2, "C", 5, 100, 3), (3, 3, "D", 5, 100, 3)]
    expect(band_studies.typical_communes, expected, rows)


def test_empty_classes_have_zero_count_and_mode_ties_pick_lowest_class(expect):
    counts = [(1, 0, 1, True), (1, 1, 0, False), (1, 2, 1, False)]
    counts += [(3, 0, 0, False), (3, 1, 0, False), (3, 2, 2, True)]
    expected = [(band, "surface", *rest) for band, *rest in counts]
    expect(bands.band_factor_counts, expected, FOUR_COMMUNES, {"factor": ["surface"]})


def test_thresholds_are_computed_per_department(expect):
    rows = [*FOUR_COMMUNES, make_commune_row("A", department="02", res_avg_mwh=7)]
    expected = [
        ("01", 1, 1, 2, 2, 3, 0, 0, 1, 2),
        ("01", 3, 2, None, 2, 3, 2, 0, 3, 2),
        ("02", 3, 7, None, 1, 3, 2, 0, 3, 2),
    ]
    expect(band_studies.consumption_profile_by_department, expected, rows)


def test_median_is_interpolated_for_even_sized_peer_group(expect):
    expected = [("D", 3, 3, 4, 100, 2.5, 1, 0.6745 * 97.5)]
    expect(
        band_studies.peer_group_outliers, expected, make_consumption_rows(1, 2, 3, 100)
    )


def test_peer_group_with_zero_mad_has_no_outliers(expect):
    expect(band_studies.peer_group_outliers, [], make_consumption_rows(1, 1, 1, 100))


def test_fills_only_years_observed_in_dataset(expect):
    rows = (
        make_consumption_rows(1, year=2011)
        + make_consumption_rows(8, year=2015)
        + make_consumption_rows(10, year=2015)
    )
    rows += [make_commune_row("A", 2012, res_sites=0), make_commune_row("B", 2012)]
    expected = [("A", 2011, 1, False), ("A", 2012, 3, True), ("A", 2015, 9, False)]
    expect(trends.fill_missing_years, [*expected, ("B", 2012, 5, False)], rows)


def test_slope_requires_two_years_and_ratio_requires_consecutive_years(expect):
    rows = (
        make_consumption_rows(1, 1, 1, year=2011)
        + make_consumption_rows(2, year=2012)
        + make_consumption_rows(6, 2, year=2013)
    )
    expected = [
        ("A", 3, 2011, 2013, 2.5, 3),
        ("B", 2, 2011, 2013, 0.5, None),
        ("C", 1, 2011, 2011, None, None),
    ]
    expect(trends.commune_consumption_trend, expected, rows)


def test_ties_use_average_rank_and_constant_column_has_null_correlation(expect):
    pairs = [(1, 1), (2, 1), (3, 2), (4, 8)]
    rows = [
        make_commune_row(res_avg_mwh=consumption, population=population)
        for consumption, population in pairs
    ]
    expected = [
        ("population", 4, 11 / math.sqrt(5 * 34), 4.5 / math.sqrt(5 * 4.5)),
        ("main_residence_pct", 4, None, None),
    ]
    filters = {"column_name": ["population", "main_residence_pct"]}
    expect(models.factor_correlations, expected, rows, filters)


def test_merged_communes_are_summed_and_merger_cycles_keep_original_code(expect):
    mergers = [
        {"old_code": old, "new_code": new} for old, new in ["AB", "BC", "XY", "YX"]
    ]
    rows = [
        *RESTATED_ROWS,
        make_commune_row("C", res_total_mwh=30),
        make_commune_row("X", res_sites=0),
    ]
    expected = [("C", 2016, 2, 30, 90, 3), ("X", 2016, 1, 0, 50, None)]
    expect(
        geography.consumption_on_current_boundaries,
        expected,
        rows,
        commune_mergers=mergers,
    )


def test_infers_double_for_integers_with_nulls_and_string_for_mixed_values(expect):
    first = make_commune_row("01001", population="secret")
    second = make_commune_row("7", None)
    lines = make_line_rows(
        {"a.csv": [HEADER, export_line(first), HEADER, export_line(second), "1;2"]}
    )
    expected = [
        (0, "year", "double", 1, 1, 0, 0, 0),
        (2, "commune_code", "bigint", 0, 2, 0, 0, 1),
        (24, "population", "string", 0, 0, 1, 1, 0),
    ]
    filters = {"position": [0, 2, 24]}
    expect(delimited.infer_export_schema, expected, filters=filters, export_lines=lines)


def test_previous_leader_comes_from_immediately_preceding_year(expect):
    year_departments = [
        (2015, "02"),
        (2015, "01"),
        (2016, "02"),
        (2016, "02"),
        (2016, "01"),
        (2018, "01"),
    ]
    rows = [
        make_commune_row(year=year, department=department)
        for year, department in year_departments
    ]
    expected = [
        (2015, RES, "01", 1, 2, None),
        (2016, RES, "02", 2, 2, "01"),
        (2018, RES, "01", 1, 1, None),
    ]
    expect(
        sectors.sector_leaders_by_year,
        expected,
        [*rows, make_professional_row("B", 2016)],
    )


def test_commune_is_counted_once_using_its_latest_year(expect):
    rows = [
        make_commune_row("A", 2015),
        make_professional_row("A", 2016, "02"),
        make_professional_row("A", 2016),
    ]
    rows += [
        *[make_professional_row("B", 2016)] * 2,
        make_commune_row("C"),
        make_commune_row("D", department="02"),
    ]
    expect(
        sectors.sector_leaders_by_commune, [(PRO, "01", 2, 3), (RES, "02", 1, 1)], rows
    )


def test_sector_spell_continues_through_tie_and_ends_at_missing_year(expect):
    rows = [make_commune_row("A", year) for year in (2011, 2012)]
    rows += [make_professional_row("A", year) for year in (2012, 2013, 2015)]
    expected = [
        ("A", 2011, 2012, RES, None),
        ("A", 2013, 2013, PRO, RES),
        ("A", 2015, 2015, PRO, None),
    ]
    expect(sectors.dominant_sector_spells, expected, rows)


def test_revisions_with_same_timestamp_are_ordered_by_id(expect):
    first = make_commune_row("A", population=None)
    second = make_commune_row("A", population=math.nan)
    feed = [
        make_revision(2, 0, second),
        make_revision(1, 0, first),
        *[make_revision(3, 1, make_commune_row("A"))] * 2,
    ]
    feed += [
        make_revision(4, 2, first, True),
        make_revision(5, 3, first),
        make_revision(6, 0, make_commune_row(None)),
    ]
    expected = [
        (1, "A", 2016, 1, timestamp_for_day(0), timestamp_for_day(0), False, None),
        (2, "A", 2016, 2, timestamp_for_day(0), timestamp_for_day(1), False, ""),
        (
            3,
            "A",
            2016,
            3,
            timestamp_for_day(1),
            timestamp_for_day(2),
            False,
            "population",
        ),
        (4, "A", 2016, 4, timestamp_for_day(2), timestamp_for_day(3), True, None),
        (5, "A", 2016, 5, timestamp_for_day(3), None, False, None),
    ]
    expect(stored_tables.revision_history, expected, commune_revisions=feed)


def test_sector_counts_reflect_updated_withdrawn_and_incomplete_rows(expect):
    rows = [make_commune_row(code) for code in "ABC"]
    feed = [
        make_revision(1, 0, make_professional_row("A", 2016, "02")),
        make_revision(2, 0, rows[1], withdrawn=True),
    ]
    feed += [make_revision(3, 0, make_commune_row("C", population=None))]
    expected = [
        ("01", RES, 3, 0, True, False),
        ("01", PRO, 0, 0, False, False),
        ("02", RES, 0, 0, False, False),
        ("02", PRO, 0, 1, False, True),
    ]
    filters = {"sector": [RES, PRO]}
    expect(
        stored_tables.refresh_sector_counts,
        expected,
        rows,
        filters,
        commune_revisions=feed,
    )


def test_superseded_revision_at_threshold_and_unknown_commune_raise_alerts(expect):
    at_threshold = make_commune_row("A", res_avg_mwh=2)
    in_band = make_commune_row("A", res_avg_mwh=1.5)
    feed = [
        *[make_revision(1, 0, at_threshold)] * 2,
        make_revision(2, 1, in_band),
        make_revision(3, 2, at_threshold, True),
    ]
    feed += [
        make_revision(4, 3, at_threshold | {"res_sites": 0}),
        make_revision(5, 4, make_commune_row("Z", None)),
    ]
    expected = [
        (1, "A", 2016, timestamp_for_day(0), 2, 0, 1),
        (5, "Z", None, timestamp_for_day(4), 5, None, 3),
    ]
    expect(
        revisions.stream_band_revisions,
        expected,
        make_consumption_rows(1, 2, 3, 4),
        commune_revisions=feed,
    )


def test_weeks_start_on_monday_and_one_day_delay_is_not_late(expect):
    row = make_commune_row("A")
    null_key_row = make_commune_row(None, department=None)
    feed = [
        make_revision(1, 0, row, hours_late=24),
        *[make_revision(2, 6.5, row, True, hours_late=36)] * 2,
    ]
    feed += [
        make_revision(3, 7, null_key_row),
        make_revision(4, 0, row) | {"published_at": None},
    ]
    expected = [
        (timestamp_for_day(0), "01", 2, 1, 1, 1, timestamp_for_day(8)),
        (timestamp_for_day(7), None, 1, 0, 0, 0, timestamp_for_day(7)),
        (None, "01", 1, 0, 0, 1, timestamp_for_day(0)),
    ]
    expect(revisions.stream_revision_activity, expected, commune_revisions=feed)
