"""Boundary tests for every threshold in the measures and audits, with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_tables
from wardbook.functions.codes import BIRTH, COIL, IMPLANT
from wardbook.jobs import JOBS

BASE_DATETIME = datetime(2020, 1, 1)


def time(days, seconds=0):
    return f"{BASE_DATETIME + timedelta(days, seconds):%Y-%m-%dT%H:%M:%SZ}"


def date_from_offset(days):
    return (BASE_DATETIME + timedelta(days)).date()


def make_stay(name, start, stop=None, **overrides):
    """Build an inpatient encounter row, using the first character of ``name`` as the patient ID."""
    defaults = {
        "patient_id": name[0],
        "organization_id": "north",
        "encounter_class": "inpatient",
    }
    return {
        "encounter_id": name,
        "start_time": start,
        "stop_time": stop or start,
        **defaults,
        **overrides,
    }


def make_coverage_period(name, start_date, end_date, payer_id="aid"):
    dates = {"start_date": str(start_date), "end_date": end_date and str(end_date)}
    return {"coverage_id": name, "patient_id": name[0], "payer_id": payer_id, **dates}


def procedure(encounter_id, code, days):
    return {
        "encounter_id": encounter_id,
        "patient_id": encounter_id[0],
        "code": code,
        "start_time": time(days),
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, *columns, **tables):
        return collect_sorted_rows(
            JOBS[job_name](spark, write_tables(tmp_path, **tables)).select(
                *columns or "*"
            )
        )

    return run_job


def test_readmission_window_includes_day_30_and_excludes_day_31_and_same_day(run):
    stays = [
        make_stay("a1", time(0), time(2)),
        make_stay("a2", time(32, 86_399), organization_id="south"),
    ]
    stays += [
        make_stay("b1", time(0), time(2, 86_399)),
        make_stay("b2", time(33)),
        make_stay("c1", time(0)),
        make_stay("c2", time(0, 1)),
    ]
    assert [
        row
        for row in run("readmissions_30_day", encounters=stays)
        if row[0].endswith("1")
    ] == [
        ("a1", "a2", 30, True, False),
        ("b1", "b2", 31, False, True),
        ("c1", None, None, False, None),
    ]


def test_gap_of_exactly_24_hours_continues_episode_and_counts_as_transfer(run):
    stays = [
        make_stay("a1", time(0), time(1)),
        make_stay("a2", time(2), organization_id="south"),
        make_stay("a3", time(3, 1)),
    ]
    episodes = run(
        "care_episodes",
        "episode_no",
        "first_encounter_id",
        "stays",
        "hospital_count",
        encounters=stays,
    )
    assert episodes == [(1, "a1", 2, 2), (2, "a3", 1, 1)]
    assert run("transfer_network_rank", encounters=stays) == [
        ("north", 0, 1, pytest.approx(1 / 2.85, abs=1e-12)),
        ("south", 1, 0, pytest.approx(1.85 / 2.85, abs=1e-12)),
    ]


def test_zero_length_stay_does_not_increase_census(run):
    stays = [
        make_stay("a", time(0, 86_399), time(2)),
        make_stay("b", time(0)),
        make_stay("c", time(8)),
    ]
    census = run(
        "daily_census",
        "census_date",
        "admissions",
        "discharges",
        "census",
        "census_7d",
        encounters=stays,
    )
    assert census[:3] == [
        (date_from_offset(0), 2, 1, 1, 1.0),
        (date_from_offset(1), 0, 0, 1, 1.0),
        (date_from_offset(2), 0, 1, 0, 2 / 3),
    ]
    assert census[6:] == [
        (date_from_offset(6), 0, 0, 0, 2 / 7),
        (date_from_offset(7), 0, 0, 0, 1 / 7),
        (date_from_offset(8), 1, 1, 0, 0.0),
    ]


def test_adjacent_stays_do_not_overlap(run):
    stays = [
        make_stay("a1", time(0), time(2)),
        make_stay("a2", time(1)),
        make_stay("a3", time(2, -1), time(3)),
        make_stay("a4", time(3)),
    ]
    assert run("overlapping_stays", encounters=stays) == [
        ("a2", "a", 1, 0),
        ("a3", "a", 1, 1),
    ]


def test_coverage_period_bounds_are_inclusive(run):
    stays = [
        make_stay(f"a{days}", time(days), payer_id="aid") for days in (0, 1, 5, 6)
    ] + [make_stay("a3", time(3))]
    assert run(
        "coverage_eligibility",
        encounters=stays,
        coverages=[make_coverage_period("a", date_from_offset(1), date_from_offset(5))],
    ) == [
        ("a0", 0, False, None),
        ("a1", 1, True, None),
        ("a3", 1, False, None),
        ("a5", 1, True, None),
        ("a6", 0, False, 1),
    ]


def test_continuous_enrollment_allows_gaps_up_to_45_days(run):
    periods = [
        make_coverage_period("a1", date_from_offset(0), date_from_offset(9)),
        make_coverage_period("a2", date_from_offset(55), date_from_offset(59)),
        make_coverage_period("a3", date_from_offset(106), date_from_offset(106)),
    ]
    assert run(
        "continuous_enrollment",
        coverages=[*periods, make_coverage_period("b", "2023-12-31", None)],
    ) == [
        ("a", date_from_offset(0), date_from_offset(59), 15, 2),
        ("a", date_from_offset(106), date_from_offset(106), 1, 1),
        ("b", date(2023, 12, 31), date(2023, 12, 31), 1, 1),
    ]


def test_rolling_year_includes_visits_364_days_apart_but_not_365(run):
    visits = [
        make_stay(f"{patient_id}{i}", time(days), encounter_class="emergency")
        for patient_id, boundary_day in (("a", 364), ("b", 365))
        for i, days in enumerate((0, 100, 100, boundary_day, 900))
    ]
    assert run("frequent_emergency_users", encounters=visits) == [
        ("a", 4, date_from_offset(364), 1, 5)
    ]


def test_contraception_is_immediate_up_to_day_3_and_counts_up_to_day_60(run):
    delays = {"a": -1, "b": 0, "c": 3, "d": 4, "e": 60, "f": 61}
    tables = {
        "encounters": [make_stay(name, time(0, 600)) for name in delays],
        "procedure_lines": [
            *(procedure(name, BIRTH, 0) for name in delays),
            *(
                procedure(f"{name}2", IMPLANT if name == "d" else COIL, days)
                for name, days in delays.items()
            ),
        ],
    }
    assert run(
        "postpartum_contraception",
        "encounter_id",
        "device",
        "days_after",
        "timing",
        **tables,
    ) == [
        ("a", None, None, "none"),
        ("b", "coil", 0, "immediate"),
        ("c", "coil", 3, "immediate"),
        ("d", "implant", 4, "later"),
        ("e", "coil", 60, "later"),
        ("f", None, None, "none"),
    ]


def test_birth_spacing_uses_30_day_months(run):
    # The observation period ends on day 1460.
    lines = [
        procedure("a1", BIRTH, 1101),
        procedure("a", COIL, 1161),
        procedure("a2", BIRTH, 1460),
    ]
    lines += [
        procedure("b1", BIRTH, 1070),
        procedure("b", COIL, 1131),
        procedure("b2", BIRTH, 1430),
    ]
    lines += [procedure("c1", BIRTH, 1000), procedure("c2", BIRTH, 1461)]
    assert run("birth_spacing_survival", procedure_lines=lines) == [
        (False, 0, 4, 0, 1, 1.0),
        (False, 1, 3, 0, 1, 1.0),
        (False, 12, 2, 1, 0, 0.5),
        (False, 15, 1, 0, 1, 0.5),
        (True, 11, 1, 1, 0, 0.0),
    ]


def test_mortality_window_spans_admission_to_30_days_after_discharge(run):
    death_days = {"a": -1, "b": 0, "c": 32, "d": 33}
    patients = [
        {
            "patient_id": name,
            "birth_date": "1950-01-01",
            "death_date": str(date_from_offset(death_days[name])),
        }
        for name in death_days
    ]
    stays = [
        make_stay(
            name, time(0), time(2), organization_id="south" if name == "d" else "north"
        )
        for name in death_days
    ]
    expected = [("north", 3, 2, 1.5, 2 / 1.5), ("south", 1, 0, 0.5, 0.0)]
    assert (
        run("standardized_mortality", patients=patients, encounters=stays) == expected
    )


def test_admission_vitals_cover_first_24_hours_inclusive(run):
    readings = [
        ("Pulse", -1, "50"),
        ("Pulse", 0, "100"),
        ("Pulse", 0, "72"),
        ("Pulse", 0, "72"),
        ("Pulse", 0, "NA"),
    ]
    readings += [("Temperature", 86_400, "37.5"), ("Breathing rate", 86_401, "14")]
    observations = [
        {
            "encounter_id": "a",
            "description": vital_sign,
            "obs_time": time(0, seconds),
            "obs_value": value,
        }
        for vital_sign, seconds, value in readings
    ]
    vitals = run(
        "admission_vitals",
        encounters=[make_stay("a", time(0))],
        observations=observations,
    )
    assert vitals == [("a", 72.0, None, None, 37.5, 3)]


def test_charges_must_reconcile_to_the_cent(run):
    amounts = {
        "a": ["0.10", "0.20", "0.20"],
        "b": ["0.31"],
        "c": ["1.29", "-1"],
        "d": ["0.30", "0,00"],
        "e": [],
    }
    tables = {
        "encounters": [
            make_stay(name, time(0), total_claim_cost="0.3") for name in amounts
        ],
        "claim_lines": [
            {"encounter_id": name, "submitted_amount": amount}
            for name in amounts
            for amount in amounts[name]
        ],
    }
    assert run(
        "charge_reconciliation",
        "encounter_id",
        "line_count",
        "difference",
        "outcome",
        **tables,
    ) == [
        ("a", 2, 0, "match"),
        ("b", 1, Decimal("0.01"), "over"),
        ("c", 2, Decimal("-0.01"), "under"),
        ("d", 2, 0, "bad_amount"),
        ("e", 0, Decimal("-0.30"), "no_claim"),
    ]


def test_slot_overflow_starts_at_26th_entry(run):
    codes_by_encounter = {
        "a": ["1"] * 25,
        "b": ["1"] * 25 + [None],
        "c": ["1"] * 25 + ["2", "1", "2"],
    }
    lines = [
        procedure(name, code, 0)
        for name, codes in codes_by_encounter.items()
        for code in codes
    ]
    assert run("slot_overflow_audit", procedure_lines=lines) == [
        ("procedure", "b", "", 26, 1, 0, None),
        ("procedure", "c", "", 28, 3, 1, "2"),
    ]


def test_code_map_impact_classifies_each_change_type(run):
    mappings = [
        ("1", "A"),
        ("1", " A"),
        ("2", "B"),
        (" 2", "C"),
        ("3", None),
        ("3", "D"),
        ("4", "E"),
        ("4", None),
    ]
    codes_by_encounter = {
        "gained": "3",
        "lost": "4",
        "moved": "41",
        "recoded": "21",
        "unchanged": "12",
    }
    tables = {
        "diagnosis_map": [
            {"source_code": source_code, "icd_code": icd_code}
            for source_code, icd_code in mappings
        ],
        "claim_lines": [
            {"encounter_id": name, "coverage_id": "c", "diagnosis_code": code}
            for name in codes_by_encounter
            for code in codes_by_encounter[name]
        ],
    }
    assert run(
        "code_map_change_impact",
        "encounter_id",
        "old_code",
        "new_code",
        "change_kind",
        **tables,
    ) == [
        ("gained", None, "D", "gained"),
        ("lost", "E", None, "lost"),
        ("moved", "E", "A", "moved"),
        ("recoded", "B", "C", "recoded"),
    ]


def test_one_covered_day_counts_as_member_month(run):
    periods = [
        make_coverage_period("a1", "2019-12-31", "2020-01-01"),
        make_coverage_period("a2", date_from_offset(0), date_from_offset(5)),
        make_coverage_period("a3", date_from_offset(60), date_from_offset(60)),
    ]
    billing_fields = {
        "payer_id": "aid",
        "total_claim_cost": "10",
        "payer_coverage": "7.50",
    }
    stays = [
        make_stay(f"a{days}", time(days), **billing_fields) for days in (30, 31)
    ] + [make_stay("a90", time(90), payer_id="aid")]
    assert run("payer_member_months", coverages=periods, encounters=stays * 2) == [
        ("aid", 2019, 1, 1, 0, 0, 0, 0, 0.0, 0.0),
        ("aid", 2020, 1, 2, 2, 2, Decimal("7.50"), Decimal("2.50"), 3.75, 12000.0),
    ]


def test_incidence_requires_two_full_years_of_coverage(run):
    periods = [make_coverage_period(name, "2019-01-01", "2021-12-31") for name in "ab"]
    periods += [
        make_coverage_period("c", "2019-01-02", "2021-12-31"),
        make_coverage_period("d", "2019-01-01", "2020-12-30"),
    ]
    services = [
        ("a", "2010-05-05"),
        ("a", "2020-05-05"),
        ("b", "2021-01-01"),
        ("c", "2022-01-01"),
        ("d", "2020-01-01"),
    ]
    lines = [
        {"patient_id": name, "service_date": service_date, "diagnosis_code": "1"}
        for name, service_date in services
    ]
    diagnosis_map = [{"source_code": "1", "icd_code": "J18.9"}]
    assert run(
        "diagnosis_incidence",
        coverages=periods,
        claim_lines=lines,
        diagnosis_map=diagnosis_map,
    ) == [
        (2020, "J18", 2, 1, 0, 1, 0.5, 0.0),
        (2021, "J18", 3, 2, 1, 2, 2 / 3, 0.5),
    ]


def test_cohort_includes_age_bounds_and_excludes_patients_without_valid_birth_date(
    spark, tmp_path
):
    birth_dates = {
        "14": "2009-01-01",
        "15": "2008-12-31",
        "50": "1973-01-01",
        "51": "1972-12-31",
        "unknown": "1990-02-30",
    }
    input_dir = write_tables(
        tmp_path,
        patients=[
            {"patient_id": age, "birth_date": dob} for age, dob in birth_dates.items()
        ],
    )
    for age_range, expected_ages in (("15-50", [15, 50]), (None, [14, 15, 50, 51])):
        cohort_df = JOBS["patient_cohort"](
            spark, input_dir, gender=None, ages=age_range, place=None
        )
        assert collect_sorted_rows(cohort_df.select("patient_id", "age")) == [
            (str(age), age) for age in expected_ages
        ]
