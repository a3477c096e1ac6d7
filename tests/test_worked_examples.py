"""Test audits and hospital metrics on a small synthetic dataset against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, write_tables
from wardbook.functions.codes import BIRTH, CESAREAN, EPISIOTOMY
from wardbook.jobs import JOBS


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_stay(
    name, patient, organization, payer, year, days, cost, reason=None, kind="inpatient"
):
    timestamps = (f"{year}-01-{1 + day:02d}T00:00:00Z" for day in (0, days))
    return name, patient, organization, payer, *timestamps, cost, reason, kind


TABLES = {
    "patients": table(
        "patient_id gender race ethnicity county state_name",
        ("ann", "F", "white", "hispanic", "Kern County", "California"),
        ("bo", "M", "White", None, "Atlantis", "CA"),
    ),
    "encounters": table(
        "encounter_id patient_id organization_id payer_id start_time stop_time total_claim_cost reason_code "
        "encounter_class",
        *[make_stay("e1", "ann", "north", "aid", 2020, 1, "10.50")] * 2,
        make_stay("e2", "ann", "north", None, 2020, 3, "20", "2"),
        make_stay("e3", "ann", "south", "aid", 2021, 8, "?", "1"),
        make_stay("e4", "bo", "north", "gone", 2021, 0, "-5"),
        make_stay("e5", "nobody", "west", "aid", 2020, 0, "1", "9", "emergency"),
    ),
    "procedure_lines": table(
        "encounter_id code",
        ("e1", BIRTH),
        ("e1", CESAREAN),
        ("e2", BIRTH),
        ("e2", BIRTH),
        ("e5", EPISIOTOMY),
        ("e4",),
    ),
    "claim_lines": table(
        "claim_id encounter_id coverage_id diagnosis_code present_on_admission diagnosis_description service_date "
        "received_date",
        ("c1", "e1", "own", "1", "N", "Flu", "2020-01-02", "02012020"),
        ("c1", "e1", "own", "8", "N", "Rash", "2020-06-06", "2020-06-06"),
        ("c2", "e2", "own", "1", "N", "Flu", "2020-01-04", "20200103"),
        ("c2", "e2", "own", "1", "Y"),
        ("c3", "lost", None, "8", "Y", "Itch", "2020-02-30", "2020-3-1"),
    ),
    "coverages": table(
        "coverage_id patient_id payer_id", ("own", "ann", "aid"), ("own", "ann", "gone")
    ),
    "observations": table(
        "encounter_id description obs_value obs_time",
        *[("e1", "Preferred language", "Farsi", "2020-01-02T00:00:00Z")] * 2,
        ("e1", "Preferred language", "farsi", "soon"),
        ("e2", "Preferred language", "Korean", "2020-01-03T00:00:00Z"),
        ("e3", "Pulse", "60"),
    ),
    "organizations": table(
        "organization_id organization_name city",
        ("north", "NORTH", "ELM"),
        ("south", "SOUTH"),
        ("west", "West", "Elm"),
    ),
    "payers": table("payer_id payer_name ownership", ("aid", "Medicare", "GOVERNMENT")),
    "hospitals": table(
        "hospital_name facility_id", ("NORTH", "100000001"), ("SOUTH", "100000002")
    ),
    "diagnosis_map": table(
        "source_code icd_code", ("1", "J10.1"), ("2", "A00.0"), ("2",)
    ),
    "gazetteer": table("city county county_code", ("Elm", "Kern", "15")),
    "published_totals": table(
        "facility_id report_year sex discharges",
        ("100000001", 2020, "F", 30),
        ("100000002", 2020, "F", 10),
    ),
}

EXPECTED_RESULTS = {
    "encounter_language_answers": [
        ("e1", "Farsi", 2, datetime(2020, 1, 2), True),
        ("e1", "farsi", 1, None, True),
        ("e2", "Korean", 1, datetime(2020, 1, 3), False),
        ("e3", None, 0, None, False),
        ("e4", None, 0, None, False),
    ],
    "referential_integrity": [
        ("encounters", "patient_id", 6, 0, 1, 1),
        ("encounters", "organization_id", 6, 0, 0, 0),
        ("encounters", "payer_id", 6, 1, 1, 1),
        ("procedure_lines", "patient_id", 6, 6, 0, 0),
        ("procedure_lines", "encounter_id", 6, 0, 0, 0),
        ("observations", "patient_id", 5, 5, 0, 0),
        ("observations", "encounter_id", 5, 0, 0, 0),
        ("claim_lines", "patient_id", 5, 5, 0, 0),
        ("claim_lines", "encounter_id", 5, 0, 1, 1),
        ("claim_lines", "coverage_id", 5, 1, 0, 0),
        ("coverages", "patient_id", 2, 0, 0, 0),
        ("coverages", "payer_id", 2, 0, 1, 1),
    ],
    "lookup_misses": [
        ("race", "White", 1, 1),
        ("ethnicity", "(null)", 1, 1),
        ("county", "Atlantis", 1, 1),
        ("facility", "West", 1, 1),
        ("city", "(null)", 1, 1),
    ],
    "claim_receipt_lag": [
        ("c1", date(2020, 1, 2), date(2020, 2, 1), "MMDDYYYY", 30, 2),
        ("c2", date(2020, 1, 4), date(2020, 1, 3), "YYYYMMDD", -1, 2),
        ("c3", None, None, "invalid", None, 1),
    ],
    "approx_heavy_claim_keys": [
        ("encounter_id", "e1", 2, 5),
        ("encounter_id", "e2", 2, 5),
        ("encounter_id", "lost", 1, 5),
        ("coverage_id", "own", 4, 5),
        ("diagnosis_code", "1", 3, 5),
        ("diagnosis_code", "8", 2, 5),
    ],
    "unmapped_diagnosis_codes": [
        ("8", 2, 0, "Itch", 1, 0.5),
        ("2", 0, 1, None, 2, 0.75),
        ("9", 0, 1, None, 3, 1.0),
    ],
    "length_of_stay_by_diagnosis": [
        ("J10.1", 3, 4.0, 3, 8, 8, 30),
        ("", 1, 0.0, 0, 0, 0, -5),
    ],
    "cesarean_rates": [
        ("north", 2020, 2, 1, 0, 1, 0.5, 1 / 3),
        ("west", 2020, 1, 0, 1, 0, 0.0, 1 / 3),
    ],
    "top_procedures_by_hospital": [
        ("north", BIRTH, 1, 2, 2 / 3),
        ("north", CESAREAN, 2, 1, 1 / 3),
    ],
    "hospital_acquired_diagnoses": [("north", 2, 1, 0.5, "1")],
    "county_market_shares": [
        ("15", "100000001", 2, 2 / 3, 1, 5 / 9, 2 / 3),
        ("15", "100000002", 1, 1 / 3, 2, 5 / 9, 1.0),
        ("00", "100000001", 1, 1.0, 1, 1.0, 1 / 3),
    ],
    "payer_mix_trend": [
        (2020, 1, "01", 1, Decimal("10.50"), 0.5, None),
        (2020, 1, "UNKNOWN", 1, 20, 0.5, None),
        (2021, 1, "01", 1, 0, 0.5, 0.5),
        (2021, 1, "UNKNOWN", 1, -5, 0.5, 0.5),
    ],
    "published_totals_comparison": [
        ("100000001", 2020, "F", 2, 30, 1.5, 4 / 3),
        ("100000002", 2020, "F", 0, 10, 0.5, 0.0),
        ("100000001", 2021, "M", 1, None, None, None),
        ("100000002", 2021, "F", 1, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, extracts, job):
    assert_same_rows(
        collect_sorted_rows(JOBS[job](spark, extracts)), EXPECTED_RESULTS[job]
    )


def test_fixed_width_truncates_only_long_codes_and_full_state_name(spark, extracts):
    audit_rows = collect_sorted_rows(
        JOBS["fixed_width_truncation_audit"](spark, extracts)
    )
    expected_truncated = [
        ("oproc1", 284, 7, 2, 2),
        ("proc_p", 261, 7, 2, 2),
        ("state_name", 1066, 2, 3, 24),
    ]
    assert (
        len(audit_rows) == 154
        and [row for row in audit_rows if row[3]] == expected_truncated
    )
