"""Tests for data quality job outputs and validation of finished submissions."""

import pytest

from tests.support import collect_sorted_rows
from wardbook.layouts import SUBMISSION
from wardbook.operators.sizing import create_small_dataframe
from wardbook.quality.claims import resent_claim_lines, find_duplicate_lines
from wardbook.quality.edits import submission_edit_checks
from wardbook.quality.specification import (
    FIELD_PATTERNS,
    RULE_NAMES,
    check_submission,
    state_specification_check,
)
from wardbook.sources.extracts import open_extracts

# A record that passes every rule. The patient and SSN are synthetic.
VALID_RECORD = {
    **{
        "typcare": "1",
        "oshpd_id": "012345",
        "bthdate": "01311980",
        "sex": "F",
        "ethncty": "E1",
        "race1": "R2R5",
    },
    **{
        "admission_date": "20231230",
        "srcpo_ns": "1",
        "srcroute_ns": "3",
        "admtype_ns": "2",
    },
    **{
        "discharge_date": "20240104",
        "diag_p": "J189",
        "poa_p": "Y",
        "odiag1": "S72001A",
        "opoa1": "N",
    },
    **{
        "proc_p": "10D00Z1",
        "proc_pdt": "20231231",
        "proc_pdy": "1",
        "external_causes": "W19XXXANY920",
    },
    **{
        "ssn": "900112222",
        "disp": "01",
        "charge": "1200",
        "dnr": "N",
        "pls_wrtin": "Korean",
    },
    **{
        "pay_cat_plain": "03",
        "pay_type": "1",
        "pay_plan": "0043",
        "address": "1 Elm Way",
        "city": "Elm",
    },
    **{"state_name": "CA", "patzip": "00501", "country": "US", "homeless": "N"},
}
RULE_VIOLATIONS = {
    **{f"{name}_form": {name: "é"} for name in FIELD_PATTERNS},
    "bthdate_form": {"bthdate": "19800131"},
    "admission_date_form": {"admission_date": "20230230"},
    "discharge_date_form": {"discharge_date": ""},
    "other_diagnosis_form": {"odiag1": "S72.001"},
    "present_on_admission_form": {"opoa1": "n"},
    "procedure_code_form": {"proc_p": "Z0D00Z1"},
    "procedure_date_form": {"proc_pdt": "12312023"},
    "admitted_before_birth": {"bthdate": "12312023"},
    "discharged_before_admission": {
        "admission_date": "20240102",
        "discharge_date": "20240101",
        "proc_pdy": "-2",
    },
    "older_than_120": {"bthdate": "12301902"},
    "newborn_not_born_on_admission": {"admtype_ns": "4", "srcpo_ns": "5"},
    "newborn_point_of_origin": {"admtype_ns": "4", "bthdate": "12302023"},
    "emergency_route_without_emergency": {"admtype_ns": "3", "srcroute_ns": "1"},
    "coverage_disagrees_with_payer": {"pay_cat_plain": "08"},
    "plan_without_managed_care": {"pay_type": "2"},
    "managed_care_without_plan": {"pay_plan": "0000"},
    "repeated_diagnosis": {"odiag2": "J189", "opoa2": "Y"},
    "gap_in_diagnoses": {"odiag24": "E119", "opoa24": "Y"},
    "gap_in_procedures": {"oproc2": "10E0XZZ", "procdt2": "20231231", "procdy2": "1"},
    "flag_without_diagnosis": {"opoa2": "Y"},
    "procedure_without_date": {"oproc1": "10E0XZZ"},
    "procedure_outside_stay": {"proc_pdt": "20240105", "proc_pdy": "6"},
    "procedure_days_disagree_with_dates": {"proc_pdy": "2"},
    "procedure_impossible_for_sex": {"sex": "M"},
    "diagnosis_without_flag": {"opoa1": ""},
    "diagnosis_impossible_for_sex": {"odiag1": "N401"},
    "diagnosis_impossible_at_age": {"odiag1": "P220"},
}


def record(**overrides):
    values = VALID_RECORD | overrides
    pad = {True: str.rjust, False: str.ljust}
    return "".join(
        pad[field.right_aligned](values.get(field.name, ""), field.width)
        for field in SUBMISSION
    )


def test_each_rule_flags_only_its_own_violation(spark, tmp_path):
    lines = {None: record(), "record_length": record()[:-1]} | {
        rule: record(**overrides) for rule, overrides in RULE_VIOLATIONS.items()
    }
    summary = check_submission(
        create_small_dataframe(spark, lines.items(), "fault string, value string"),
        str(tmp_path),
    )
    results = spark.read.parquet(str(tmp_path / "specification_check")).collect()
    assert {row.fault: row.failed_rules for row in results} == {
        None: [],
        **{rule: [rule] for rule in RULE_NAMES},
    }
    assert {row.fault: row.value for row in results} == {**lines, None: None}
    assert collect_sorted_rows(summary) == [
        (rule, len(lines), 1, 1 / len(lines)) for rule in sorted(RULE_NAMES)
    ]


def test_generated_submission_fields_pass_validation(spark, awkward):
    failures = dict(
        state_specification_check(spark, awkward)
        .select("rule_name", "failures")
        .collect()
    )
    guaranteed_rules = (
        "record_length",
        "disp_form",
        "newborn_point_of_origin",
        "plan_without_managed_care",
    )
    assert [failures[rule] for rule in guaranteed_rules] == [0] * 4
    assert failures["bthdate_form"] > 0 and failures["discharged_before_admission"] > 0


def test_each_validated_encounter_is_accepted_or_quarantined_once(
    spark, awkward, awkward_rows, tmp_path
):
    failed_ids = {
        row.encounter_id
        for row in submission_edit_checks(spark, awkward, str(tmp_path)).collect()
    }
    inpatient_ids = {
        row["encounter_id"]
        for row in awkward_rows["encounters"]
        if row["encounter_class"] == "inpatient"
    }
    for status, expected in (
        ("accepted", inpatient_ids - failed_ids),
        ("quarantined", failed_ids),
    ):
        partition_df = spark.read.parquet(
            str(tmp_path / "checked_encounters" / f"status={status}")
        )
        assert expected and sorted(
            row.encounter_id for row in partition_df.collect()
        ) == sorted(expected)


def test_deduplication_removes_only_duplicates_and_is_idempotent(
    spark, awkward, tmp_path
):
    removed = {
        row.line_no
        for row in resent_claim_lines(spark, awkward, str(tmp_path)).collect()
    }
    expected = [
        row
        for row in collect_sorted_rows(open_extracts(spark, awkward).claim_lines)
        if row[0] not in removed
    ]
    assert (
        removed
        and collect_sorted_rows(open_extracts(spark, tmp_path / "cleaned").claim_lines)
        == expected
    )
    with pytest.raises(FileExistsError, match="also the input"):
        resent_claim_lines(spark, tmp_path / "cleaned", str(tmp_path))
    assert resent_claim_lines(spark, tmp_path / "cleaned").count() == 0


def test_duplicate_detection_respects_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (":", None),
        (None, ":"),
        ("1:a", None),
    ]
    lines = [
        (line_no, "claim", *pair) for line_no, pair in enumerate([*pairs, ("a", None)])
    ]
    df = create_small_dataframe(
        spark, lines, "line_no bigint, claim_id string, left string, right string"
    )
    assert collect_sorted_rows(find_duplicate_lines(df)) == [(8, 0, "claim", 2)]
