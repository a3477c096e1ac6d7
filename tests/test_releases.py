"""Tests for the conforming submission and public-use file against a row-by-row reference implementation."""

import unicodedata
from datetime import datetime
from itertools import zip_longest

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardbook.definitions import load_definition
from wardbook.layouts import DIAGNOSIS_FIELDS, SUBMISSION
from wardbook.plans.conforming import conforming_submission
from wardbook.plans.public_use import QUASI_IDENTIFIERS, public_use_release
from wardbook.quality.specification import check_submission


def parse_submission_record(record):
    return {
        field.name: record[start - 1 : start - 1 + field.width].strip()
        for field, start in SUBMISSION.positions()
    }


def to_ascii_field(text, width):
    ascii_text = unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode()
    return ascii_text[:width].replace("\r", " ").replace("\n", " ").strip()


def get_first_violation(fields):
    birth_date = (
        fields["bthdate"] and f"{datetime.strptime(fields['bthdate'], '%m%d%Y'):%Y%m%d}"
    )
    violations = {
        "facility": not (len(fields["oshpd_id"]) == 6 and fields["oshpd_id"].isdigit()),
        "dates": not ""
        < birth_date
        <= fields["admission_date"]
        <= fields["discharge_date"],
        "diagnosis": not fields["diag_p"],
        "charge": not fields["charge"].isdigit(),
        "payer": not fields["pay_cat_plain"],
    }
    return next((name for name, is_violated in violations.items() if is_violated), None)


def test_cleansing_changes_only_expected_fields(spark, awkward, at_scale):
    raw_records = {
        row[:2]: parse_submission_record(row[3])
        for row in run_sql(
            load_definition("inpatient_submission_fixed_width"), awkward
        )[1]
    }
    field_names = [field.name for field in SUBMISSION]
    csv_records = {
        row[:2]: row[2].split("|")
        for row in run_sql(load_definition("inpatient_submission_csv"), awkward)[1]
    }
    records = conforming_submission(spark, awkward).collect()
    assert len(records) == len(raw_records)
    for row in records:
        expected, actual, untruncated = (
            raw_records[row[:2]],
            parse_submission_record(row.record),
            dict(zip(field_names, csv_records[row[:2]], strict=True)),
        )
        poa_flags = {}
        for code, flag in (
            (untruncated[code], untruncated[flag].upper())
            for code, flag in DIAGNOSIS_FIELDS
            if untruncated[code]
        ):
            poa_flags.setdefault(
                code.replace(".", ""), flag if flag in ("Y", "N", "W") else "U"
            )
        for slot, diagnosis in zip_longest(
            DIAGNOSIS_FIELDS, poa_flags.items(), fillvalue=("", "")
        ):
            expected |= zip(slot, diagnosis)
        expected |= {
            "address": to_ascii_field(untruncated["address"], 40),
            "city": to_ascii_field(untruncated["city"], 30),
        }
        expected |= (
            {"pay_type": "3", "pay_plan": "0000"}
            if untruncated["pay_type"] in ("", "-")
            else {}
        )
        assert actual["pls_wrtin"] == to_ascii_field(untruncated["pls_wrtin"], 24)
        assert actual["sex"] in {"F": "F", "M": "MU"}.get(
            expected["sex"], "U"
        ) and actual["homeless"] in list("YNU")
        expected |= {
            "sex": actual["sex"],
            "state_name": expected["state_name"].replace("Ca", "CA"),
        }
        assert parse_submission_record(
            row.undrawn
        ) == expected and row.fault == get_first_violation(expected)
        assert not (row.fault and row.accepted)
        is_newborn = (
            actual["bthdate"][4:] + actual["bthdate"][:4]
            == actual["admission_date"]
            != ""
        )
        assert (actual["admtype_ns"] == "4") == is_newborn


def test_accepted_records_pass_validation_and_others_are_quarantined(spark, tmp_path):
    # Synthetic patient data.
    base_patient = {
        "birth_date": "1980-01-31",
        "gender": "f",
        "address": "1 Elm Way",
        "city": "Elm",
        "state_name": "Nevada",
    }
    stay_fields = {
        "start_time": "2020-01-01T10:00:00Z",
        "stop_time": "2020-01-02T10:00:00Z",
        "encounter_class": "inpatient",
    }
    defaults = {
        "patient_id": "a",
        "organization_id": "o",
        "payer_id": "p",
        "total_claim_cost": "0",
        "reason_code": "1",
    }
    cases = {
        "good": {},
        "newborn": {"patient_id": "b"},
        "no zip": {"patient_id": "c"},
        "facility": {"organization_id": None, "reason_code": None},
        "dates": {"stop_time": "2019-12-31T10:00:00Z"},
        "diagnosis": {"reason_code": "2"},
        "charge": {"total_claim_cost": "-1"},
        "payer": {"payer_id": "gone"},
    }
    input_dir = write_tables(
        tmp_path / "in",
        patients=[
            {"patient_id": name, **base_patient, **overrides}
            for name, overrides in (
                ("a", {}),
                ("b", {"birth_date": "2020-01-01"}),
                ("c", {"zip": "1"}),
            )
        ],
        encounters=[
            {"encounter_id": name, **stay_fields, **defaults, **overrides}
            for name, overrides in cases.items()
        ],
        procedure_lines=[
            {
                "encounter_id": "good",
                "code": "123456789",
                "description": "Repair of the knee",
                **stay_fields,
            }
        ],
        organizations=[{"organization_id": "o", "organization_name": "NORTH"}],
        hospitals=[{"hospital_name": "NORTH", "facility_id": "100012345"}],
        payers=[{"payer_id": "p", "ownership": "NO_INSURANCE"}],
        diagnosis_map=[{"source_code": "1", "icd_code": "S72.001A"}],
    )
    for _ in range(2):
        records = {
            row.encounter_id: row
            for row in conforming_submission(spark, input_dir, str(tmp_path)).collect()
        }
    assert [records[name].fault for name in cases] == [
        None,
        None,
        None,
        *list(cases)[3:],
    ]
    valid_record = parse_submission_record(records["good"].record)
    assert [
        valid_record[name] for name in ("sex", "state_name", "diag_p", "poa_p")
    ] == ["U", "NV", "S72001A", "U"]
    assert (
        valid_record["proc_p"].startswith("0SQ")
        and parse_submission_record(records["newborn"].record)["admtype_ns"] == "4"
    )

    submission_df = spark.read.text(str(tmp_path / "conforming_submission"))
    assert_same_rows(
        collect_sorted_rows(submission_df),
        [(records[name].record,) for name in ("good", "newborn")],
    )
    assert check_submission(submission_df).where("failures > 0").isEmpty()
    quarantined = {
        row.encounter_id: row
        for row in spark.read.parquet(str(tmp_path / "conforming_quarantine")).collect()
    }
    assert (
        set(quarantined)
        == {name for name, row in records.items() if not row.accepted}
        == set(list(cases)[2:])
    )
    assert quarantined["no zip"].failed_rules == ["patzip_form"]


def test_suppresses_stays_in_groups_below_min_patients(spark, awkward, tmp_path):
    release_df = public_use_release(spark, awkward, str(tmp_path), min_patients=1000)
    assert collect_sorted_rows(
        release_df.select("masked", *QUASI_IDENTIFIERS).distinct()
    ) == [(None, *"*" * 7)]
    assert read_csv_folder(tmp_path / "public_use")[1] == []
