"""Tests for the fields that extend a basic abstract: DRGs, supplemental fields and translated procedure codes."""

import logging
import re

from tests.support import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardbook.definitions import load_definition
from wardbook.functions.codes import CONTRACEPTIVE_RECODES
from wardbook.plans.abstracts import full_drg_grouping, unfilled_abstract_fields
from wardbook.plans.grouping import (
    CATEGORY_FROM_CODE,
    DELIVERY_FAMILIES,
    RESIDUAL_GROUPS,
    UNGROUPABLE,
)
from wardbook.plans.translation import (
    PCS_CODE_PATTERN,
    procedure_code_translation,
    procedure_crosswalk,
)
from wardbook.sources.extracts import open_extracts


def write_billed_stays(folder, diagnoses, patients=None, **other_tables):
    """Write one inpatient stay per list of ICD codes, using its key as both the encounter ID and the patient ID."""
    codes = {code for stay_codes in diagnoses.values() for code in stay_codes}
    admission = {"encounter_class": "inpatient", "start_time": "2020-01-01T00:00:00Z"}
    return write_tables(
        folder,
        patients=patients or [{"patient_id": name} for name in diagnoses],
        encounters=[
            {"encounter_id": name, "patient_id": name, **admission}
            for name in diagnoses
        ],
        claim_lines=[
            {
                "encounter_id": name,
                "coverage_id": "c",
                "diagnosis_code": code,
                "present_on_admission": "N",
            }
            for name, stay_codes in diagnoses.items()
            for code in stay_codes
        ],
        diagnosis_map=[{"source_code": code, "icd_code": code} for code in codes],
        **other_tables,
    )


def test_every_category_has_residual_drgs():
    assert list(CATEGORY_FROM_CODE) == sorted(CATEGORY_FROM_CODE)
    assert set(CATEGORY_FROM_CODE.values()) == {*RESIDUAL_GROUPS, UNGROUPABLE}


def test_assigns_drg_to_every_discharge(spark, tmp_path):
    diagnoses = {
        "plain": ["I21.4", "I50.9", "J18.9", "W19.XXXA"],
        "complicated": ["I21.4", "J18.9", "N17.9"],
        "severe surgery": ["K35.80", "J18.9", "N17.9", "E11.9", "A41.9"],
        "unsplit group": ["J18.9", "I21.4", "N17.9"],
        "stroke": ["I63.9"],
        "delivery": ["J18.9", "I21.4", "N17.9"],
        "lung cancer": ["C34.90"],
        "heart defect": ["Q21.0"],
        "repeats first": ["I21.4"] * 30 + ["J18.9", "N17.9", "E11.9", "A41.9"],
        "repeats last": ["I21.4", "A41.9", "E11.9", "N17.9", "J18.9"] + ["I21.4"] * 30,
        "malformed": ["12345"],
        "undiagnosed": [],
    }
    procedures = [
        {"encounter_id": "plain", "description": "Scan of the heart"},
        {"encounter_id": "severe surgery", "description": "Open appendectomy"},
        {
            "encounter_id": "delivery",
            "code": "66348005",
            "description": "Repair after birth",
        },
    ]
    drg_df = full_drg_grouping(
        spark, write_billed_stays(tmp_path, diagnoses, procedure_lines=procedures)
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            drg_df.drop("coverage_id", "diag_p", "grouper", "conflict")
        )
    } == {
        "plain": ("316", "05", "M", "0"),
        "complicated": ("315", "05", "M", "2"),
        "severe surgery": ("356", "06", "S", "1"),
        "unsplit group": ("206", "04", "M", "0"),
        "stroke": ("093", "01", "M", "0"),
        "delivery": ("806", "14", "M", "2"),
        "lung cancer": ("206", "04", "M", "0"),
        "heart defect": ("316", "05", "M", "0"),
        "repeats first": ("314", "05", "M", "1"),
        "repeats last": ("314", "05", "M", "1"),
        "malformed": ("999", "00", "X", "0"),
        "undiagnosed": ("999", "00", "X", "0"),
    }


def test_flags_category_conflicting_with_patient_sex_or_age(spark, tmp_path):
    cases = {
        ("F", "1960-01-01", "N40.1"): ("999", "sex"),
        ("M", "1960-01-01", "N40.1"): ("730", None),
        (None, "1960-01-01", "N40.1"): ("730", None),
        ("M", "1990-01-01", "C56.1"): ("999", "sex"),
        ("F", "2011-01-01", "O20.0"): ("833", None),
        ("F", "2011-01-02", "O20.0"): ("999", "age"),
        ("F", "1955-01-01", "O20.0"): ("999", "age"),
        ("F", None, "O20.0"): ("833", None),
        ("M", "2020-01-01", "P22.0"): ("794", None),
        ("M", "2019-01-01", "P22.0"): ("999", "age"),
    }
    patients = [
        {"patient_id": str(case), "gender": case[0], "birth_date": case[1]}
        for case in cases
    ]
    drg_df = full_drg_grouping(
        spark,
        write_billed_stays(
            tmp_path, {str(case): [case[2]] for case in cases}, patients
        ),
    )
    actual = {row.encounter_id: (row.msdrg, row.conflict) for row in drg_df.collect()}
    assert actual == {str(case): expected for case, expected in cases.items()}


def test_supplemental_fields_use_all_registrations_and_claim_lines(spark, tmp_path):
    # These passport numbers are synthetic test data.
    patients = [
        {
            "patient_id": "linked",
            "race": "white",
            "passport": "X1",
            "address": "1 Elm Way",
        },
        {"patient_id": "also registered", "race": "Asian; native", "passport": "X1"},
        {
            "patient_id": "hispanic",
            "race": "black",
            "ethnicity": "Hispanic",
            "county": "No fixed abode",
        },
        {"patient_id": "unknown", "race": "declined"},
    ]
    cause_codes = [f"W{number}.XXXA" for number in range(10, 24)]
    diagnoses = {
        "linked": ["J18.9"] * 30 + ["Y92.0", "Y92.0", "V43.52XA"],
        "hispanic": cause_codes,
        "unknown": [],
    }
    fields_df = unfilled_abstract_fields(
        spark, write_billed_stays(tmp_path, diagnoses, patients)
    )
    assert collect_sorted_rows(
        fields_df.select(
            "encounter_id",
            "race2",
            "race3",
            "race_asian",
            "race_grp",
            "homeless",
            "ecm2",
            "ecm12",
        )
    ) == [
        ("hispanic", None, None, "0", "3", "Y", cause_codes[1], cause_codes[11]),
        ("linked", "R1", "R2", "1", "7", "N", "V43.52XA", None),
        ("unknown", None, None, None, "0", "U", None, None),
    ]
    assert (
        fields_df.where("encounter_id = 'linked'").first().external_causes
        == "Y920   NV4352XAN"
    )


def test_translates_procedures_to_seven_character_codes(spark, tmp_path, caplog):
    cases = [
        ("123456789000001", "Repair of the knee", "0SQ", "description"),
        ("123456789000001", "Repair of the knee", "0SQ", "description"),
        ("123456789000001", "Biopsy", "0SQ", "description"),
        ("123456789000002", "REPAIR of the knee", "0SQ", "description"),
        ("3", "Drainage of something", "0W9", "description"),
        ("4", "Biopsy of the liver", "0FB", "description"),
        ("5", "Scan of the heart", "BW2", "description"),
        ("11466000", "Birth by surgery", "10D00Z1", "crosswalk"),
        ("55", "Review", "0DTJ0ZZ", "crosswalk"),
        ("65200003", None, "0UH9", "drawn"),
        *[("66", "Unheard of", "Z", "provisional")] * 10,
    ]
    procedures = [
        {"code": code, "description": description} for code, description, _, _ in cases
    ]
    folder = write_tables(tmp_path, procedure_lines=[*procedures, {}])
    (tmp_path / "procedure_map.csv").write_text(
        "line_no,source_code,pcs_code\n1,55,0DTJ4ZZ\n2,55,0DTJ0ZZ\n3,66,0DT\n"
    )
    with caplog.at_level(logging.INFO, "wardbook"):
        *lines, uncoded_line = sorted(
            procedure_code_translation(spark, folder, str(tmp_path)).collect()
        )
    for line, (_, _, prefix, basis) in zip(lines, cases, strict=True):
        assert (
            len(line.code) == 7 and line.code.startswith(prefix) and line.basis == basis
        )
        assert bool(re.fullmatch(PCS_CODE_PATTERN, line.code)) == (
            basis != "provisional"
        )
    assert (
        len({line.code for line in lines})
        == len(read_csv_folder(tmp_path / "procedure_crosswalk")[1])
        == 9
    )
    assert uncoded_line.code is None and "provisional: 50.0%" in caplog.text


def test_derived_codes_are_unique_and_do_not_collide_with_supplied_codes(spark):
    lines_df = spark.range(5_000).selectExpr(
        "string(id) AS code", "'Repair' AS description"
    )
    derived_df = procedure_crosswalk(
        open_extracts(spark, {"procedure_lines": lines_df})
    )
    supplied_df = derived_df.selectExpr(
        "1 AS line_no", "'x' || source_code AS source_code", "translation AS pcs_code"
    )
    tables = {
        "procedure_lines": lines_df.union(
            supplied_df.selectExpr("source_code", "NULL")
        ),
        "procedure_map": supplied_df,
    }
    codes = [
        row.translation
        for row in procedure_crosswalk(open_extracts(spark, tables)).collect()
    ]
    assert len({code[:6] for code in codes}) < 5_000 and len(set(codes)) == 10_000


def test_translated_codes_map_back_to_source_codes(
    spark, awkward, awkward_rows, at_scale, tmp_path
):
    lines = procedure_code_translation(spark, awkward, str(tmp_path)).collect()
    reverse_map = {
        translation: source
        for source, translation, *_ in read_csv_folder(
            tmp_path / "procedure_crosswalk"
        )[1]
    }
    reverse_map |= {
        code: source
        for source, codes in CONTRACEPTIVE_RECODES.items()
        for code in codes
    }
    assert {len(line.code) for line in lines if line.source_code} == {7}
    assert {line.line_no: reverse_map.get(line.code) for line in lines} == {
        row["line_no"]: row["code"] for row in awkward_rows["procedure_lines"]
    }


def collect_diagnoses_by_row(folder):
    """Return the principal diagnosis and all mapped diagnosis lines for each abstract row."""
    lines = sorted(run_sql(load_definition("mapped_diagnoses"), folder)[1])
    rows = run_sql(load_definition("abstract_coverage_rows"), folder)[1]
    return {
        row[:2]: (row[2], [line[3:5] for line in lines if line[:2] == row[:2]])
        for row in rows
    }


def test_drg_grouping_matches_python_reference(spark, awkward, awkward_rows, at_scale):
    def get_category(code):
        return (
            CATEGORY_FROM_CODE[
                max(start for start in CATEGORY_FROM_CODE if start <= code)
            ]
            if code
            else UNGROUPABLE
        )

    delivery_drgs = {
        row[0]: row[2] for row in run_sql(load_definition("delivery_drg"), awkward)[1]
    }
    surgical_ids = {
        row["encounter_id"]
        for row in awkward_rows["procedure_lines"]
        if "Repair" in str(row["description"])
    }
    sex_by_patient = {
        row["patient_id"]: row["gender"] for row in awkward_rows["patients"]
    }
    demographics = {
        row[0]: (sex_by_patient[row[1]], row[4])
        for row in run_sql(load_definition("encounter_ages"), awkward)[1]
    }
    expected = []
    for key, (principal, lines) in collect_diagnoses_by_row(awkward).items():
        (sex, age), delivery, conflict = (
            demographics[key[0]],
            delivery_drgs.get(key[0]),
            None,
        )
        category, is_surgical = (
            ("14", delivery != "807")
            if delivery
            else (get_category(principal), key[0] in surgical_ids)
        )
        if delivery:
            conflict = (
                "sex"
                if sex == "M"
                else "age" if age is not None and not 9 <= age <= 64 else None
            )
        if conflict or category == UNGROUPABLE:
            drg_fields = "999", UNGROUPABLE, "X", "0"
        else:
            mcc_drg, cc_drg, base_drg = (
                DELIVERY_FAMILIES.get(delivery)
                or RESIDUAL_GROUPS[category][is_surgical]
            ).split()
            other_count = len(
                {get_category(code) for code, _ in lines} - {category, UNGROUPABLE}
            )
            drg, severity = (
                (mcc_drg, "1")
                if other_count >= 4
                else (cc_drg, "2") if other_count >= 2 else (base_drg, "0")
            )
            drg_fields = (
                drg,
                category,
                "MS"[is_surgical],
                "0" if drg == base_drg else severity,
            )
        expected.append((*key, principal, *drg_fields, "WB01", conflict))
    assert_same_rows(collect_sorted_rows(full_drg_grouping(spark, awkward)), expected)


def test_supplemental_fields_match_python_reference(
    spark, awkward, awkward_rows, at_scale
):
    person_ids = {
        row[0]: row[1]
        for row in run_sql(load_definition("patient_linkage"), awkward)[1]
    }
    patient_ids = {
        row["encounter_id"]: row["patient_id"] for row in awkward_rows["encounters"]
    }
    expected = []
    for key, (_, lines) in collect_diagnoses_by_row(awkward).items():
        linked_rows = [
            row
            for row in awkward_rows["patients"]
            if person_ids[row["patient_id"]] == person_ids[patient_ids[key[0]]]
        ]
        races = {row["race"].lower() for row in linked_rows if row["race"]}
        flags = (
            str(int(race in races)) if races else None for race in ("white", "black")
        )
        expected.append(
            (
                *key,
                *flags,
                *next((line for line in lines if line[0][0] in "VWXY"), (None, None)),
            )
        )
    columns = (
        "encounter_id",
        "coverage_id",
        "race_white",
        "race_black",
        "ecm1",
        "epoa1",
    )
    assert_same_rows(
        collect_sorted_rows(unfilled_abstract_fields(spark, awkward).select(*columns)),
        expected,
    )
