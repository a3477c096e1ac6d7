"""Tests for published files: contents, publishing options and round trips."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_csv_file,
    write_tables,
)
from wardbook.definitions import load_definition
from wardbook.layouts import DISCHARGE
from wardbook.plans import abstracts
from wardbook.plans.options import AbstractOptions, Cohort, InclusiveRange
from wardbook.plans.publishing import (
    discharge_abstract,
    discharge_abstract_verbose,
    publish_abstract,
)
from wardbook.plans.releases import index_diagnoses, load_submission
from wardbook.plans.selection import open_abstract_tables
from wardbook.plans.workbook import workbook_demographics, workbook_fill_rates
from wardbook.sources.extracts import open_folders
from wardbook.sources.scratch import materialize


def make_stay(encounter_id, patient_id, **overrides):
    defaults = {
        "encounter_class": "inpatient",
        "start_time": "2023-12-30T23:30:00Z",
        "stop_time": "2024-01-04T00:10:00Z",
        "organization_id": "site",
        "payer_id": "insurer",
        "total_claim_cost": "12345678.90",
        "reason_code": "1",
    }
    return {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        **defaults,
        **overrides,
    }


def make_claim(coverage_id, code, poa_flag="Y"):
    return {
        "encounter_id": "birth",
        "coverage_id": coverage_id,
        "diagnosis_code": code,
        "present_on_admission": poa_flag,
    }


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    """Write extracts with three stays: a birth with 26 procedures and two coverages, and two stays without claims."""
    # All patients and identifiers are synthetic. The first patient is registered twice.
    mother = {
        "ssn": "900-11-2222",
        "gender": "F",
        "birth_date": "1980-01-31",
        "county": "Kern County",
    }
    procedure = {
        "encounter_id": "birth",
        "code": "123456789",
        "start_time": "2023-12-31T00:05:00Z",
    }
    return write_tables(
        tmp_path_factory.mktemp("ward"),
        patients=[
            {
                "patient_id": "a",
                **mother,
                "race": "asian",
                "address": '1 "Elm" Way, Unit 2',
                "state_name": "CA",
            },
            {"patient_id": "b", "county": "no fixed abode"},
            {"patient_id": "c", **mother, "race": "White"},
            {"patient_id": "never admitted"},
        ],
        encounters=[
            make_stay("again", "c", stop_time="2022-01-01T00:00:00Z"),
            make_stay("birth", "a"),
            make_stay("birth", "a"),
            make_stay("unbilled", "b", payer_id="self", stop_time="soon"),
            make_stay("of a stranger", "unknown"),
            make_stay("visit", "a", encounter_class="emergency"),
        ],
        procedure_lines=[*[procedure] * 25, {**procedure, "code": "11466000"}],
        claim_lines=[
            make_claim("hmo", "unmapped"),
            make_claim("hmo", "2", None),
            make_claim("hmo", "3"),
            make_claim("hmo", "2"),
            make_claim("ppo", "1"),
        ],
        coverages=[
            {"coverage_id": coverage_id, "plan_type": plan_type}
            for coverage_id, plan_type in [
                ("hmo", "PPO"),
                ("hmo", "HMO"),
                ("ppo", "PPO"),
            ]
        ],
        observations=[
            {
                "encounter_id": "birth",
                "description": "Preferred language",
                "obs_value": "Korean",
            }
        ],
        organizations=[
            {
                "organization_id": "site",
                "organization_name": "NORTH",
                "city": "MCOAK",
                "zip": "093301234",
            }
        ],
        payers=[
            {"payer_id": "insurer", "payer_name": "Corlune", "ownership": "PRIVATE"},
            {"payer_id": "self", "payer_name": "Corlune", "ownership": "NO_INSURANCE"},
        ],
        hospitals=[{"hospital_name": " NORTH", "facility_id": "100012345"}],
        diagnosis_map=[
            {"source_code": str(n), "icd_code": code}
            for n, code in enumerate(["J18.9", "O82", "W19.XXXA"], 1)
        ],
        gazetteer=[{"city": "McOak", "county": "Kern", "county_code": "15"}],
    )


def columns(df, *names):
    return [tuple(row) for row in df.select(*names).collect()]


def test_abstract_matches_hand_computed_values(spark, ward):
    abstract = discharge_abstract(spark, ward)
    assert columns(
        abstract,
        "encounter_id",
        "coverage_id",
        "data_id",
        "pat_id",
        "diag_p",
        "pay_type",
        "pay_plan",
    ) == [
        ("birth", "hmo", 1000000001, 100000000001, "O82", "1", "0043"),
        ("birth", "ppo", 1000000002, 100000000001, "J18.9", "2", "0000"),
        ("unbilled", None, 1000000003, 100000000002, "J18.9", "0", "0000"),
        ("again", None, 1000000004, 100000000002, "J18.9", None, "0043"),
    ]
    expected = {
        **{
            "oshpd_id": "012345",
            "oshpd_id9": "100012345",
            "hplzip": "09330",
            "hplcnty": "15",
            "patcnty": "15",
        },
        **{
            "bthdate": "01311980",
            "agdyadm": 0,
            "agyradm": 43,
            "agecatadm": "08",
            "agecatdsch10": "04",
        },
        **{
            "admtdate": "12302023",
            "admtday": 0,
            "qtr_adm": 4,
            "dsch_yr": 2024,
            "los": 5,
            "los_adj": 5,
        },
        **{
            "poa_p": None,
            "odiag1": "W19.XXXA",
            "odiag2": "O82",
            "opoa2": "Y",
            "odiag3": None,
        },
        **{
            "oproc24": "123456789",
            "procdt24": "20231231",
            "procdy24": 1,
            "msdrg": "788",
            "mdc": "14",
        },
        **{
            "ssn": "900112222",
            "abstrec": "900-11-2222",
            "patzip": "XXXXX",
            "race1": "R2",
            "ethncty": "99",
        },
        **{
            "charge": 9999999,
            "pay_cat": "03",
            "pls_abbr": "KOR",
            "typcare": "1",
            "grouper": None,
        },
    }
    assert abstract.select(*expected).first().asDict() == expected


def test_typed_abstract_matches_csv_definition(spark, awkward):
    rows = collect_sorted_rows(discharge_abstract(spark, awkward))
    records = [
        (*row[:2], "|".join("" if value is None else str(value) for value in row[2:]))
        for row in rows
    ]
    assert_same_rows(
        records,
        [
            row[:3]
            for row in run_sql(load_definition("discharge_abstract_csv"), awkward)[1]
        ],
    )


def test_options_filter_rows_and_override_defaults(spark, ward):
    options = AbstractOptions(
        first_coverage_only=True,
        stable_patient_numbers=True,
        plan_codes={"Corlune": "0777"},
    )
    assert columns(
        discharge_abstract(spark, ward, options),
        "encounter_id",
        "coverage_id",
        "pat_id",
        "pay_plan",
    ) == [
        ("birth", "hmo", 100000000001, "0777"),
        ("unbilled", None, 100000000002, "0000"),
        ("again", None, 100000000001, "0777"),
    ]


def test_complete_abstract_has_no_unfilled_fields(spark, ward, tmp_path):
    (tmp_path / "procedure_map.csv").write_text(
        "line_no,source_code,pcs_code\n1,123456789,BY49ZZZ\n"
    )
    tables = open_folders(spark, [ward, str(tmp_path)])
    publication = publish_abstract(
        spark, tables, options=AbstractOptions(complete=True), verbose=True
    )
    header, records = read_csv_folder(publication.path)
    first = dict(zip(header, records[0]))
    assert publication.unfilled == []
    assert (
        first["Race"],
        first["Race 2"],
        first["Race White"],
        first["Normalized Ethnicity"],
    ) == ("R2", "R5", "1", "7")
    assert (first["External Causes of Morbidity 1"], first["MS-DRG Category"]) == (
        "W19.XXXA",
        "S",
    )
    assert first["Principal Procedure Code"] == "BY49ZZZ"


def test_publishes_discharge_file_from_csv_extracts_in_record_order(
    spark, awkward, awkward_rows, at_scale, tmp_path
):
    for name, rows in awkward_rows.items():
        write_csv_file(tmp_path / "in" / f"{name}.csv", name, rows)
    publication = publish_abstract(spark, tmp_path / "in", str(tmp_path / "out"))
    header, records = read_csv_folder(tmp_path / "out" / "discharge")
    _, expected = run_sql(load_definition("discharge_abstract_csv"), awkward)

    assert header[43:50] == [
        "srcroute_ns",
        "admtype_ns",
        "MDC",
        "MSDRG",
        "cat-code",
        "sev-code",
        "grouper",
    ]
    assert sorted("|".join(record) for record in records) == sorted(
        row[2] for row in expected
    )
    assert [int(record[header.index("counter")]) for record in records] == list(
        range(1, len(expected) + 1)
    )
    assert (publication.row_count, len(publication.unfilled)) == (len(expected), 38)


def test_verbose_discharge_file_round_trips_to_typed_abstract(spark, ward):
    typed_df = discharge_abstract(spark, ward).drop("encounter_id", "coverage_id")
    assert collect_sorted_rows(
        discharge_abstract_verbose(spark, ward)
    ) == collect_sorted_rows(typed_df)


def test_parses_csv_once_and_materializes_only_selected_stays(
    spark, awkward_rows, at_scale, tmp_path, monkeypatch
):
    for name, rows in awkward_rows.items():
        write_csv_file(tmp_path / f"{name}.csv", name, rows)
    tables = open_abstract_tables(spark, tmp_path, "gazetteer")
    materialized = []
    for name in awkward_rows:
        (tmp_path / f"{name}.csv").write_text("a second scan would be refused")

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(abstracts, "materialize", materialize_spy)
    abstract = discharge_abstract(
        spark,
        tables,
        AbstractOptions("emergency", InclusiveRange(2020, 2021), Cohort(gender="F")),
    )
    billed_df = abstract.select("encounter_id", "coverage_id").dropna()
    assert (
        collect_sorted_rows(materialized[0].select(billed_df.columns))
        == collect_sorted_rows(billed_df)
        != []
    )


def test_yearly_partitions_cover_every_year_and_are_overwritten_on_rerun(
    spark, ward, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    for years in (InclusiveRange(2020, 2022), InclusiveRange(2022, 2024)):
        publish_abstract(
            spark,
            ward,
            str(tmp_path),
            options=AbstractOptions(years=years),
            yearly=True,
        )
    header, records = read_csv_folder(tmp_path / "discharge")
    partitions = {
        path.name: read_csv_folder(path)
        for path in tmp_path.glob("discharge_by_year/year=*")
    }
    assert partitions == {
        "year=2022": (header, records[2:]),
        "year=2023": (header, []),
        "year=2024": (header, records[:2]),
    }
    assert len(header) == len(DISCHARGE) and len(records) == 3
    assert (tmp_path / "notes.txt").exists()

    diagnoses = index_diagnoses(spark, str(tmp_path / "discharge"), str(tmp_path))
    assert (
        collect_sorted_rows(diagnoses)
        == collect_sorted_rows(spark.read.parquet(str(tmp_path / "diagnoses")))
        == [
            (1000000001, 0, "O82", None, "012345", 2024, False),
            (1000000001, 1, "W19.XXXA", "Y", "012345", 2024, False),
            (1000000001, 2, "O82", "Y", "012345", 2024, True),
            (1000000002, 0, "J18.9", "Y", "012345", 2024, False),
            (1000000003, 0, "J18.9", None, "012345", 2022, False),
        ]
    )


def test_verbose_submission_includes_codes_beyond_slot_limit(spark, ward):
    publication = publish_abstract(spark, ward, layout="submission", verbose=True)
    header, records = read_csv_folder(publication.path)
    assert_same_rows(
        [("|".join(record),) for record in records],
        columns(publication.records(), "record"),
    )
    (birth,) = (
        row
        for row in (dict(zip(header, record)) for record in records)
        if row["Type of Coverage"] == "1"
    )
    assert (birth["Facility Name"], birth["Admission Date"], birth["Patient SSN"]) == (
        "NORTH",
        "20231230",
        "900112222",
    )
    assert (birth["Diagnosis Codes"], birth["Present on Admission"]) == (
        "O82;W19.XXXA;O82",
        ";Y;Y",
    )
    assert birth["Procedure Codes"].split(";") == ["123456789"] * 25 + ["11466000"]


def test_load_submission_quarantines_malformed_fixed_width_lines(spark, ward, tmp_path):
    folder = Path(
        publish_abstract(spark, ward, str(tmp_path), "submission_fixed_width").path
    )
    lines = [
        line
        for path in folder.glob("*.txt")
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    assert [len(line) for line in lines] == [1431] * 4

    # These lines are intentionally malformed.
    malformed = ["too short", lines[0] + " "]
    (folder / "broken.txt").write_text("\n".join(malformed), encoding="utf-8")
    loaded_df = load_submission(spark, str(folder), str(tmp_path))
    assert loaded_df.count() == 4
    assert tuple(loaded_df.where("diagnosis_count = 3").first()) == (
        *(
            "012345",
            date(1980, 1, 31),
            "F",
            date(2023, 12, 30),
            date(2024, 1, 4),
            "O82",
            3,
            "900112222",
        ),
        *(9999999, "03", "0043", '1 "Elm" Way, Unit 2', None, "XXXXX"),
    )
    assert_same_rows(
        collect_sorted_rows(spark.read.text(str(tmp_path / "submission_quarantine"))),
        [(line,) for line in malformed],
    )


def test_fill_rates_are_published_with_data_dictionary(spark, ward, tmp_path):
    workbook_fill_rates(spark, ward, str(tmp_path))
    _, rates = read_csv_folder(tmp_path / "workbook" / "fill_rates")
    _, fields = read_csv_folder(tmp_path / "workbook" / "data_dictionary")
    assert (
        [row[0] for row in rates]
        == [row[1] for row in fields]
        == [field.name for field in DISCHARGE]
    )
    assert ["bthdate", "8", "4", "3", "0.75"] in rates
    assert ["8", "bthdate", "Date of Birth", "string", "46", "8", "false"] in fields


def test_workbook_sheet_is_written_as_csv(spark, ward, tmp_path):
    sheet = workbook_demographics(spark, ward, str(tmp_path))
    header, records = read_csv_folder(tmp_path / "workbook" / "demographics")
    assert header == sheet.columns and len(records) == sheet.count()
    assert ["ALL", "race", "R2", "1", "1", "5.0", "9999999"] in records


@pytest.mark.parametrize(
    "choices, complaint",
    [
        ({"layout": "spreadsheet"}, "unknown layout"),
        ({"study": "astrology"}, "unknown study"),
        ({"yearly": True}, "needs a range"),
        (
            {
                "yearly": True,
                "layout": "submission",
                "options": AbstractOptions(years=InclusiveRange(2020, 2021)),
            },
            "discharge layout",
        ),
    ],
)
def test_rejects_invalid_arguments_before_reading_input(
    spark, tmp_path, choices, complaint
):
    with pytest.raises(ValueError, match=complaint):
        publish_abstract(spark, tmp_path / "absent", **choices)


def test_parses_valid_options_and_rejects_invalid_values():
    assert Cohort.parse("F", "15-50", "Elm, California") == Cohort(
        "F", InclusiveRange(15, 50), "California", "Elm"
    )
    assert Cohort.parse(place="California") == Cohort(state="California")
    with pytest.raises(ValueError, match="city,state"):
        Cohort.parse(place="Elm,")
    for parse, text in (
        (InclusiveRange.parse, "2020"),
        (InclusiveRange.parse, "2021-2020"),
        (AbstractOptions, "Inpatient"),
    ):
        with pytest.raises(ValueError):
            parse(text)
