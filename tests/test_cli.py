"""End-to-end tests for the command-line interface."""

import pytest

from tests.support import read_csv_folder, collect_sorted_rows, write_csv_file
from wardbook.cli import main
from wardbook.plans.coverages import coverage_table
from wardbook.streaming.registers import patient_language_table


def test_publish_applies_options(spark, data_dir, tmp_path):
    path_args = ["--input", str(data_dir / "sf0.001"), "--output", str(tmp_path)]
    options = "--layout submission --encounter-class emergency --years 2016-2020 --gender F --country MX"
    main(["publish", *path_args, *options.split()])
    header, records = read_csv_folder(tmp_path / "submission")
    distinct_values = dict(zip(header, map(set, zip(*records))))
    assert (
        distinct_values["Sex"],
        distinct_values["Patient Address - Country Code"],
    ) == ({"F"}, {"MX"})
    assert (
        "2016"
        <= min(distinct_values["Discharge Date"])
        <= max(distinct_values["Discharge Date"])
        < "2021"
    )


def test_run_writes_result_alongside_job_output_files(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "workbook_deliveries",
            "--input",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "workbook_deliveries.parquet"))
    assert (
        result_df.count()
        == len(read_csv_folder(tmp_path / "workbook" / "deliveries")[1])
        > 0
    )


def test_run_passes_parameters_to_job(spark, awkward, tmp_path, capsys):
    command = ["run", "patient_cohort", "--input", awkward, "--output", str(tmp_path)]
    main([*command, "--set", "ages=0-1", "--set", "as_of=2001-02-28"])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "patient_cohort.parquet"))
        .select("age")
        .distinct()
    ) == [(1,)]
    with pytest.raises(SystemExit):
        main([*command, "--set", "colour=blue"])
    assert "expected one of gender, ages, place, as_of" in capsys.readouterr().err


def test_published_files_can_be_loaded_validated_and_indexed(
    spark, data_dir, tmp_path, capsys
):
    def run_cli(command, input_dir, *options):
        main([command, "--input", str(input_dir), "--output", str(tmp_path), *options])

    run_cli("publish", data_dir / "sf0.001", "--layout", "submission_fixed_width")
    run_cli("load-submission", tmp_path / "submission_fixed_width")
    run_cli("check-submission", tmp_path / "submission_fixed_width")
    assert "homeless_form" in capsys.readouterr().out
    run_cli("publish", data_dir / "sf0.001")
    run_cli("index-diagnoses", tmp_path / "discharge")
    submitted_total = (
        spark.read.parquet(str(tmp_path / "submission_records"))
        .selectExpr("sum(diagnosis_count)")
        .first()
    )
    assert (
        spark.read.parquet(str(tmp_path / "diagnoses")).count()
        == submitted_total[0]
        > 0
    )


def test_imports_exports_and_merges_coverage_batches(spark, tmp_path, capsys):
    command = [
        "import-export",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "tables"),
    ]
    (tmp_path / "csv").mkdir()
    for content, expected_error in (
        (None, "no export files"),
        ("ID,NAME\n1,Aid\n", "too few for payers"),
    ):
        if content:
            (tmp_path / "csv" / "payers.csv").write_text(content)
        with pytest.raises(SystemExit):
            main(command)
        assert expected_error in capsys.readouterr().err
    (tmp_path / "csv" / "payers.csv").write_text(
        "A,B,C,D\n1,Aid,GOVERNMENT,\n2,Oak,PRIVATE,\n3,Elm,PRIVATE,\n"
    )
    main([*command, "--plan-codes", '{"Oak": "0123"}'])
    assert capsys.readouterr().out.splitlines() == [
        "imported payers",
        "extracts still needed: patients, encounters, procedure_lines, claim_lines, coverages, observations, "
        "organizations",
        "lookups still needed: hospitals, diagnosis_map, gazetteer",
        "insurers without a plan code: Elm",
    ]

    write_csv_file(tmp_path / "run" / "1.csv", "coverages", [{"coverage_id": "c"}] * 2)
    main(
        ["merge-coverages", "--input", str(tmp_path / "run"), "--output", str(tmp_path)]
    )
    merged_df = coverage_table(spark, str(tmp_path / "current_coverages")).read()
    assert collect_sorted_rows(merged_df.select("coverage_id", "statements")) == [
        ("c", 2)
    ]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    observation = {
        "patient_id": "a",
        "description": "Preferred language",
        "obs_value": "Farsi",
    }
    write_csv_file(
        tmp_path / "observations" / "1.csv",
        "observations",
        [{**observation, "obs_time": "2020-01-01T00:00:00Z"}],
    )
    main(
        [
            "stream",
            "patient_language",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )
    table = patient_language_table(spark, str(tmp_path / "patient_language"))
    assert collect_sorted_rows(table.read().select("patient_id", "latest_answer")) == [
        ("a", "Farsi")
    ]


@pytest.mark.parametrize(
    "options, complaint",
    [
        ("--yearly", "needs a range"),
        ("--years 2020", "first-last"),
        ("--encounter-class home", "invalid choice"),
        ("", "no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
                *options.split(),
            ]
        )
    assert complaint in capsys.readouterr().err
