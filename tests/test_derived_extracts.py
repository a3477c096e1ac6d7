"""Tests for extract type inference and study subsets."""

from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest

from tests.support import (
    assert_same_rows,
    read_csv_folder,
    collect_sorted_rows,
    write_tables,
)
from wardbook.cli import main
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.inference import infer_types, cast_columns
from wardbook.plans.publishing import study_abstract_csv
from wardbook.plans.subsets import study_export_subset
from wardbook.sources.schemas import EXTRACT_SCHEMAS

TYPES = [
    ("tinyint", ["-128", "127", "", "0"]),
    ("smallint", ["128"]),
    ("smallint", ["-32768", "32767"]),
    ("int", ["-32769", "2147483647"]),
    ("bigint", ["2147483648", "-" + "9" * 18]),
    ("decimal(5,2)", ["-100", "0.25", "1.0"]),
    ("decimal(2,1)", ["-0.5"]),
    ("decimal(36,18)", ["9" * 18 + "." + "9" * 18]),
    ("date", ["2020-02-29", None]),
    ("timestamp", ["2020-02-29T23:59:59Z"]),
    ("string", [None, ""]),
    ("string", ["2020-02-29", "2020-02-29T23:59:59Z"]),
    ("string", ["2020-02-29", "2021-02-29"]),
    *(
        ("string", ["1", invalid])
        for invalid in (
            "007",
            "1" * 19,
            " 1",
            "1\n",
            "+1",
            "1.",
            ".5",
            "00.5",
            "1e3",
            "٣",
            "NA",
        )
    ),
]


def test_infers_narrowest_lossless_type_for_each_column(spark, at_scale):
    columns = [f"c{i:02d}" for i in range(len(TYPES))]
    raw_df = create_small_dataframe(
        spark,
        zip_longest(*(values for _, values in TYPES)),
        " string, ".join(columns) + " string",
    )
    inferred = collect_sorted_rows(
        infer_types({"full": raw_df, "none": raw_df.select("c00").limit(0)})
    )
    assert [row[2] for row in inferred] == [*(dtype for dtype, _ in TYPES), "string"]
    expected_counts = {
        0: (1, 3, 0, 0, 0, 0),
        5: (1, 1, 2, 0, 0, 0),
        11: (2, 0, 0, 1, 1, 0),
        -1: (0, 0, 0, 0, 0, 0),
    }
    assert {i: inferred[i][3:] for i in expected_counts} == expected_counts

    typed_df = cast_columns(raw_df, dict(row[1:3] for row in inferred[:-1]))
    assert [dtype for _, dtype in typed_df.dtypes] == [dtype for dtype, _ in TYPES]
    parsers = {
        "date": date.fromisoformat,
        "timestamp": lambda text: datetime.fromisoformat(text[:-1]),
    }
    expected = [
        (
            values
            if dtype == "string"
            else [
                parsers.get(dtype, Decimal)(value) if value else None
                for value in values
            ]
        )
        for dtype, values in TYPES
    ]
    assert_same_rows(collect_sorted_rows(typed_df), list(zip_longest(*expected)))


def test_subset_follows_only_declared_foreign_keys(spark, tmp_path):
    def make_rows(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    claims = [
        ("in", "e1"),
        ("in", "e2"),
        (None, "e1", "named"),
        ("out", "e2", "no"),
        (),
    ]
    coverages = [("own", "in"), ("own", "out"), ("named", "out", "aid"), ("no",)]
    input_dir = write_tables(
        tmp_path / "whole",
        patients=make_rows(
            "patient_id gender birth_date",
            ("in", "F", "1990-01-01"),
            ("out", "M", "1990-01-01"),
        ),
        encounters=make_rows(
            "encounter_id patient_id",
            ("e1", "in"),
            ("e1", "in"),
            ("e2", "out"),
            ("e3", None),
        ),
        claim_lines=make_rows("patient_id encounter_id coverage_id", *claims),
        coverages=make_rows("coverage_id patient_id payer_id", *coverages),
        payers=make_rows("payer_id", ("aid",), ("other",)),
        organizations=make_rows("organization_id", ("site",)),
    )
    main(
        [
            "subset",
            "--input",
            input_dir,
            "--output",
            str(tmp_path / "cut"),
            "--gender",
            "F",
        ]
    )
    outputs = {
        name: read_csv_folder(tmp_path / "cut" / f"{name}.csv")
        for name in EXTRACT_SCHEMAS
    }
    assert all(
        header == EXTRACT_SCHEMAS[name].names for name, (header, _) in outputs.items()
    )
    assert {
        name: sorted(row[0] for row in records)
        for name, (_, records) in outputs.items()
        if records
    } == {
        "patients": ["in"],
        "encounters": ["e1", "e1"],
        "claim_lines": ["1", "2", "3"],
        "coverages": ["1", "2", "3"],
        "payers": ["aid"],
    }
    assert ["claim_lines", "3", "2"] in read_csv_folder(
        tmp_path / "cut" / "subset_report"
    )[1]
