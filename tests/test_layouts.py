"""Tests for record layouts and row serialization."""

import pytest

from wardbook.layouts import (
    DISCHARGE,
    SUBMISSION,
    VERBOSE_SUBMISSION,
    Field,
    Layout,
    Slot,
)
from wardbook.operators.sizing import create_small_dataframe
from wardbook.sources.fixed_width import fixed_width_record, split_records

SMALL_LAYOUT = Layout(
    (
        Field("name", "Name", 5),
        Field("spare", "Spare", 2),
        Field("code1", "Code 1", 2, slot=Slot("codes", 1, "code"), drawn=True),
        Field("days1", "Days 1", 2, "int", slot=Slot("codes", 1, "days")),
        Field("code2", "Code 2", 2, slot=Slot("codes", 2, "code"), drawn=True),
        Field("days2", "Days 2", 2, "int", slot=Slot("codes", 2, "days")),
        Field("amount", "Amount", 4, "bigint", right_aligned=True),
    )
)


@pytest.fixture
def rows(spark):
    entries = [("p", 0), ("abc", -1), (None, 7), ("beyond", 9)]
    values = [
        ("😀é\r\nxyz", entries, 12),
        ("a", entries[:2], 123456),
        (None, None, None),
    ]
    return create_small_dataframe(
        spark,
        values,
        "name string, codes array<struct<code: string, days: int>>, amount bigint",
    )


@pytest.mark.parametrize(
    "layout, size", [(DISCHARGE, 213), (SUBMISSION, 154), (VERBOSE_SUBMISSION, 159)]
)
def test_layouts_have_expected_field_count_and_unique_headers(layout, size):
    assert len(layout) == size
    for descriptive in (False, True):
        assert (
            len({header.lower() for header in layout.header(descriptive).values()})
            == size
        )


def test_submission_record_has_1431_characters():
    positions = {field.name: position for field, position in SUBMISSION.positions()}
    assert SUBMISSION.record_length == 1431
    assert [
        positions[name] for name in ("typcare", "diag_p", "proc_p", "ssn", "unused2")
    ] == [1, 61, 261, 932, 1076]


def test_projection_flattens_slots_and_fills_missing_fields_with_null(rows):
    assert SMALL_LAYOUT.unfilled(rows) == ["spare"]
    assert [tuple(row) for row in SMALL_LAYOUT.project(rows).collect()] == [
        ("😀é\r\nxyz", None, "abc", -1, None, 7, 12),
        ("a", None, "abc", -1, None, None, 123456),
        (None,) * 7,
    ]


def test_texts_returns_projected_values_as_strings(rows):
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in SMALL_LAYOUT.project(rows).collect()
    ]
    assert [
        row[0] for row in rows.select(SMALL_LAYOUT.texts(rows)).collect()
    ] == expected


def test_fixed_width_truncates_and_pads_by_code_points(rows):
    records_df = rows.select(
        fixed_width_record(rows, SMALL_LAYOUT),
        fixed_width_record(rows, SMALL_LAYOUT, blank_draws=True),
    )
    assert [tuple(row) for row in records_df.collect()] == [
        ("😀é  x  ab-1  7   12", "😀é  x    -1  7   12"),
        ("a      ab-1    1234", "a        -1    1234"),
        (" " * 19, " " * 19),
    ]


def test_split_records_round_trips_values_up_to_field_width(rows):
    lines_df = rows.select(fixed_width_record(rows, SMALL_LAYOUT).alias("value"))
    assert [
        tuple(row)
        for row in split_records(lines_df, SMALL_LAYOUT).drop("value").collect()
    ] == [
        ("😀é  x", None, "ab", "-1", None, "7", "12"),
        ("a", None, "ab", "-1", None, None, "1234"),
        (None,) * 7,
    ]
