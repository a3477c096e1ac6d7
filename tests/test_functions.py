"""Tests for column expressions, checked against values computed by hand or with Python libraries."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardbook.functions import codes, dates, parsing, text
from wardbook.functions.draws import uniform_choice, weighted_choice
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.admissions import with_admission_draws
from wardbook.plans.procedures import reported_procedure_code


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(spark, enumerate(values), f"at int, value {data_type}")
    return dict(
        zip(
            values,
            (
                row[1]
                for row in collect_sorted_rows(
                    df.select("at", column_fn(F.col("value")))
                )
            ),
        )
    )


def assert_follows_weights(counts, weights):
    sample_size = sum(counts.values())
    total_weight = sum(weights.values())
    assert set(counts) == set(weights)
    for option, weight in weights.items():
        prob = weight / total_weight
        assert (
            abs(counts[option] - sample_size * prob)
            <= 5 * math.sqrt(sample_size * prob * (1 - prob)) + 3
        )


PARSER_CASES = {
    "time": (
        parsing.valid_time,
        {
            "2020-02-29T23:59:59Z": datetime(2020, 2, 29, 23, 59, 59),
            "1969-12-31T00:00:01Z": datetime(1969, 12, 31, 0, 0, 1),
        },
        [
            "2021-02-29T00:00:00Z",
            "2020-01-01T24:00:00Z",
            "2020-01-01T10:00:60Z",
            "2020-01-01T10:00:00Z\n",
            "2020-01-01",
        ],
    ),
    "date": (
        parsing.valid_date,
        {"2000-02-29": date(2000, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "1900-02-29",
            "2020-6-01",
            " 2020-06-01",
            "2020-06-01T00:00:00Z",
            "0000-01-01",
            "٢٠٢٠-٠١-٠١",
        ],
    ),
    "amount": (
        parsing.valid_amount,
        {
            "007.5": Decimal("7.50"),
            "-0.01": Decimal("-0.01"),
            "999999999999.99": Decimal("999999999999.99"),
        },
        ["1234567890123", "1.234", "1.", ".1", "+1", "1e2", "1,000", " 1", "NaN"],
    ),
    "mixed date": (
        parsing.mixed_form_date,
        {
            "04152023": date(2023, 4, 15),
            "20230415": date(2023, 4, 15),
            "2023-04-15": date(2023, 4, 15),
        }
        | {"11121213": date(1213, 11, 12)},
        ["4152023", "02302023", "2023/04/15", "202304150"],
    ),
}


@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_require_full_format_match(spark, either_plan, kind):
    parser, valid, invalid = PARSER_CASES[kind]
    expected = valid | dict.fromkeys([*invalid, "", None])
    assert evaluate(spark, parser, list(expected)) == expected


def test_utc_date_and_formatting_ignore_session_time_zone(spark, either_plan):
    timestamps = [
        "2020-03-08T02:30:00Z",
        "2020-12-31T23:59:59Z",
        "1969-12-31T23:59:59Z",
        "0001-01-01T00:00:00Z",
    ]
    utc_dates = evaluate(
        spark, lambda value: parsing.utc_date(parsing.valid_time(value)), timestamps
    )
    assert utc_dates == {
        timestamp: date.fromisoformat(timestamp[:10]) for timestamp in timestamps
    }
    formatted = evaluate(
        spark,
        lambda value: parsing.format_utc_timestamp(parsing.valid_time(value)),
        [*timestamps, None],
    )
    assert list(formatted.values()) == [*timestamps, None]


def test_ages_handle_leap_days_and_dates_before_birth(spark):
    days = [
        date(year, 2, 27) + timedelta(days=n)
        for year in (1999, 2000, 2001, 2004, 2009, 2100)
        for n in range(4)
    ]
    pairs = [*product(days, days), (None, days[0]), (days[0], None)]
    years = dates.age_in_years("born", "day")
    df = create_small_dataframe(spark, pairs, "born date, day date")
    ages_df = df.select(
        "*",
        dates.age_in_days("born", "day"),
        years,
        dates.age_band(years, 5),
        dates.age_band(years, 10),
    )
    for birth_date, as_of_date, *result in ages_df.collect():
        if birth_date is None or as_of_date is None:
            assert result == [0, None, None, None]
            continue
        age = relativedelta(as_of_date, birth_date).years
        age_days = (as_of_date - birth_date).days
        assert result == [
            max(age_days, 1) if age_days < 366 else 0,
            age,
            f"{(age + 1) // 5:02d}",
            f"{(age + 1) // 10:02d}",
        ]


def test_weekday_code_starts_on_saturday(spark):
    week = [date(2023, 12, 30) + timedelta(days=n) for n in range(7)]
    assert list(evaluate(spark, dates.weekday_code, week, "date").values()) == list(
        range(7)
    )


RECODE_CASES = {
    "ssn": (
        text.bare_ssn,
        {"900-11-2222": "900112222", "900112222": "900112222", None: "000000001"},
    ),
    "record number": (
        text.record_number,
        {"900-11-2222": "900-11-2222", None: "000000001"},
    ),
    "zip": (text.patient_zip, {"00501-1234": "00501-1234", None: "XXXXX"}),
    "facility": (
        lambda value: text.facility_number(value, 6),
        {"100012345": "012345", "45": "45", None: ""},
    ),
    "charge": (
        lambda value: text.cap_charge(parsing.valid_amount(value)),
        {
            "12345678.90": 9999999,
            "1234.99": 1234,
            "-1.99": -1,
            "-0.5": 0,
            "$5": None,
            None: None,
        },
    ),
    "sex": (codes.sex_code, {"F": "F", "M": "M", "f": "U", None: "U"}),
    "race": (
        codes.race_code,
        {"native": "R1", "other": "R9", "White": "99", None: "99"},
    ),
    "ethnicity": (
        codes.ethnicity_code,
        {"hispanic": "E1", "nonhispanic": "E2", "hispanic ": "99", None: "99"},
    ),
    "language": (
        codes.language_code,
        {"Farsi": "PES", "": "", "english": "-", None: "-"},
    ),
    "coverage": (codes.coverage_type, {"HMO": "1", "POS": "2", "hmo": "-", None: "-"}),
    "plan": (
        lambda value: codes.plan_code(value, {'O"Neil': "0007"}),
        {'O"Neil': "0007", "Corlune": "0000"},
    ),
    "delivery category": (
        codes.delivery_group_category,
        {"788": "788", "807": "807", "999": "", None: ""},
    ),
}


@pytest.mark.parametrize("kind", RECODE_CASES)
def test_recodes_values_and_applies_defaults(spark, kind):
    # The Social Security numbers in these cases are synthetic test data.
    recode_fn, expected = RECODE_CASES[kind]
    assert evaluate(spark, recode_fn, list(expected)) == expected


def test_sampled_frequencies_match_weights(spark):
    lines_df = spark.range(40_000).toDF("line_no")
    languages_df = lines_df.select(
        weighted_choice(["line_no"], "test", codes.LANGUAGE_WEIGHTS).alias("drawn")
    )
    assert_follows_weights(
        dict(languages_df.groupBy("drawn").count().collect()), codes.LANGUAGE_WEIGHTS
    )
    for code, weights in codes.CONTRACEPTIVE_RECODES.items():
        counts_df = (
            lines_df.withColumn("code", F.lit(code))
            .groupBy(reported_procedure_code())
            .count()
        )
        assert_follows_weights(dict(counts_df.collect()), weights)


def test_sampling_is_deterministic_per_key(spark):
    choice_col = uniform_choice(["id"], "test", list("abcdef"))
    shuffled_df = spark.range(500).orderBy(F.rand()).repartition(7)
    assert collect_sorted_rows(
        spark.range(500).select("id", choice_col)
    ) == collect_sorted_rows(shuffled_df.select("id", choice_col))


def test_admission_fields_are_uniform_and_mutually_consistent(spark):
    rows = with_admission_draws(spark.range(30_000), ["id"]).collect()

    def assert_uniform(values, options):
        assert_follows_weights(Counter(values), dict.fromkeys(options, 1))

    assert_uniform((row.srcpo_ns for row in rows if row.admtype_ns == "4"), "56")
    assert_uniform(
        (row.srcpo_ns for row in rows if row.admtype_ns != "4"), "124568DEFG"
    )
    assert_uniform((row.srcroute_ns for row in rows if row.admtype_ns == "1"), "12")
    assert_uniform((row.srcroute_ns for row in rows if row.admtype_ns != "1"), "3")
    assert len(codes.DISPOSITIONS) == 36
    assert_uniform(
        ((row.admtype_ns, row.disp, row.dnr) for row in rows),
        product("123459", codes.DISPOSITIONS, "YN"),
    )
