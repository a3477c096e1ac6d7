"""Tests for the edit-distance join against brute force, and for fuzzy matching of misspelled names."""

import random
from itertools import product

import pytest

from tests.support import (
    get_physical_plan,
    read_csv_folder,
    collect_sorted_rows,
    write_tables,
)
from wardbook.cli import main
from wardbook.operators.edit_distance import edit_distance_join
from wardbook.operators.sizing import create_small_dataframe
from wardbook.quality.near_matches import lookup_near_matches


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for diagonal, above, right_char in zip(prev_costs, prev_costs[1:], right):
            costs.append(
                min(diagonal + (left_char != right_char), above + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(
    "edits, max_variants", [(0, 2_048), (2, 2_048), (2, 16), (3, 42)]
)
def test_edit_distance_join_matches_brute_force(spark, edits, max_variants):
    rng = random.Random(edits)
    left, right = (
        [None, *("".join(rng.choices("aé😀", k=rng.randrange(11))) for _ in range(120))]
        for _ in range(2)
    )
    pairs = edit_distance_join(
        *(
            create_small_dataframe(spark, zip(side), "text string")
            for side in (left, right)
        ),
        edits,
        max_variants,
    )
    all_pairs = (
        (*pair, levenshtein(*pair)) for pair in product(set(left[1:]), set(right[1:]))
    )
    assert collect_sorted_rows(pairs) == sorted(
        pair for pair in all_pairs if pair[2] <= edits
    )
    assert "Cartesian" not in get_physical_plan(
        pairs
    ) and "NestedLoop" not in get_physical_plan(pairs)


def test_ranks_fuzzy_matches_for_misspelled_and_suffixed_names(spark, tmp_path):
    sites = [
        (" ST.  MARY hospitl East " + "wing " * 999, "CANON"),
        ("St. Mary", "Nowhere"),
        (None, "CAÑÓN"),
    ]
    hospitals = [
        ("St. Mary Hospital", "1"),
        ("St. Mary", "2"),
        ("  St. Marc", "3"),
        ("St. Marc", None),
        (None, "4"),
    ]
    folder = write_tables(
        tmp_path,
        organizations=[
            dict(
                zip(("organization_id", "organization_name", "city"), (site[1], *site))
            )
            for site in sites
        ],
        encounters=[
            {"encounter_id": str(i), "organization_id": sites[i % 3][1]}
            for i in (0, 1, 2, 3, 3)
        ],
        hospitals=[
            {"hospital_name": name, "facility_id": facility_id}
            for name, facility_id in hospitals
        ],
        gazetteer=[{"city": "Cañón", "county": "Kern", "county_code": "15"}],
    )
    assert collect_sorted_rows(lookup_near_matches(spark, folder)) == [
        ("city", "CANON", 2, "Cañón", "15", 2, 1),
        ("city", "Nowhere", 1, None, None, None, None),
        ("facility", sites[0][0], 2, "St. Marc", None, 1, 3),
        ("facility", sites[0][0], 2, "St. Mary", "2", 0, 1),
        ("facility", sites[0][0], 2, "St. Mary Hospital", "1", 1, 2),
    ]


def test_abstract_applies_only_unambiguous_fuzzy_matches(spark, tmp_path):
    hospitals = {
        "St. Mary Hospital": "1",
        "St. Mary": "2",
        "Elm Clinic A": "3",
        "Elm Clinic B": "4",
        "Oak House": "5",
    }
    sites = {
        "sure": ("OAK  hause east", "FRESMO"),
        "tied": ("Elm Clinic C", "Ava"),
        "short": ("St. Mary Hospitl", None),
        "exact": ("St. Mary", "ADA"),
    }
    stay = {"patient_id": "p", "encounter_class": "inpatient"}
    folder = write_tables(
        tmp_path,
        patients=[{"patient_id": "p"}],
        encounters=[
            {"encounter_id": site, "organization_id": site, **stay} for site in sites
        ],
        organizations=[
            {
                "organization_id": site,
                "organization_name": name,
                "city": city,
                "zip": site,
            }
            for site, (name, city) in sites.items()
        ],
        hospitals=[
            {"hospital_name": name, "facility_id": facility_id}
            for name, facility_id in hospitals.items()
        ],
        gazetteer=[
            {"city": "Fresno", "county_code": "10"},
            {"city": "Ada", "county_code": "11"},
        ],
    )
    main(
        [
            "publish",
            "--input",
            folder,
            "--output",
            str(tmp_path / "out"),
            "--mend-names",
            "2",
        ]
    )
    header, records = read_csv_folder(tmp_path / "out/discharge")
    actual = {
        tuple(record[header.index(name)] for name in ("hplzip", "oshpd_id", "hplcnty"))
        for record in records
    }
    assert actual == {
        ("sure", "5", "10"),
        ("tied", "", "19"),
        ("short", "", "19"),
        ("exact", "2", "11"),
    }
