"""Test that extracts bucketed by encounter produce the same abstracts without shuffling their rows."""

import re
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardbook.cli import main
from wardbook.layouts import SUBMISSION
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.abstracts import build_encounter_rows, build_submission_rows
from wardbook.plans.options import AbstractOptions, Cohort
from wardbook.sources.extracts import APART, BUCKETS, open_extracts, open_folders
from wardbook.sources.schemas import ENCOUNTER_TABLES, SCHEMAS
from wardbook.sources.times import with_text_times


def get_operators_above_scans(plan):
    """Return the names of all operators on a path from a Parquet scan to the root of the plan."""
    operators, ancestors = set(), {}
    for indent, name in re.findall(
        r"^([ :+*-]*)(Scan parquet|\w+)", plan.split("\n\n")[0], re.MULTILINE
    ):
        ancestors = {
            depth: op for depth, op in ancestors.items() if depth < len(indent)
        } | {len(indent): name}
        operators.update(ancestors.values() if name == "Scan parquet" else ())
    return operators


@pytest.fixture(scope="module")
def store(spark, awkward, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("a store"))
    main(
        [
            "store-by-encounter",
            "--input",
            awkward,
            "--output",
            store_dir,
            "--buckets",
            "3",
            "--max-rows",
            "30",
        ]
    )
    return open_folders(spark, [store_dir, awkward])


def test_rows_are_stored_once_and_hot_keys_are_excluded_from_buckets(
    spark, store, awkward, awkward_rows
):
    row_counts = Counter(
        row.get("encounter_id")
        for name in ENCOUNTER_TABLES
        for row in awkward_rows[name]
    )
    hot_keys = {key for key, count in row_counts.items() if count > 30}
    unbucketed_keys = set()
    for name in ENCOUNTER_TABLES:
        assert collect_sorted_rows(
            with_text_times(store.table(name))
        ) == collect_sorted_rows(open_extracts(spark, awkward).table(name))
        unbucketed_keys |= {
            row[0]
            for row in collect_sorted_rows(
                store.parts[APART].table(name).select("encounter_id")
            )
        }
        assert not hot_keys & {
            row[0]
            for row in collect_sorted_rows(
                store.parts[BUCKETS].table(name).select("encounter_id")
            )
        }
    assert unbucketed_keys == hot_keys >= {None, "encounter-0"}


def test_bucketed_tables_are_aggregated_and_joined_without_shuffle(
    spark, store, awkward
):
    diagnosis_map_df = create_small_dataframe(
        spark, [(1, "100", "A00")], SCHEMAS["diagnosis_map"].toDDL()
    )

    def get_encounter_plan(tables):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
            return get_physical_plan(
                build_encounter_rows(
                    tables.replacing(diagnosis_map=diagnosis_map_df), AbstractOptions()
                )
            )

    bucketed_plan = get_encounter_plan(store.parts[BUCKETS])
    assert bucketed_plan.count("Bucketed: true") == 5
    assert "SortMergeJoin" in get_operators_above_scans(
        bucketed_plan
    ) and "Exchange" not in get_operators_above_scans(bucketed_plan)
    assert "Exchange" in get_operators_above_scans(
        get_encounter_plan(open_extracts(spark, awkward))
    )


def test_cohort_first_coverages_match_for_bucketed_and_unbucketed_input(
    spark, store, awkward
):
    options = AbstractOptions(None, cohort=Cohort(gender="F"), first_coverage_only=True)
    bucketed_df, unbucketed_df = (
        SUBMISSION.project(build_submission_rows(spark, source, options))
        for source in (store, awkward)
    )
    assert "Bucketed: true" in get_physical_plan(bucketed_df) and (
        expected := collect_sorted_rows(unbucketed_df)
    )
    assert_same_rows(collect_sorted_rows(bucketed_df), expected)


def test_replacing_encounter_table_disables_bucketing(store):
    assert store.replacing(payers=store.payers.limit(1)).parts
    assert not store.replacing(claim_lines=store.claim_lines.limit(1)).parts
