"""Filter the extracts to a study's patients and their related records, and export them as a standalone subset."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import KeyBloomFilter, join_dimension
from wardbook.operators.sizing import (
    is_small,
    materialize_if_large,
    create_small_dataframe,
)
from wardbook.plans.diagnoses import COVERAGE_KEY
from wardbook.plans.encounters import ENCOUNTER_KEY
from wardbook.plans.facilities import ORGANIZATION_KEY
from wardbook.plans.options import STUDY_PRESETS, Cohort, require_one_of
from wardbook.plans.patients import PATIENT_KEY, select_cohort_patients
from wardbook.plans.payers import PAYER_KEY
from wardbook.session import run_concurrently
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.files import exists, is_claimed_output, check_no_input_overlap
from wardbook.sources.positional import NEEDED_LOOKUPS, joined_values
from wardbook.sources.schemas import EXTRACT_SCHEMAS, LINE_TABLES
from wardbook.sources.scratch import materialize, resolve_output_folder
from wardbook.sources.times import with_text_times

log = logging.getLogger(__name__)


class _KeySet:
    """The distinct non-null ``key`` values of some tables, used to filter other tables by semi or anti join."""

    def __init__(self, key: str, *tables: DataFrame):
        self.key = key
        self.ids = materialize(
            reduce(DataFrame.union, (table.select(key) for table in tables))
            .dropna()
            .distinct()
        )
        self.likely = None if is_small(self.ids) else KeyBloomFilter(self.ids, key)

    def among(self, rows: DataFrame) -> DataFrame:
        return self._join(self.likely(rows) if self.likely else rows, "left_semi")

    def not_among(self, rows: DataFrame) -> DataFrame:
        if self.likely is None:
            return self._join(rows, "left_anti")
        return self.likely.dropped(rows).union(
            self._join(self.likely(rows), "left_anti")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_df = rows.withColumn("content", F.hash("*"))
        return join_dimension(
            hashed_df, self.ids, self.key, how, spread_by="content"
        ).select(rows.columns)


def filter_extracts_by_cohort(tables: Extracts, cohort: Cohort) -> dict[str, DataFrame]:
    """Filter the eight extracts to the rows related to ``cohort``, preserving values and duplicates.

    Keeps the cohort's patients, all their encounters, and the lines and observations linked to either. Also keeps all
    rows of coverages linked to those patients or claims, and the organizations and payers that retained rows reference.
    """

    def materialize_subset(rows: DataFrame) -> DataFrame:
        return materialize(with_text_times(rows))

    subsets = {
        "patients": materialize_subset(
            select_cohort_patients(tables, cohort).select(tables.patients.columns)
        )
    }
    patient_keys = _KeySet(PATIENT_KEY, subsets["patients"])
    subsets["encounters"] = materialize_subset(patient_keys.among(tables.encounters))
    encounter_keys = _KeySet(ENCOUNTER_KEY, subsets["encounters"])

    def filter_by_patient_or_encounter(name: str) -> DataFrame:
        lines = tables.table(name)
        return materialize_subset(
            patient_keys.among(lines).union(
                patient_keys.not_among(
                    materialize_if_large(encounter_keys.among(lines))
                )
            )
        )

    subsets.update(
        zip(
            LINE_TABLES,
            run_concurrently(
                tables.patients.sparkSession,
                filter_by_patient_or_encounter,
                LINE_TABLES,
            ),
        )
    )
    coverage_keys = _KeySet(
        COVERAGE_KEY, patient_keys.among(tables.coverages), subsets["claim_lines"]
    )
    subsets["coverages"] = materialize_subset(coverage_keys.among(tables.coverages))
    subsets["organizations"] = _KeySet(ORGANIZATION_KEY, subsets["encounters"]).among(
        tables.organizations
    )
    subsets["payers"] = _KeySet(
        PAYER_KEY, subsets["encounters"], subsets["coverages"]
    ).among(tables.payers)
    return {name: subsets[name] for name in EXTRACT_SCHEMAS}


def export_cohort(
    spark: SparkSession, source: Source, output: str, cohort: Cohort
) -> dict[str, DataFrame]:
    """Write the tables from ``filter_extracts_by_cohort`` to ``output/NAME.csv``, even if empty, and return them.

    ``output/subset_report`` lists the kept and dropped row counts per table. Lookup tables that an abstract needs are
    copied in full if the source has them, unless the user has supplied their own in ``output``.
    """
    tables = open_extracts(spark, source)
    lookup_paths = {name: f"{output}/{name}.csv" for name in NEEDED_LOOKUPS}
    writable_lookups = [
        name
        for name, path in lookup_paths.items()
        if is_claimed_output(spark, path) or not exists(spark, path)
    ]
    lookups_to_copy = [
        name for name in writable_lookups if tables.optional(name) is not None
    ]
    for name in (*EXTRACT_SCHEMAS, *lookups_to_copy):
        check_no_input_overlap(tables.table(name), f"{output}/{name}.csv")
    subsets = filter_extracts_by_cohort(tables, cohort)

    def write_subset(name: str) -> tuple[str, int, int]:
        write_csv(subsets[name], f"{output}/{name}.csv")
        row_count = subsets[name].count()
        return name, row_count, tables.table(name).count() - row_count

    table_counts = run_concurrently(spark, write_subset, subsets)
    run_concurrently(
        spark,
        lambda name: write_csv(tables.table(name), lookup_paths[name]),
        lookups_to_copy,
    )
    report = create_small_dataframe(
        spark, table_counts, "table_name string, kept bigint, dropped bigint"
    )
    write_csv(report.coalesce(1), f"{output}/subset_report")
    log.info("; ".join("%s: kept %d rows, dropped %d" % row for row in table_counts))
    return subsets


def study_export_subset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: str = "contraception",
) -> DataFrame:
    """Export the extracts of a named study, and return each exported row with its values joined by ``|``."""
    require_one_of(study, STUDY_PRESETS, "study")
    subsets = export_cohort(
        spark, source, resolve_output_folder(spark, output), STUDY_PRESETS[study].cohort
    )
    record_dfs = (
        rows.select(F.lit(name), joined_values(EXTRACT_SCHEMAS[name].names))
        for name, rows in subsets.items()
    )
    return reduce(DataFrame.union, record_dfs).toDF("table_name", "record")
