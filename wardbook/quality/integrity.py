"""Referential integrity checks: orphaned foreign keys between extracts, and values missing from lookups."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import UNKNOWN_GROUP
from wardbook.plans.encounters import distinct_encounters
from wardbook.plans.facilities import (
    ORGANIZATION_KEY,
    build_facility_dimension,
    build_location_dimension,
)
from wardbook.plans.patients import (
    PATIENT_KEY,
    UNKNOWN_COUNTY,
    encode_patients,
    with_county_code,
)
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.schemas import EXTRACT_SCHEMAS

NULL_PLACEHOLDER = "(null)"

# The parent table of each key column, and the foreign keys of each extract.
PARENT_TABLES = {
    "patient_id": "patients",
    "organization_id": "organizations",
    "payer_id": "payers",
    "encounter_id": "encounters",
    "coverage_id": "coverages",
}
FOREIGN_KEYS = {
    "encounters": ("patient_id", "organization_id", "payer_id"),
    "procedure_lines": ("patient_id", "encounter_id"),
    "observations": ("patient_id", "encounter_id"),
    "claim_lines": ("patient_id", "encounter_id", "coverage_id"),
    "coverages": ("patient_id", "payer_id"),
}


def referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total rows, null rows, orphan rows and distinct orphan keys for each of the twelve foreign keys.

    Each table is scanned once. Primary and foreign keys are matched in a single aggregation instead of
    twelve joins, and partial aggregation reduces a skewed key to one row per task before the shuffle.
    """
    tables = open_extracts(spark, source)
    key_references = reduce(
        DataFrame.union,
        (_unpivot_key_references(tables, name) for name in EXTRACT_SCHEMAS),
    )
    reference_counts = [
        F.count_if(F.col("used_in") == table).alias(table) for table in FOREIGN_KEYS
    ]
    key_stats = key_references.groupBy("column_name", "id").agg(
        F.bool_or(F.col("used_in").isNull()).alias("defined"), *reference_counts
    )

    def build_summary_sql(table: str, column: str) -> str:
        column_filter = f"column_name = '{column}'"
        orphan_filter = f"{column_filter} AND id IS NOT NULL AND NOT defined"
        predicates = (column_filter, f"{column_filter} AND id IS NULL", orphan_filter)
        count_exprs = (
            f"coalesce(sum({table}) FILTER (WHERE {predicate}), 0)"
            for predicate in predicates
        )
        return f"'{table}', '{column}', {', '.join(count_exprs)}, count_if({orphan_filter} AND {table} > 0)"

    summaries = [
        build_summary_sql(table, column)
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    output_columns = (
        "table_name, column_name, row_count, null_rows, orphan_rows, orphan_keys"
    )
    return key_stats.selectExpr(
        f"stack({len(summaries)}, {', '.join(summaries)}) AS ({output_columns})"
    )


def lookup_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw values that fall back to a default code, with the number of encounters each affects.

    ``source_count`` is the number of patients or organizations that have the value.
    """
    tables = open_extracts(spark, source)
    patients = with_county_code(encode_patients(tables.patients), tables.gazetteer)
    patient_lookups = {
        "race": ("race", F.col("race1") == UNKNOWN_GROUP),
        "ethnicity": ("ethnicity", F.col("ethncty") == UNKNOWN_GROUP),
        "county": ("county", F.col("patcnty") == UNKNOWN_COUNTY),
    }
    return _count_miss_references(
        _find_misses(patients, PATIENT_KEY, patient_lookups).union(
            find_site_misses(tables)
        ),
        tables,
        PATIENT_KEY,
        ORGANIZATION_KEY,
    )


def summarize_organization_misses(tables: Extracts) -> DataFrame:
    """Return the ``facility`` and ``city`` rows of ``lookup_misses``."""
    return _count_miss_references(find_site_misses(tables), tables, ORGANIZATION_KEY)


def find_site_misses(tables: Extracts) -> DataFrame:
    """Return the organization ``id``, ``lookup`` and ``raw_value`` of each facility name or city with no code."""
    organizations = build_facility_dimension(tables).join(
        build_location_dimension(tables), ORGANIZATION_KEY
    )
    organization_lookups = {
        "facility": ("facility_name", F.col("oshpd_id9") == ""),
        "city": ("hospital_city", ~F.col("city_is_listed")),
    }
    return _find_misses(organizations, ORGANIZATION_KEY, organization_lookups)


def _count_miss_references(
    misses: DataFrame, tables: Extracts, *keys: str
) -> DataFrame:
    references = distinct_encounters(tables.encounters).unpivot(
        [], list(keys), "column_name", "id"
    )
    return (
        misses.join(
            references.groupBy("column_name", "id").count(), ["column_name", "id"]
        )
        .groupBy("lookup", "raw_value")
        .agg(
            F.sum("count").alias("encounter_count"), F.count("*").alias("source_count")
        )
    )


def _unpivot_key_references(tables: Extracts, name: str) -> DataFrame:
    stack_rows = [
        f"'{column}', {column}, string(NULL)"
        for column, table in PARENT_TABLES.items()
        if table == name
    ]
    stack_rows += [
        f"'{column}', {column}, '{name}'" for column in FOREIGN_KEYS.get(name, ())
    ]
    return tables.table(name).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, id, used_in)"
    )


def _find_misses(
    df: DataFrame, key: str, lookups: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    misses = (
        F.when(
            is_miss,
            F.struct(
                F.lit(name).alias("lookup"),
                F.coalesce(raw_column, F.lit(NULL_PLACEHOLDER)).alias("raw_value"),
            ),
        )
        for name, (raw_column, is_miss) in lookups.items()
    )
    key_columns = F.lit(key).alias("column_name"), F.col(key).alias("id")
    return df.select(*key_columns, F.inline(F.array_compact(F.array(*misses))))
