"""The public-use file: k-anonymous discharge records without direct identifiers or exact dates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.codes import sex_code
from wardbook.operators.joins import join_dimension
from wardbook.operators.slots import first_n_per_group
from wardbook.plans.abstracts import select_abstract_visits, build_diagnosis_rows
from wardbook.plans.encounters import ENCOUNTER_KEY, with_dates_and_charges
from wardbook.plans.facilities import with_facility
from wardbook.plans.options import AbstractOptions
from wardbook.plans.patients import PATIENT_KEY, with_ages
from wardbook.plans.payers import join_payers
from wardbook.plans.procedures import with_delivery_group
from wardbook.plans.selection import prefilter_tables
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Fields that could re-identify a patient, in the order they are masked.
QUASI_IDENTIFIERS = (
    "zip3",
    "ethncty",
    "race1",
    "agecatdsch10",
    "sex",
    "oshpd_id",
    "dsch_yr",
)
MASK, UNKNOWN = "*", "UNKNOWN"

_PASSTHROUGH_COLUMNS = ("msdrg", "pay_cat", "los", "charge")


def compute_masking_depths(
    rows: DataFrame, fields: Sequence[str], min_patients: int
) -> DataFrame:
    """Return how many ``fields`` to mask (``masked``) per value combination; null if masking all is insufficient.

    Each step masks one more field of the unresolved combinations. They are resolved once those that share the
    remaining values cover ``min_patients`` distinct patients. To bound group size, only ``min_patients`` patients
    are kept per combination, which is enough to test the threshold, and only unresolved combinations are merged.
    """
    sample_df = first_n_per_group(
        rows.select(*fields, PATIENT_KEY).distinct(),
        fields,
        [PATIENT_KEY],
        min_patients,
    )
    depths_df = sample_df.withColumn("masked", F.lit(None).cast("int"))
    mask_depth = F.col("masked")
    for depth in range(len(fields) + 1):
        group_window = Window.partitionBy(
            *fields[depth:], F.when(mask_depth.isNotNull(), F.xxhash64(*fields))
        )
        patient_count = F.size(
            F.collect_set(F.when(mask_depth.isNull(), F.col(PATIENT_KEY))).over(
                group_window
            )
        )
        depths_df = depths_df.withColumn(
            "masked",
            F.coalesce(mask_depth, F.when(patient_count >= min_patients, depth)),
        )
    return depths_df.where(F.col("slot") == 0).select(*fields, "masked")


def public_use_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Publish inpatient stays, masking ``QUASI_IDENTIFIERS`` until each group has at least ``min_patients`` patients.

    Returns every stay, with the number of masked fields in ``masked``. Stays where it is null are suppressed;
    the rest are written to ``output/public_use`` as CSV, without the encounter key.
    """
    if min_patients < 1:
        raise ValueError("min_patients must be at least 1")
    stays = materialize(_generalize_stays(open_extracts(spark, source)))
    stays_with_depth = join_dimension(
        stays,
        compute_masking_depths(stays, QUASI_IDENTIFIERS, min_patients),
        QUASI_IDENTIFIERS,
        "inner",
        spread_by=ENCOUNTER_KEY,
    )
    masked_columns = {
        name: F.when(F.col("masked") <= index, F.col(name)).otherwise(MASK)
        for index, name in enumerate(QUASI_IDENTIFIERS)
    }
    release_df = materialize(
        stays_with_depth.withColumns(masked_columns).select(
            ENCOUNTER_KEY,
            "masked",
            *QUASI_IDENTIFIERS,
            "diagnoses",
            *_PASSTHROUGH_COLUMNS,
        )
    )

    # Sort before writing, because the join order could leave a patient's stays in adjacent rows.
    published_df = release_df.dropna(subset="masked").drop(ENCOUNTER_KEY)
    write_csv(
        published_df.sortWithinPartitions(published_df.columns),
        f"{resolve_output_folder(spark, output)}/public_use",
    )
    counts_by_depth = dict(release_df.groupBy("masked").count().collect())
    released_counts = [
        counts_by_depth.get(depth, 0) for depth in range(len(QUASI_IDENTIFIERS) + 1)
    ]
    log.info(
        "released with 0, 1, 2 ... fields masked: %s; withheld: %d",
        released_counts,
        counts_by_depth.get(None, 0),
    )
    return release_df


def _generalize_stays(tables: Extracts) -> DataFrame:
    options = AbstractOptions(first_coverage_only=True)
    tables = prefilter_tables(tables, options)
    visits = join_payers(
        with_facility(select_abstract_visits(tables, options), tables), tables
    )
    rows = build_diagnosis_rows(
        with_delivery_group(visits, tables.procedure_lines), tables, options
    )
    diagnosis_codes = F.coalesce(
        F.array_join("diagnoses.icd_code", ";"), F.nullif("diag_p", F.lit(""))
    )
    generalized_df = with_ages(with_dates_and_charges(rows)).withColumns(
        {
            "zip3": F.substring("patzip", 1, 3),
            "sex": sex_code("sex"),
            "diagnoses": diagnosis_codes,
        }
    )
    quasi_identifier_exprs = (
        f"coalesce(nullif(string({name}), ''), '{UNKNOWN}') AS {name}"
        for name in QUASI_IDENTIFIERS
    )
    return generalized_df.selectExpr(
        ENCOUNTER_KEY,
        PATIENT_KEY,
        *quasi_identifier_exprs,
        "diagnoses",
        *_PASSTHROUGH_COLUMNS,
    )
