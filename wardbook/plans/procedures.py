"""The 25 procedure slots and the delivery diagnosis-related group (DRG) for each encounter.

The extracts don't flag a principal procedure, so the encounter's first line fills that slot.
Lines are always reduced per encounter before joining to the encounters table. This avoids join skew
from a catch-all account that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import (
    CONTRACEPTIVE_RECODES,
    delivery_group,
    is_delivery,
    major_category,
)
from wardbook.functions.dates import format_ymd, stay_days
from wardbook.functions.draws import weighted_choice
from wardbook.functions.parsing import utc_date
from wardbook.layouts import SLOTS
from wardbook.operators.slots import (
    first_n_per_group,
    concat_ordered_entries,
    collect_slot_arrays,
)
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.options import INPATIENT
from wardbook.sources.extracts import Source, open_extracts
from wardbook.sources.times import time_as_timestamp


def reported_procedure_code() -> Column:
    """Return a line's code, recoding contraceptive procedures by weighted sampling of their reporting codes."""
    sampled_codes = (
        F.when(
            F.col("code") == code, weighted_choice(["line_no"], "procedure", weights)
        )
        for code, weights in CONTRACEPTIVE_RECODES.items()
    )
    return F.coalesce(*sampled_codes, "code")


def build_reported_procedures(procedure_lines: DataFrame) -> DataFrame:
    """Return the source code, reported code and UTC date of each line with a non-null encounter key."""
    return procedure_lines.where(F.col(ENCOUNTER_KEY).isNotNull()).select(
        ENCOUNTER_KEY,
        "line_no",
        F.col("code").alias("source_code"),
        reported_procedure_code().alias("code"),
        utc_date(time_as_timestamp(procedure_lines, "start_time")).alias("day"),
    )


def get_delivery_drgs(procedure_lines: DataFrame) -> DataFrame:
    """Return the DRG (``msdrg``) of each encounter that has a delivery on any line."""
    delivery_lines = procedure_lines.where(
        is_delivery(F.col("code")) & F.col(ENCOUNTER_KEY).isNotNull()
    )
    return delivery_lines.groupBy(ENCOUNTER_KEY).agg(
        delivery_group(F.col("code")).alias("msdrg")
    )


def with_delivery_group(visits: DataFrame, procedure_lines: DataFrame) -> DataFrame:
    """Add ``msdrg`` and its major diagnostic category ``mdc``; both are null if there is no delivery."""
    joined_df = visits.join(get_delivery_drgs(procedure_lines), ENCOUNTER_KEY, "left")
    return joined_df.withColumn("mdc", major_category(F.col("msdrg")))


def with_procedures(visits: DataFrame, reported_procedures: DataFrame) -> DataFrame:
    """Add the ``procedures`` array with each encounter's first 25 rows from ``build_reported_procedures``."""
    slot_arrays = collect_slot_arrays(
        reported_procedures,
        [ENCOUNTER_KEY],
        ["line_no"],
        SLOTS,
        procedures=F.struct("code", "day"),
    )
    return visits.join(slot_arrays, ENCOUNTER_KEY, "left")


def with_procedure_dates(rows: DataFrame) -> DataFrame:
    """Replace ``day`` in each ``procedures`` entry with the formatted date and the days since admission."""
    entries = F.transform(
        "procedures",
        lambda entry: F.struct(
            entry["code"].alias("code"), *_procedure_timing_columns(entry["day"])
        ),
    )
    return rows.withColumn("procedures", entries)


def collect_procedure_lists(reported_procedures: DataFrame) -> DataFrame:
    """Aggregate all rows from ``build_reported_procedures`` into aligned code and date lists per encounter."""
    entries = {"procedure_codes": F.col("code"), "procedure_dates": format_ymd("day")}
    return concat_ordered_entries(
        reported_procedures, [ENCOUNTER_KEY], "line_no", entries
    )


def procedure_slots(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return one row for each of an encounter's first 25 procedure lines; slot 0 is the principal procedure."""
    tables = open_extracts(spark, source)
    slots = first_n_per_group(
        build_reported_procedures(tables.procedure_lines),
        [ENCOUNTER_KEY],
        ["line_no"],
        SLOTS,
    )
    admissions = distinct_encounters(tables.encounters, encounter_class).select(
        ENCOUNTER_KEY, "start_day"
    )
    return slots.join(admissions, ENCOUNTER_KEY).select(
        ENCOUNTER_KEY,
        "slot",
        "source_code",
        "code",
        *_procedure_timing_columns(F.col("day")),
    )


def delivery_drg(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivery DRG and major diagnostic category of each encounter with procedures, using all its lines.

    The order of precedence is cesarean, episiotomy, then normal delivery. Both fields are null if none is present.
    """
    lines = open_extracts(spark, source).procedure_lines.where(
        F.col(ENCOUNTER_KEY).isNotNull()
    )
    drg_df = lines.groupBy(ENCOUNTER_KEY).agg(
        F.count("*").alias("procedure_count"),
        delivery_group(F.col("code")).alias("msdrg"),
    )
    return drg_df.withColumn("mdc", major_category(F.col("msdrg")))


def _procedure_timing_columns(procedure_date: Column) -> list[Column]:
    return [
        format_ymd(procedure_date).alias("proc_date"),
        stay_days("start_day", procedure_date).alias("proc_days"),
    ]
