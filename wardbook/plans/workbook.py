"""The summary workbook that is published with a release: fill rates, demographics and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import delivery_group_category, sex_code
from wardbook.functions.literals import string_array
from wardbook.layouts import DISCHARGE, Layout
from wardbook.operators.sizing import create_small_dataframe
from wardbook.plans.abstracts import build_discharge_rows
from wardbook.plans.encounters import distinct_encounters, with_dates_and_charges
from wardbook.plans.options import INPATIENT, AbstractOptions
from wardbook.plans.patients import PATIENT_KEY, with_ages, join_patients
from wardbook.plans.procedures import with_delivery_group
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize, resolve_output_folder

ALL, UNKNOWN, TOTAL = "ALL", "UNKNOWN", "total"


def data_dictionary(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return one row per layout field, with its ordinal, names, type and position in a fixed-width record."""
    fields = (
        (
            ordinal,
            field.name,
            field.title,
            field.data_type,
            position,
            field.width,
            field.drawn,
        )
        for ordinal, (field, position) in enumerate(layout.positions(), start=1)
    )
    base_schema = (
        "field_position int, field_name string, title string, data_type string"
    )
    return create_small_dataframe(
        spark, fields, f"{base_schema}, first_position int, width int, drawn boolean"
    )


def fill_rates(df: DataFrame, layout: Layout) -> DataFrame:
    """Compute the fraction of rows in which each field of ``layout`` is neither null nor an empty string.

    Rows are first counted by their pattern of populated fields, so only the distinct patterns are exploded.
    """
    fill_flags = layout.texts(df, lambda field, text: f"if({text} = '', '-', 'x')")
    pattern_counts = (
        df.select(F.concat_ws("", fill_flags).alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    zero_count_row = create_small_dataframe(
        df.sparkSession, [("-" * len(layout), 0)], "pattern string, count bigint"
    )
    totals = (
        pattern_counts.union(zero_count_row)
        .select("count", F.posexplode(F.split("pattern", "")).alias("at", "mark"))
        .groupBy("at")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(mark = 'x', count, 0)) AS filled"),
        )
    )
    return totals.select(
        F.get(string_array(field.name for field in layout), "at").alias("field_name"),
        (F.col("at") + 1).alias("field_position"),
        "row_count",
        "filled",
        F.try_divide("filled", "row_count").alias("fill_rate"),
    )


def summarize_demographics(discharges: DataFrame) -> DataFrame:
    """Aggregate discharges, patients, mean length of stay and charges by demographic, per hospital and overall.

    Each discharge contributes to ten cells. Discharges are pre-aggregated and repartitioned by patient
    before the explode, so distinct patients are counted without shuffling ten times as many rows.
    """
    dimensions = {
        "sex": sex_code("sex"),
        "race": F.col("race1"),
        "ethnicity": F.col("ethncty"),
        "age": F.coalesce("agecatdsch10", F.lit(UNKNOWN)),
        TOTAL: F.lit(ALL),
    }
    return (
        discharges.withColumns(dimensions)
        .groupBy(PATIENT_KEY, "organization_id", *dimensions)
        .agg(
            F.count("*").alias("stays"),
            F.count("los").alias("timed_stays"),
            F.sum("los").alias("days"),
            F.sum("charge").alias("charge"),
        )
        .repartition(PATIENT_KEY)
        .select(
            "*",
            F.explode(
                F.map_from_arrays(string_array(dimensions), F.array(*dimensions))
            ),
        )
        .withColumn(
            "hospital",
            F.explode(
                F.array(F.coalesce("organization_id", F.lit(UNKNOWN)), F.lit(ALL))
            ),
        )
        .groupBy(
            "hospital",
            F.col("key").alias("dimension"),
            F.col("value").alias("category"),
        )
        .agg(
            F.sum("stays").alias("discharges"),
            F.count_distinct(PATIENT_KEY).alias("patients"),
            F.try_divide(F.sum("days"), F.sum("timed_stays")).alias("mean_los"),
            F.sum("charge").alias("total_charge"),
        )
    )


def build_demographic_cells(tables: Extracts) -> DataFrame:
    """Apply ``summarize_demographics`` to all inpatient stays of known patients."""
    discharges = join_patients(
        distinct_encounters(tables.encounters, INPATIENT), tables
    )
    return summarize_demographics(with_dates_and_charges(with_ages(discharges)))


def workbook_fill_rates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the sheet of fill rates for the 213 discharge fields.

    The data dictionary for those fields is written alongside it.
    """
    output = resolve_output_folder(spark, output)
    write_csv(
        data_dictionary(spark, DISCHARGE).coalesce(1),
        f"{output}/workbook/data_dictionary",
    )
    # Record and patient numbers are never empty, so use placeholders and skip the sort that assigns them.
    discharges = build_discharge_rows(spark, source, AbstractOptions(), numbered=False)
    discharges = discharges.withColumns(
        dict.fromkeys(("counter", "data_id", "pat_id"), F.lit(0))
    )
    return _write_sheet(
        fill_rates(discharges, DISCHARGE).orderBy("field_position"),
        output,
        "fill_rates",
    )


def workbook_demographics(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the sheet of inpatient discharges by hospital and sex, race, ethnicity or age."""
    return _write_sheet(
        build_demographic_cells(open_extracts(spark, source)), output, "demographics"
    )


def workbook_deliveries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the sheet of inpatient discharges, length of stay and charges by year and delivery group.

    All discharges without a delivery share the empty group.
    """
    tables = open_extracts(spark, source)
    discharges = with_dates_and_charges(
        join_patients(distinct_encounters(tables.encounters, INPATIENT), tables)
    )
    sheet = (
        with_delivery_group(discharges, tables.procedure_lines)
        .groupBy(
            "dsch_yr", delivery_group_category(F.col("msdrg")).alias("delivery_group")
        )
        .agg(
            F.count("*").alias("discharges"),
            F.avg("los").alias("mean_los"),
            F.sum("charge").alias("total_charge"),
        )
    )
    return _write_sheet(sheet, output, "deliveries")


def _write_sheet(sheet: DataFrame, output: str | None, name: str) -> DataFrame:
    sheet = materialize(sheet)
    write_csv(
        sheet, f"{resolve_output_folder(sheet.sparkSession, output)}/workbook/{name}"
    )
    return sheet
