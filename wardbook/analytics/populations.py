"""Insured population metrics: cost and admissions per member month, and diagnosis prevalence and incidence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analytics.insurance import continuous_enrollment
from wardbook.functions.parsing import total_amount, valid_amount, valid_date
from wardbook.operators.joins import join_dimension
from wardbook.operators.sizing import materialize_if_large
from wardbook.plans.coverages import coverage_periods
from wardbook.plans.diagnoses import current_diagnosis_map
from wardbook.plans.encounters import distinct_encounters
from wardbook.plans.options import END_OF_RECORDS, INPATIENT
from wardbook.plans.patients import PATIENT_KEY
from wardbook.plans.payers import PAYER_KEY
from wardbook.sources.extracts import Source, open_extracts

YEAR = "report_year"


def build_member_years(coverages: DataFrame, until: date) -> DataFrame:
    """Build a bitmask of ``months`` with any coverage per patient, payer and year. Bit 0 is January."""
    first_month = f"if({YEAR} = year(first_day), month(first_day), 1)"
    last_month = f"if({YEAR} = year(last_day), month(last_day), 12)"
    return (
        coverage_periods(coverages)
        .where(F.col(PAYER_KEY).isNotNull() & (F.col("first_day") <= F.lit(until)))
        .withColumn("last_day", F.least("last_day", F.lit(until)))
        .withColumn(
            YEAR, F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
        )
        .groupBy(PATIENT_KEY, PAYER_KEY, YEAR)
        .agg(
            F.expr(
                f"bit_or(shiftleft(1, {last_month}) - shiftleft(1, {first_month} - 1)) AS months"
            )
        )
    )


def payer_member_months(
    spark: SparkSession, source: Source, until: date = END_OF_RECORDS
) -> DataFrame:
    """Return members, member months, encounters, amounts, and cost and admission rates per payer and year.

    An encounter is included if its payer covered the patient in the month it began. Amounts are included
    only if both the billed and covered amounts are valid. Both sides are aggregated to at most twelve rows
    per member and year before the join, regardless of how many periods or encounters a patient has.
    """
    tables = open_extracts(spark, source)
    join_keys = [PATIENT_KEY, PAYER_KEY, YEAR]
    covered_amount = valid_amount("payer_coverage")
    utilization = (
        distinct_encounters(tables.encounters)
        .groupBy(
            PATIENT_KEY,
            PAYER_KEY,
            F.year("start_day").alias(YEAR),
            F.month("start_day").alias("month"),
        )
        .agg(
            F.count("*").alias("encounter_count"),
            F.count_if(F.col("encounter_class") == INPATIENT).alias("admissions"),
            F.sum(F.when(F.col("cost").isNotNull(), covered_amount)).alias(
                "amount_covered"
            ),
            F.sum(F.col("cost") - covered_amount).alias("amount_uncovered"),
        )
    )
    member_years = materialize_if_large(build_member_years(tables.coverages, until))
    eligible_utilization = (
        utilization.join(member_years, join_keys)
        .where(F.bit_get("months", F.col("month") - 1) == 1)
        .drop("months")
    )
    totals = (
        member_years.unionByName(eligible_utilization, allowMissingColumns=True)
        .groupBy(PAYER_KEY, YEAR)
        .agg(
            F.count("months").alias("members"),
            F.sum(F.bit_count("months")).alias("member_months"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("encounter_count", "admissions")
            ),
            *(
                total_amount(name).alias(name)
                for name in ("amount_covered", "amount_uncovered")
            ),
        )
    )
    return totals.withColumns(
        {
            "covered_per_month": F.col("amount_covered").cast("double")
            / F.col("member_months"),
            "admissions_per_1000": 12_000
            * F.col("admissions")
            / F.col("member_months"),
        }
    )


def diagnosis_incidence(
    spark: SparkSession, source: Source, until: date = END_OF_RECORDS
) -> DataFrame:
    """Compute the yearly prevalence and incidence of each three-character diagnosis category.

    A year's ``population`` is the patients continuously enrolled through that year and the previous one,
    a lookback period for detecting existing conditions. A case is ``incident`` in the year of the
    patient's first claim line in the category, and ``prevalent`` from that year on.
    """
    tables = open_extracts(spark, source)
    first_year = F.year(F.date_sub("spell_start", 1)) + 2
    last_year = F.year(F.date_add("spell_end", 1)) - 1
    spells = continuous_enrollment(spark, tables, until=until).where(
        first_year <= last_year
    )
    eligible_years = materialize_if_large(
        spells.select(PATIENT_KEY, F.sequence(first_year, last_year).alias("years"))
    )
    population_sizes = (
        eligible_years.select(F.explode("years").alias(YEAR))
        .groupBy(YEAR)
        .agg(F.count("*").alias("population"))
    )
    onsets = (
        join_dimension(
            tables.claim_lines,
            current_diagnosis_map(tables.diagnosis_map),
            "diagnosis_code",
            "inner",
            spread_by="line_no",
        )
        .groupBy(PATIENT_KEY, F.substring("icd_code", 1, 3).alias("category"))
        .agg(F.min(F.year(valid_date("service_date"))).alias("onset"))
    )
    case_counts = (
        onsets.join(eligible_years, PATIENT_KEY)
        .withColumn(YEAR, F.explode("years"))
        .where(F.col("onset") <= F.col(YEAR))
        .groupBy(YEAR, "category")
        .agg(
            F.count("*").alias("prevalent"),
            F.count_if(F.col("onset") == F.col(YEAR)).alias("incident"),
        )
    )
    at_risk = F.col("population") - F.col("prevalent") + F.col("incident")
    return case_counts.join(population_sizes, YEAR).select(
        *(YEAR, "category", "population", "prevalent", "incident"),
        at_risk.alias("at_risk"),
        (F.col("prevalent") / F.col("population")).alias("prevalence"),
        F.try_divide("incident", at_risk).alias("incidence"),
    )
