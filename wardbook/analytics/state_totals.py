"""Comparison, calibration weighting and stratified sampling against published state totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.draws import uniform_hash
from wardbook.operators.joins import join_dimension
from wardbook.operators.raking import rake
from wardbook.operators.windows import total, with_running_measures
from wardbook.plans.encounters import ENCOUNTER_KEY, distinct_encounters
from wardbook.plans.facilities import with_facility
from wardbook.plans.options import INPATIENT
from wardbook.plans.patients import join_patients
from wardbook.sources.delimited import write_csv
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

CELL_KEYS = ["facility_id", "report_year", "sex"]
STRATUM_KEYS = ["facility_id", "sex"]


def reportable_discharges(tables: Extracts) -> DataFrame:
    """Return inpatient encounters of known patients at registered facilities, with their ``CELL_KEYS`` columns."""
    encounters = with_facility(
        join_patients(distinct_encounters(tables.encounters, INPATIENT), tables),
        tables,
        "inner",
    )
    return encounters.where(F.col("oshpd_id9") != "").select(
        ENCOUNTER_KEY,
        F.col("oshpd_id9").alias("facility_id"),
        F.year("stop_day").alias("report_year"),
        "sex",
    )


def published_totals_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare observed and published discharge counts per facility, year and sex.

    The dataset is smaller than the statewide data, so ``expected`` scales each year's published counts to
    the observed total of the cells that have a published count. A ``ratio`` of 1 is a perfect match.
    """
    tables = open_extracts(spark, source)
    discharges = reportable_discharges(tables).where(
        F.col("sex").isin("F", "M") & F.col("report_year").isNotNull()
    )
    observed_counts = discharges.groupBy(*CELL_KEYS).agg(F.count("*").alias("observed"))
    cells = observed_counts.join(
        tables.published_totals.withColumnRenamed("discharges", "published"),
        CELL_KEYS,
        "full",
    )
    year_window = Window.partitionBy("report_year")
    matched_total = F.sum(
        F.when(F.col("published").isNotNull(), F.col("observed"))
    ).over(year_window)
    expected = F.try_divide(
        F.col("published").cast("double") * matched_total,
        F.sum("published").over(year_window),
    )
    comparison = cells.fillna({"observed": 0}).withColumn("expected", expected)
    return comparison.withColumn("ratio", F.try_divide("observed", "expected"))


def calibration_weights(
    spark: SparkSession, source: Source, passes: int = 50
) -> DataFrame:
    """Compute a weight per discharge so that weighted counts match the published totals by facility, year and sex.

    Discharges in a cell share a weight, so raking runs on cell counts, with at most one row per
    published total. Totals for a facility, year or sex with no discharges are excluded.
    """
    tables = open_extracts(spark, source)
    targets = tables.published_totals.where(F.col("discharges") > 0).withColumnRenamed(
        "discharges", "target"
    )
    discharges = materialize(reportable_discharges(tables))
    observed_counts = discharges.groupBy(*CELL_KEYS).agg(F.count("*").alias("rows"))
    cells = targets.join(observed_counts, CELL_KEYS, "left").fillna({"rows": 0})
    min_margin_count = F.least(
        *(F.sum("rows").over(Window.partitionBy(margin)) for margin in CELL_KEYS)
    )
    eligible_cells = materialize(
        cells.withColumn("fewest", min_margin_count).where(F.col("fewest") > 0)
    )
    weighted_discharges = join_dimension(
        discharges,
        rake(eligible_cells, CELL_KEYS, passes),
        CELL_KEYS,
        "inner",
        spread_by=ENCOUNTER_KEY,
    )
    return weighted_discharges.select(ENCOUNTER_KEY, *CELL_KEYS, "weight")


def release_sample(
    spark: SparkSession, source: Source, output: str | None = None, size: int = 15_000
) -> DataFrame:
    """Sample about ``size`` discharges, stratified by facility and sex in proportion to the published totals.

    ``size`` is capped at half the candidates. Returns every candidate with its stratum's ``quota`` and a
    ``selected`` flag, and writes the selected rows to ``output/release_sample``. The candidates with the
    lowest encounter key hashes in each stratum are selected, so the sample is deterministic.
    """
    tables = open_extracts(spark, source)
    discharges = materialize(reportable_discharges(tables).drop("report_year"))
    published_counts = tables.published_totals.groupBy(*STRATUM_KEYS).agg(
        F.sum("discharges").alias("published")
    )
    strata = published_counts.where(F.col("published") > 0).join(
        discharges.groupBy(*STRATUM_KEYS).count(), STRATUM_KEYS
    )
    strata, totals = materialize_with_metrics(
        strata, candidates=F.sum("count"), published=F.sum("published")
    )
    size = min(size, (totals["candidates"] or 0) // 2)
    published_total = totals["published"] or 1
    quota_sql = f"(CAST(published AS decimal(20)) * {size} + {published_total - 1}) div {published_total}"
    quotas = strata.selectExpr(*STRATUM_KEYS, f"{quota_sql} AS quota")

    candidates = join_dimension(
        discharges, quotas, STRATUM_KEYS, "inner", spread_by=ENCOUNTER_KEY
    )
    ranked_candidates = with_running_measures(
        candidates.withColumn("ticket", uniform_hash([ENCOUNTER_KEY], "release")),
        STRATUM_KEYS,
        order=["ticket", ENCOUNTER_KEY],
        measures={"place": total(F.lit(1))},
        include_current=True,
        key_source=discharges,
    )
    flagged_candidates = materialize(
        ranked_candidates.selectExpr(
            ENCOUNTER_KEY, *STRATUM_KEYS, "quota", "place <= quota AS selected"
        )
    )
    write_csv(
        flagged_candidates.where("selected").select(ENCOUNTER_KEY, *STRATUM_KEYS),
        f"{resolve_output_folder(spark, output)}/release_sample",
    )
    return flagged_candidates
