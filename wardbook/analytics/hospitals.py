"""Hospital comparison metrics: procedures, complications, market share, mortality and transfers.

Window functions in this module run over aggregates (one row per hospital and category), never individual stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.codes import sex_code
from wardbook.functions.parsing import SECONDS_PER_DAY
from wardbook.operators.pagerank import pagerank
from wardbook.operators.slots import first_n_per_group
from wardbook.operators.windows import max_measure, with_running_measures
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
    inpatient_stays,
)
from wardbook.plans.facilities import ORGANIZATION_KEY, with_facility
from wardbook.plans.options import INPATIENT
from wardbook.plans.patients import (
    PATIENT_KEY,
    encode_patients,
    with_ages,
    with_county_code,
    join_patients,
)
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize


def top_procedures_by_hospital(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each hospital's most common inpatient procedures, with the count and share of stays for each."""
    tables = open_extracts(spark, source)
    stays = _get_hospital_stays(tables)
    procedures = (
        tables.procedure_lines.select(ENCOUNTER_KEY, "code")
        .where(F.col("code").isNotNull())
        .distinct()
    )
    stay_counts = (
        procedures.join(stays, ENCOUNTER_KEY)
        .groupBy(ORGANIZATION_KEY, "code")
        .agg(F.count("*").alias("stays"))
    )
    top_procedures = first_n_per_group(
        stay_counts, [ORGANIZATION_KEY], [F.desc("stays"), "code"], places
    )
    return top_procedures.join(
        stays.groupBy(ORGANIZATION_KEY).count(), ORGANIZATION_KEY
    ).selectExpr(
        ORGANIZATION_KEY,
        "code",
        "slot + 1 AS place",
        "stays",
        "stays / count AS stay_share",
    )


def hospital_acquired_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hospital's share of billed stays with a hospital-acquired diagnosis, and the most common one.

    A diagnosis is hospital-acquired if a claim line flags it as absent on admission and none flags it as present.
    """
    tables = open_extracts(spark, source)
    poa_flag = F.col("present_on_admission")
    diagnoses = (
        tables.claim_lines.where(F.col("diagnosis_code").isNotNull())
        .groupBy(ENCOUNTER_KEY, "diagnosis_code")
        .agg(
            (
                (F.count_if(poa_flag == "N") > 0) & (F.count_if(poa_flag == "Y") == 0)
            ).alias("acquired")
        )
    )
    # Codes are unique per stay, so the collected list is bounded by the size of the code system.
    acquired_codes = F.collect_list(F.when(F.col("acquired"), F.col("diagnosis_code")))
    stays = (
        diagnoses.groupBy(ENCOUNTER_KEY)
        .agg(acquired_codes.alias("codes"))
        .join(_get_hospital_stays(tables), ENCOUNTER_KEY)
    )
    code_counts = (
        stays.select(ORGANIZATION_KEY, F.posexplode_outer("codes").alias("at", "code"))
        .groupBy(ORGANIZATION_KEY, "code")
        .agg(
            F.count("*").alias("with_code"),
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("counted_here"),
        )
    )
    has_code = F.col("code").isNotNull()
    hospital_totals = code_counts.groupBy(ORGANIZATION_KEY).agg(
        F.sum("counted_here").alias("stays"),
        F.sum(F.when(has_code, F.col("counted_here")).otherwise(0)).alias(
            "acquired_stays"
        ),
        F.min_by("code", F.when(has_code, F.struct(-F.col("with_code"), "code"))).alias(
            "top_code"
        ),
    )
    return hospital_totals.selectExpr(
        ORGANIZATION_KEY,
        "stays",
        "acquired_stays",
        "acquired_stays / stays AS acquired_rate",
        "top_code",
    )


def county_market_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's share of inpatient discharges by the patient's county of residence.

    ``concentration`` is the county's Herfindahl index, and ``dependence`` is the share of the
    facility's discharges that come from this county.
    """
    tables = open_extracts(spark, source)
    patients = with_county_code(encode_patients(tables.patients), tables.gazetteer)
    encounters = join_encounter_dimension(
        distinct_encounters(tables.encounters, INPATIENT),
        tables,
        patients,
        PATIENT_KEY,
        "inner",
    )
    facility_encounters = with_facility(encounters, tables, "inner").where(
        F.col("oshpd_id9") != ""
    )
    county_window = Window.partitionBy("patcnty")
    discharges = F.col("discharges")
    return (
        facility_encounters.groupBy("patcnty", "oshpd_id9")
        .agg(F.count("*").alias("discharges"))
        .withColumn("market_share", discharges / F.sum(discharges).over(county_window))
        .withColumns(
            {
                "place": F.rank().over(county_window.orderBy(discharges.desc())),
                "concentration": F.sum(F.col("market_share") ** 2).over(county_window),
                "dependence": discharges
                / F.sum(discharges).over(Window.partitionBy("oshpd_id9")),
            }
        )
    )


def standardized_mortality(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Compare each hospital's observed and expected deaths, from admission to ``within_days`` after discharge.

    Expected deaths apply the all-hospital death rate of each age and sex stratum to this hospital's
    stays (indirect standardization).
    """
    tables = open_extracts(spark, source)
    stays = with_ages(
        join_patients(inpatient_stays(tables.encounters, ORGANIZATION_KEY), tables)
    )
    died_in_period = F.col("died").between(
        F.col("start_day"), F.date_add("stop_day", within_days)
    )
    stratum_window = Window.partitionBy("sex", "agecatdsch10")
    return (
        stays.where(F.col("born").isNotNull())
        .groupBy(ORGANIZATION_KEY, sex_code("sex").alias("sex"), "agecatdsch10")
        .agg(F.count("*").alias("stays"), F.count_if(died_in_period).alias("deaths"))
        .withColumn(
            "expected",
            F.col("stays")
            * (
                F.sum("deaths").over(stratum_window)
                / F.sum("stays").over(stratum_window)
            ),
        )
        .groupBy(ORGANIZATION_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("stays", "deaths", "expected")))
        .withColumn("ratio", F.try_divide("deaths", "expected"))
    )


def count_transfers(encounters: DataFrame) -> DataFrame:
    """Count transfers (``weight``) from each ``source`` hospital to each ``target`` hospital.

    A transfer is a stay that begins at another hospital within a day of the patient's previous discharge.
    """
    stays = with_running_measures(
        inpatient_stays(encounters, PATIENT_KEY).select(
            ENCOUNTER_KEY, PATIENT_KEY, ORGANIZATION_KEY, "start", "stop"
        ),
        [PATIENT_KEY],
        order=["start", ENCOUNTER_KEY],
        measures={
            "previous": max_measure(
                F.struct("start", ENCOUNTER_KEY, "stop", ORGANIZATION_KEY)
            )
        },
        key_source=encounters,
    )
    source = F.col("previous")[ORGANIZATION_KEY]
    target = F.col(ORGANIZATION_KEY)
    gap_seconds = F.unix_seconds("start") - F.unix_seconds("previous.stop")
    transfers = stays.where(
        gap_seconds.between(0, SECONDS_PER_DAY) & (source != target)
    )
    return transfers.groupBy(source.alias("source"), target.alias("target")).agg(
        F.count("*").alias("weight")
    )


def transfer_network_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hospital's inbound and outbound transfer counts and its PageRank as a transfer destination."""
    edges = materialize(count_transfers(open_extracts(spark, source).encounters))
    transfer_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, received, sent)"
        )
        .groupBy("node")
        .agg(
            F.sum("received").alias("transfers_in"),
            F.sum("sent").alias("transfers_out"),
        )
    )
    return transfer_counts.join(pagerank(edges), "node").withColumnRenamed(
        "node", ORGANIZATION_KEY
    )


def _get_hospital_stays(tables: Extracts) -> DataFrame:
    hospital_encounters = tables.encounters.where(F.col(ORGANIZATION_KEY).isNotNull())
    return distinct_encounters(hospital_encounters, INPATIENT).select(
        ENCOUNTER_KEY, ORGANIZATION_KEY
    )
