"""Build a submission that meets the state's specification: correct records where safe, and quarantine other failures."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import NO_PLAN, STATE_CODES, recode, sex_code
from wardbook.functions.parsing import is_full_match
from wardbook.functions.text import to_ascii
from wardbook.layouts import SUBMISSION, Layout
from wardbook.plans.abstracts import build_submission_rows
from wardbook.plans.admissions import with_admission_draws
from wardbook.plans.diagnoses import ABSTRACT_KEY
from wardbook.plans.options import INPATIENT, AbstractOptions
from wardbook.plans.supplements import homeless_indicator
from wardbook.quality.specification import with_failed_rules
from wardbook.sources.extracts import Source, write_table
from wardbook.sources.fixed_width import fixed_width_record, write_lines
from wardbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

TRADITIONAL_COVERAGE = "3"

# The homeless indicator is inferred, so like the sampled fields it is excluded when releases are compared.
_LAYOUT = Layout(
    tuple(
        replace(field, drawn=True) if field.name == "homeless" else field
        for field in SUBMISSION
    )
)


def conform_submission_rows(rows: DataFrame) -> DataFrame:
    """Normalize the output of ``build_submission_rows`` to the formats that the specification requires.

    Diagnosis codes are stripped of dots and then deduplicated, keeping the first occurrence. An unrecognized sex
    or present-on-admission flag becomes U. State names become postal codes, free text becomes ASCII, an unknown
    coverage type defaults to traditional, and the homeless indicator is populated. An admission is coded as
    newborn if and only if the patient was born on the admission date.
    """

    def strip_dots(code: Column) -> Column:
        return F.replace(code, F.lit("."))

    def normalize_poa(poa: Column) -> Column:
        return F.when(F.upper(poa).isin("Y", "N", "W"), F.upper(poa)).otherwise("U")

    def normalize_diagnosis(entry: Column) -> Column:
        return F.struct(
            strip_dots(entry["icd_code"]).alias("icd_code"),
            normalize_poa(entry["poa"]).alias("poa"),
        )

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return (
            F.array_position(F.col("diagnoses")["icd_code"], entry["icd_code"])
            == index + 1
        )

    has_coverage_type = F.col("pay_type") != "-"
    normalized_columns = {
        "diagnoses": F.transform("diagnoses", normalize_diagnosis),
        "diag_p": strip_dots(F.col("diag_p")),
        "poa_p": F.when(F.col("diag_p") != "", normalize_poa(F.col("poa_p"))),
        "sex": sex_code("sex"),
        "state_name": F.coalesce(recode("state_name", STATE_CODES), "state_name"),
        "pay_type": F.when(has_coverage_type, F.col("pay_type")).otherwise(
            TRADITIONAL_COVERAGE
        ),
        "pay_plan": F.when(has_coverage_type, F.col("pay_plan")).otherwise(NO_PLAN),
        "homeless": homeless_indicator(F.col("patzip")),
        **{name: to_ascii(name) for name in ("address", "city", "pls_wrtin")},
    }
    rows = rows.withColumns(normalized_columns).withColumn(
        "diagnoses", F.filter("diagnoses", is_first_occurrence)
    )
    return with_admission_draws(
        rows, ABSTRACT_KEY, is_newborn=F.col("born") == F.col("start_day")
    )


def first_validation_error() -> Column:
    """Return the name of a row's first failed check that only its hospital can correct, or null if all pass."""
    checks = {
        "facility": is_full_match("oshpd_id", r"\d{6}"),
        "dates": F.col("start_day").between(F.col("born"), F.col("stop_day")),
        "diagnosis": F.col("diag_p") != "",
        "charge": F.col("charge") >= 0,
        "payer": F.col("pay_cat_plain").isNotNull(),
    }
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        )
    )


def conforming_submission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    encounter_class: str = INPATIENT,
) -> DataFrame:
    """Publish the fixed-width records that meet the specification, and return all records with their validation status.

    After procedure code translation and ``conform_submission_rows``, a record is ``accepted`` if it has no ``fault``
    and fails no rule. Accepted records go to ``output/conforming_submission``, which is then read back and
    revalidated. All others go to ``output/conforming_quarantine``, with the rules that they fail.
    """
    folder = resolve_output_folder(spark, output)
    rows = conform_submission_rows(
        build_submission_rows(
            spark, source, AbstractOptions(encounter_class, translate_procedures=True)
        )
    )
    record, record_without_draws = (
        fixed_width_record(rows, _LAYOUT, blank_draws) for blank_draws in (False, True)
    )
    records = rows.select(
        *ABSTRACT_KEY,
        record.alias("value"),
        record_without_draws.alias("undrawn"),
        first_validation_error().alias("fault"),
    )
    is_valid = F.col("fault").isNull() & (F.size("failed_rules") == 0)
    validated = with_failed_rules(materialize(records)).withColumn("accepted", is_valid)
    validated, counts = materialize_with_metrics(
        validated.withColumnRenamed("value", "record"),
        rows=F.count("*"),
        accepted=F.count_if("accepted"),
    )

    path = f"{folder}/conforming_submission"
    write_lines(validated.where("accepted").select("record"), path)
    write_table(
        validated.where("NOT accepted").drop("undrawn", "accepted"),
        f"{folder}/conforming_quarantine",
    )
    written_counts = with_failed_rules(spark.read.text(path)).agg(
        F.count("*"), F.count_if(F.size("failed_rules") > 0)
    )
    if tuple(written_counts.first()) != (counts["accepted"], 0):
        raise RuntimeError(f"{path} doesn't hold the accepted records; don't send it")
    log.info(
        "accepted %d records and quarantined %d",
        counts["accepted"],
        counts["rows"] - counts["accepted"],
    )
    return validated.drop("failed_rules")
