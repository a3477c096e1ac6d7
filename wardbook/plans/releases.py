"""Read published files: load fixed-width submissions and extract diagnoses from discharge files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.functions.parsing import date_from_mdy, date_from_ymd
from wardbook.layouts import DIAGNOSIS_FIELDS, DISCHARGE, SUBMISSION, Field
from wardbook.sources.delimited import read_csv
from wardbook.sources.extracts import write_table
from wardbook.sources.fixed_width import split_records, write_lines
from wardbook.sources.scratch import resolve_output_folder

SUBMISSION_OVERVIEW_FIELDS = (
    "oshpd_id bthdate sex admission_date discharge_date diag_p diagnosis_count ssn charge "
    "pay_cat_plain pay_plan address city patzip"
).split()

_DATE_PARSERS = {
    "bthdate": date_from_mdy,
    "admission_date": date_from_ymd,
    "discharge_date": date_from_ymd,
}


def cast_submission_fields(submission_df: DataFrame) -> DataFrame:
    """Cast a submission's string fields to their data types, and add ``diagnosis_count``.

    Unparseable dates and numbers become null.
    """

    def cast_field(field: Field) -> Column:
        date_parser = _DATE_PARSERS.get(field.name)
        return (
            date_parser(field.name)
            if date_parser
            else F.col(field.name).try_cast(field.data_type)
        )

    fields_to_cast = [
        field
        for field in SUBMISSION
        if field.name in _DATE_PARSERS or field.data_type != "string"
    ]
    diagnosis_count = F.expr(
        " + ".join(f"int({code} IS NOT NULL)" for code, _ in DIAGNOSIS_FIELDS)
    )
    return submission_df.withColumns(
        {
            **{field.name: cast_field(field) for field in fields_to_cast},
            "diagnosis_count": diagnosis_count,
        }
    )


def load_submission(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load the fixed-width submission at ``path``, and return its ``SUBMISSION_OVERVIEW_FIELDS``.

    All 154 fields are written to the typed table ``output/submission_records``. Lines that don't match
    the layout's record length are written unchanged to ``output/submission_quarantine``.
    """
    folder = resolve_output_folder(spark, output)
    lines = spark.read.text(path)
    has_valid_length = F.length("value") == SUBMISSION.record_length
    write_lines(lines.where(~has_valid_length), f"{folder}/submission_quarantine")
    records = cast_submission_fields(
        split_records(lines.where(has_valid_length), SUBMISSION).drop("value")
    )
    return write_table(records, f"{folder}/submission_records").select(
        SUBMISSION_OVERVIEW_FIELDS
    )


def read_discharge_file(
    spark: SparkSession, path: str, verbose: bool = False
) -> DataFrame:
    """Read a published discharge CSV into typed columns with the layout's field names."""
    header = DISCHARGE.header(descriptive=verbose)
    schema = StructType.fromDDL(
        ", ".join(f"`{header[field.name]}` {field.data_type}" for field in DISCHARGE)
    )
    return read_csv(spark, path, schema).toDF(*header)


def unpivot_diagnoses(abstract: DataFrame) -> DataFrame:
    """Return one row per non-empty diagnosis slot; ``is_repeat`` flags codes that also appear in an earlier slot."""
    codes, poa_flags = (F.array(*names) for names in zip(*DIAGNOSIS_FIELDS))
    arrays_df = abstract.select(
        "data_id", "oshpd_id", "dsch_yr", codes.alias("codes"), poa_flags.alias("flags")
    )
    slots = arrays_df.select(
        "*", F.posexplode("codes").alias("slot", "icd_code")
    ).where(F.col("icd_code") != "")
    is_repeat = F.array_position("codes", F.col("icd_code")) <= F.col("slot")
    poa = F.get("flags", "slot").alias("poa")
    return slots.select(
        "data_id",
        "slot",
        "icd_code",
        poa,
        "oshpd_id",
        "dsch_yr",
        is_repeat.alias("is_repeat"),
    )


def index_diagnoses(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Unpivot the discharge CSV at ``path`` into the searchable long-format table ``output/diagnoses``."""
    diagnoses = unpivot_diagnoses(read_discharge_file(spark, path))
    return write_table(diagnoses, f"{resolve_output_folder(spark, output)}/diagnoses")
