"""Payer category and plan number for each encounter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import MEDI_CAL, PLAN_CODES, payer_category, plan_code
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
)
from wardbook.sources.extracts import Extracts, Source, open_extracts

PAYER_KEY = "payer_id"


def encode_payers(
    payers: DataFrame, plan_codes: Mapping[str, str] = PLAN_CODES
) -> DataFrame:
    """Return each payer's plan number and its categories for the discharge file and the submission.

    The discharge file (``pay_cat``) maps every unrecognised public programme to Medi-Cal; the
    submission (``pay_cat_plain``) maps it to other government.
    """
    ownership = F.col("ownership")
    return payers.select(
        PAYER_KEY,
        payer_category("payer_name", ownership, other_government=MEDI_CAL).alias(
            "pay_cat"
        ),
        payer_category("payer_name", ownership).alias("pay_cat_plain"),
        plan_code("payer_name", plan_codes).alias("plan_code"),
    )


def join_payers(
    visits: DataFrame, tables: Extracts, plan_codes: Mapping[str, str] = PLAN_CODES
) -> DataFrame:
    """Join the ``encode_payers`` columns, which are null for encounters with no matching payer."""
    return join_encounter_dimension(
        visits, tables, encode_payers(tables.payers, plan_codes), PAYER_KEY
    )


def encounter_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the discharge and submission payer categories and the plan number for each encounter."""
    tables = open_extracts(spark, source)
    visits = join_payers(distinct_encounters(tables.encounters), tables)
    return visits.select(ENCOUNTER_KEY, "pay_cat", "pay_cat_plain", "plan_code")
