"""Hospital dimensions: the state facility number, zip code and county of each organization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.text import facility_number, strip_zip_extension
from wardbook.operators.joins import latest_per_key
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
)
from wardbook.sources.extracts import Extracts, Source, open_extracts

ORGANIZATION_KEY = "organization_id"

# Default to the state's most populous county when a hospital's city isn't in the gazetteer.
DEFAULT_HOSPITAL_COUNTY = "19"


def facility_registry(hospitals: DataFrame) -> DataFrame:
    """Return the facility id from the last entry for each hospital name, trimming leading spaces."""
    entries = hospitals.select(
        "line_no",
        F.ltrim("hospital_name").alias("facility_name"),
        F.ltrim("facility_id").alias("facility_id"),
    )
    return latest_per_key(entries, ["facility_name"], "line_no").drop("line_no")


def build_facility_dimension(extracts: Extracts) -> DataFrame:
    """Return each organization's name and facility numbers. The numbers are empty strings if it isn't registered."""
    organizations = extracts.organizations.select(
        ORGANIZATION_KEY, F.col("organization_name").alias("facility_name")
    )
    return organizations.join(
        facility_registry(extracts.hospitals), "facility_name", "left"
    ).select(
        ORGANIZATION_KEY,
        "facility_name",
        facility_number("facility_id", 6).alias("oshpd_id"),
        facility_number("facility_id", 9).alias("oshpd_id9"),
    )


def build_location_dimension(extracts: Extracts) -> DataFrame:
    """Return each organization's zip code and county, using a case-insensitive city lookup for the county."""
    city_key = F.lower("city").alias("city_key")
    county_lookup = extracts.gazetteer.groupBy(city_key).agg(
        F.min("county_code").alias("county_code")
    )
    return (
        extracts.organizations.select(ORGANIZATION_KEY, "zip", "city", city_key)
        .join(county_lookup, "city_key", "left")
        .select(
            ORGANIZATION_KEY,
            strip_zip_extension("zip").alias("hplzip"),
            F.coalesce("county_code", F.lit(DEFAULT_HOSPITAL_COUNTY)).alias("hplcnty"),
            F.col("city").alias("hospital_city"),
            F.col("county_code").isNotNull().alias("city_is_listed"),
        )
    )


def with_facility(
    visits: DataFrame, extracts: Extracts, how: str = "left"
) -> DataFrame:
    """Add the columns from ``build_facility_dimension``, which are null for unmatched organizations."""
    return join_encounter_dimension(
        visits, extracts, build_facility_dimension(extracts), ORGANIZATION_KEY, how
    )


def with_location(visits: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the columns from ``build_location_dimension``, which are null for unmatched organizations."""
    return join_encounter_dimension(
        visits, extracts, build_location_dimension(extracts), ORGANIZATION_KEY
    )


def encounter_facility(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hospital name, facility numbers, zip code and county for each encounter."""
    extracts = open_extracts(spark, source)
    visits = with_location(
        with_facility(distinct_encounters(extracts.encounters), extracts), extracts
    )
    return visits.select(
        ENCOUNTER_KEY, "facility_name", "oshpd_id", "oshpd_id9", "hplzip", "hplcnty"
    )
