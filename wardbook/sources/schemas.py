"""Explicit schemas for all input tables. Readers never use schema inference."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# All other columns are strings, to preserve leading zeros and unparseable values.
_NUMERIC_COLUMN_TYPES = {
    "line_no": LongType(),
    "report_year": IntegerType(),
    "discharges": LongType(),
}


def _build_schema(names: str) -> StructType:
    return StructType(
        [
            StructField(name, _NUMERIC_COLUMN_TYPES.get(name, StringType()))
            for name in names.split()
        ]
    )


# Extracts from the electronic health record (EHR) system. ``line_no`` is a row's position in its source file.
EXTRACT_SCHEMAS = {
    "patients": _build_schema(
        "patient_id birth_date death_date ssn drivers passport name_prefix first_name middle_name "
        "last_name name_suffix maiden_name marital race ethnicity gender birthplace address city "
        "state_name county fips zip"
    ),
    "encounters": _build_schema(
        "encounter_id start_time stop_time patient_id organization_id provider_id payer_id "
        "encounter_class code description base_encounter_cost total_claim_cost payer_coverage "
        "reason_code reason_description"
    ),
    "procedure_lines": _build_schema(
        "line_no start_time stop_time patient_id encounter_id code description base_cost reason_code"
    ),
    "claim_lines": _build_schema(
        "line_no claim_id claim_line service_date received_date patient_id encounter_id coverage_id "
        "claim_status submitted_amount diagnosis_code diagnosis_description present_on_admission"
    ),
    "coverages": _build_schema(
        "line_no coverage_id patient_id subscriber_id dependent_number plan_type coverage_status "
        "start_date end_date payer_id"
    ),
    "observations": _build_schema(
        "obs_time patient_id encounter_id category code description obs_value units obs_type"
    ),
    "organizations": _build_schema(
        "organization_id organization_name address city state_name zip phone"
    ),
    "payers": _build_schema("payer_id payer_name ownership address phone"),
}

# Line tables have zero or more rows per encounter. Encounter tables also include the parent encounters table.
LINE_TABLES = ("procedure_lines", "claim_lines", "observations")
ENCOUNTER_TABLES = ("encounters", *LINE_TABLES)

# Extract columns used to derive the fields of a plain abstract.
REPORTED_COLUMNS = {
    "patients": "patient_id birth_date ssn race ethnicity gender address city state_name county zip".split(),
    "encounters": (
        "encounter_id start_time stop_time patient_id organization_id payer_id encounter_class "
        "total_claim_cost reason_code"
    ).split(),
    "procedure_lines": ["start_time", "encounter_id", "code"],
    "claim_lines": [
        "encounter_id",
        "coverage_id",
        "diagnosis_code",
        "present_on_admission",
    ],
    "coverages": ["coverage_id", "plan_type"],
    "observations": ["encounter_id", "description", "obs_value"],
    "organizations": ["organization_id", "organization_name", "city", "zip"],
    "payers": ["payer_id", "payer_name", "ownership"],
}

# Lookup tables published by the state.
LOOKUP_SCHEMAS = {
    "hospitals": _build_schema(
        "line_no provider_num npi hospital_name address city state_name zip bed_count facility_id"
    ),
    "diagnosis_map": _build_schema("line_no source_code icd_code"),
    "gazetteer": _build_schema("city county county_code"),
    "published_totals": _build_schema("facility_id report_year sex discharges"),
}

SCHEMAS = EXTRACT_SCHEMAS | LOOKUP_SCHEMAS

# Optional site-provided lookup tables. Jobs can run without them.
OPTIONAL_LOOKUP_SCHEMAS = {
    "procedure_map": _build_schema("line_no source_code pcs_code")
}


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])
