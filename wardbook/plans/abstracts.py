"""Build the abstract: one row per encounter and billed coverage, with every field that a layout reports.

Lines of unselected encounters are filtered out at read time. Procedures and observations are then
aggregated to one bounded row per encounter, so their joins share one partitioning and can't be skewed.
Only then does an encounter fan out to its coverages. Rows stay compact (typed values, slots as arrays)
through every shuffle; text fields and random draws are derived after the last one.

When the extracts are bucketed by encounter, the lines are aggregated and joined within their buckets first,
so they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.codes import (
    coverage_type,
    reported_coverage_type,
    reported_plan,
)
from wardbook.layouts import DISCHARGE, SLOTS, Layout
from wardbook.operators.joins import join_one_to_many, join_dimension
from wardbook.operators.sizing import is_small
from wardbook.operators.slots import first_n_per_group
from wardbook.plans.admissions import with_admission_draws
from wardbook.plans.coverages import current_coverages
from wardbook.plans.diagnoses import (
    ABSTRACT_KEY,
    COVERAGE_KEY,
    diagnosis_arrays,
    diagnosis_lists,
    with_principal_diagnosis,
    with_reason_diagnosis,
)
from wardbook.plans.encounters import (
    ENCOUNTER_KEY,
    join_encounter_dimension,
    distinct_encounters,
    typed_encounters,
    with_dates_and_charges,
)
from wardbook.plans.facilities import with_facility, with_location
from wardbook.plans.grouping import GROUP_FIELDS, with_full_grouping, with_surgery
from wardbook.plans.identifiers import assign_patient_numbers, with_record_numbers
from wardbook.plans.languages import with_language_fields, with_observed_language
from wardbook.plans.options import INPATIENT, AbstractOptions
from wardbook.plans.patients import (
    PATIENT_KEY,
    encode_patients,
    select_cohort_patients,
    with_ages,
    with_county_code,
    with_identity_fields,
)
from wardbook.plans.payers import join_payers
from wardbook.plans.procedures import (
    collect_procedure_lists,
    build_reported_procedures,
    with_delivery_group,
    with_procedure_dates,
    with_procedures,
)
from wardbook.plans.selection import open_abstract_tables, prefilter_tables
from wardbook.plans.supplements import (
    PATIENT_SUPPLEMENT_FIELDS,
    build_patient_supplements,
    with_external_causes,
)
from wardbook.plans.translation import procedure_crosswalk, with_translated_codes
from wardbook.sources.extracts import APART, BUCKETS, Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize

# Input columns of the discharge file. Spark can't prune columns through the checkpoints used for numbering.
_DISCHARGE_INPUTS = {
    *"patient_id pat_id born sex ethncty race1 ssn abstrec patzip patcnty".split(),
    *"encounter_id start_text start_day stop_day los cost oshpd_id oshpd_id9 hplzip hplcnty observed".split(),
    *"coverage_id diag_p poa_p diagnoses causes procedures pay_cat pay_type pay_plan".split(),
    *GROUP_FIELDS,
    *PATIENT_SUPPLEMENT_FIELDS,
}


def build_discharge_rows(
    spark: SparkSession,
    source: Source,
    options: AbstractOptions,
    numbered: bool = True,
    keep: Collection[str] = (),
) -> DataFrame:
    """Build the rows of the discharge file, in record order, with a column for each populated field.

    If ``numbered`` is false, the rows are unsorted and lack ``counter``, ``data_id`` and ``pat_id``. Otherwise
    they have only the columns that the file needs, plus those in ``keep``.
    """
    tables = open_abstract_tables(spark, source, "gazetteer")
    patients = with_county_code(select_patients(tables, options), tables.gazetteer)
    if numbered:
        visits = _select_typed_encounters(tables, options)
        patients = assign_patient_numbers(
            _select_discharge_inputs(patients, keep),
            visits,
            options.stable_patient_numbers,
        )
    rows = _build_joined_rows(tables, options, patients, located=True)
    if numbered:
        rows = with_record_numbers(_select_discharge_inputs(rows, keep))
    return with_ages(_with_derived_fields(rows, options))


def build_submission_rows(
    spark: SparkSession,
    source: Source,
    options: AbstractOptions,
    with_lists: bool = False,
) -> DataFrame:
    """Build the rows of the inpatient submission, with a column for each populated field.

    ``with_lists`` adds the full diagnosis and procedure lists, which aren't limited to the 25 slots.
    """
    tables = open_abstract_tables(spark, source)
    rows = _build_joined_rows(
        tables, options, select_patients(tables, options), with_lists=with_lists
    )
    return _with_derived_fields(rows, options)


def build_diagnosis_rows(
    visits: DataFrame, tables: Extracts, options: AbstractOptions, slots: int = SLOTS
) -> DataFrame:
    """Expand ``select_abstract_visits`` rows by coverage, adding the first ``slots`` diagnoses and the principal one."""
    billed = _billed_coverages(tables, options, slots)
    return with_principal_diagnosis(
        expand_by_coverage(with_reason_diagnosis(visits, tables), billed)
    )


def build_billing_rows(
    visits: DataFrame, tables: Extracts, options: AbstractOptions, slots: int = SLOTS
) -> DataFrame:
    """Build the same rows as ``build_diagnosis_rows``, plus the payer category, coverage type and plan."""
    billed = _billed_coverages(tables, options, slots)
    billed_with_type = join_dimension(
        billed, _coverage_types(tables), COVERAGE_KEY, spread_by=ENCOUNTER_KEY
    )
    visits = join_payers(
        with_reason_diagnosis(visits, tables), tables, options.plan_codes
    )
    return _with_billing_fields(
        expand_by_coverage(visits, billed_with_type, key_source=billed)
    )


def build_encounter_rows(
    tables: Extracts, options: AbstractOptions, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Build one row per selected encounter and billed coverage, with fields from its lines and observations.

    Every step is keyed by encounter, so on a bucketed store this runs as one stage without a shuffle. It
    doesn't handle skew, because the store excludes oversized encounters from its buckets.
    """
    visits = distinct_encounters(
        tables.encounters, options.encounter_class, options.years
    )
    billed = _coverage_diagnoses(tables, options, SLOTS)
    return _with_care_fields(
        visits, _prepare_procedures(tables, crosswalk), tables, options
    ).join(billed, ENCOUNTER_KEY, "left")


def select_patients(tables: Extracts, options: AbstractOptions) -> DataFrame:
    """Select and encode the patients whose encounters the abstract covers."""
    patients = encode_patients(
        select_cohort_patients(tables, options.cohort)
        if options.cohort
        else tables.patients
    )
    return (
        patients.join(build_patient_supplements(tables.patients), PATIENT_KEY)
        if options.complete
        else patients
    )


def select_abstract_visits(
    tables: Extracts, options: AbstractOptions, patients: DataFrame | None = None
) -> DataFrame:
    """Select the distinct encounters that the abstract covers, joined to their ``select_patients`` columns."""
    visits = distinct_encounters(
        tables.encounters, options.encounter_class, options.years
    )
    patients = select_patients(tables, options) if patients is None else patients
    return join_encounter_dimension(visits, tables, patients, PATIENT_KEY, "inner")


def expand_by_coverage(
    visits: DataFrame, billed: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Expand each visit to one row per coverage in ``billed``, or one row with a null coverage if it has none."""
    return join_one_to_many(
        visits, billed, ENCOUNTER_KEY, spread_by=COVERAGE_KEY, key_source=key_source
    )


def abstract_coverage_rows(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the rows of the abstract with their principal diagnosis, coverage type and plan.

    An encounter of a known patient has one row per coverage with a mapped claim line. If there is none,
    it has a single row with a null coverage, and the encounter's reason is the principal diagnosis.
    """
    options = AbstractOptions(encounter_class)
    tables = prefilter_tables(open_extracts(spark, source), options)
    rows = build_billing_rows(
        select_abstract_visits(tables, options), tables, options, slots=1
    )
    return rows.select(*ABSTRACT_KEY, "diag_p", "poa_p", "pay_type", "pay_plan")


def abstract_numbering(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the crosswalk from encounter, coverage and patient keys to the identifiers in the released file."""
    options = AbstractOptions(encounter_class)
    tables = prefilter_tables(open_extracts(spark, source), options)
    patients = select_patients(tables, options).select(PATIENT_KEY, "ssn")
    patients = assign_patient_numbers(
        patients, _select_typed_encounters(tables, options)
    )
    rows = expand_by_coverage(
        select_abstract_visits(tables, options, patients),
        _billed_coverages(tables, options, slots=1),
    )
    numbered = with_record_numbers(
        rows.select(*ABSTRACT_KEY, PATIENT_KEY, "start_text", "pat_id")
    )
    return numbered.select(*ABSTRACT_KEY, PATIENT_KEY, "counter", "data_id", "pat_id")


def full_drg_grouping(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the DRG, major category, medical or surgical type, severity and grouper version of every row.

    Deliveries are grouped by their procedures and all others by body system, which approximates the
    official grouper and is labelled as such; see ``wardbook.plans.grouping``. ``conflict`` flags the
    rows that can't be grouped because their category is invalid for the patient's sex or age.
    """
    options = AbstractOptions(encounter_class)
    tables = prefilter_tables(open_extracts(spark, source), options)
    visits = with_delivery_group(
        select_abstract_visits(tables, options), tables.procedure_lines
    )
    rows = build_diagnosis_rows(
        with_surgery(visits, tables.procedure_lines), tables, options, slots=1
    )
    return with_full_grouping(rows, tables).select(
        *ABSTRACT_KEY, "diag_p", *GROUP_FIELDS, "conflict"
    )


def unfilled_abstract_fields(
    spark: SparkSession, source: Source, encounter_class: str = INPATIENT
) -> DataFrame:
    """Return the additional races, race flags and group, homeless indicator and external causes of every row."""
    options = AbstractOptions(encounter_class, complete=True)
    tables = prefilter_tables(open_extracts(spark, source), options)
    rows = expand_by_coverage(
        select_abstract_visits(tables, options),
        _billed_coverages(tables, options, slots=1),
    )
    cause_layout = Layout(
        tuple(field for field in DISCHARGE if field.source_column == "causes")
    )
    extra_columns = [*ABSTRACT_KEY, *PATIENT_SUPPLEMENT_FIELDS, "external_causes"]
    return cause_layout.project(with_external_causes(rows, tables), keep=extra_columns)


def _select_typed_encounters(tables: Extracts, options: AbstractOptions) -> DataFrame:
    return typed_encounters(tables.encounters, options.encounter_class, options.years)


def _select_discharge_inputs(rows: DataFrame, keep: Collection[str]) -> DataFrame:
    return rows.select(
        [name for name in rows.columns if name in _DISCHARGE_INPUTS or name in keep]
    )


def _coverage_types(tables: Extracts) -> DataFrame:
    return current_coverages(tables.coverages).select(
        COVERAGE_KEY, coverage_type("plan_type").alias("billed_type")
    )


def _with_billing_fields(rows: DataFrame) -> DataFrame:
    return (
        with_principal_diagnosis(rows)
        .withColumn(
            "pay_type", reported_coverage_type(F.col("pay_cat"), F.col("billed_type"))
        )
        .withColumn("pay_plan", reported_plan(F.col("pay_type"), F.col("plan_code")))
    )


def _coverage_diagnoses(
    tables: Extracts, options: AbstractOptions, slots: int
) -> DataFrame:
    billed = diagnosis_arrays(tables, slots)
    return (
        first_n_per_group(billed, [ENCOUNTER_KEY], [COVERAGE_KEY], 1).drop("slot")
        if options.first_coverage_only
        else billed
    )


def _billed_coverages(
    tables: Extracts, options: AbstractOptions, slots: int
) -> DataFrame:
    # Materialize large results so that detecting hot encounter and coverage keys doesn't rescan the claims.
    billed = _coverage_diagnoses(tables, options, slots)
    if is_small(billed):
        return billed
    return materialize(
        billed.join(
            _select_typed_encounters(tables, options).select(ENCOUNTER_KEY),
            ENCOUNTER_KEY,
            "left_semi",
        )
    )


def _prepare_procedures(tables: Extracts, crosswalk: DataFrame | None) -> DataFrame:
    procedures = build_reported_procedures(tables.procedure_lines)
    return (
        procedures
        if crosswalk is None
        else with_translated_codes(procedures, crosswalk)
    )


def _with_care_fields(
    visits: DataFrame, procedures: DataFrame, tables: Extracts, options: AbstractOptions
) -> DataFrame:
    if options.complete:
        visits = with_surgery(visits, tables.procedure_lines)
    return (
        with_procedures(visits, procedures)
        .transform(with_delivery_group, tables.procedure_lines)
        .transform(with_observed_language, tables.observations)
    )


def _build_joined_rows(
    whole: Extracts,
    options: AbstractOptions,
    patients: DataFrame,
    located: bool = False,
    with_lists: bool = False,
) -> DataFrame:
    # Build the crosswalk from the unfiltered lines so that a code translates the same way in every abstract.
    crosswalk = (
        materialize(procedure_crosswalk(whole))
        if options.complete or options.translate_procedures
        else None
    )

    def with_facility_fields(visits: DataFrame, tables: Extracts) -> DataFrame:
        return with_facility(
            with_location(visits, tables) if located else visits, tables
        )

    def with_optional_fields(rows: DataFrame, tables: Extracts) -> DataFrame:
        return (
            with_external_causes(with_full_grouping(rows, tables), tables)
            if options.complete
            else rows
        )

    def build_from_unbucketed(tables: Extracts) -> DataFrame:
        procedures = _prepare_procedures(tables, crosswalk)
        visits = _with_care_fields(
            with_facility_fields(
                select_abstract_visits(tables, options, patients), tables
            ),
            procedures,
            tables,
            options,
        )
        if with_lists:
            return with_optional_fields(
                _build_billing_rows_with_lists(visits, tables, options, procedures),
                tables,
            )
        return with_optional_fields(build_billing_rows(visits, tables, options), tables)

    def build_from_bucketed(tables: Extracts) -> DataFrame:
        rows = join_encounter_dimension(
            build_encounter_rows(tables, options, crosswalk),
            tables,
            patients,
            PATIENT_KEY,
            "inner",
        )
        rows = join_payers(
            with_reason_diagnosis(with_facility_fields(rows, tables), tables),
            tables,
            options.plan_codes,
        )
        # Any encounter may be unbilled, so count one null coverage per encounter when detecting hot keys.
        coverage_keys = tables.claim_lines.select(COVERAGE_KEY).union(
            tables.encounters.select(F.lit(None))
        )
        rows = join_dimension(
            rows,
            _coverage_types(tables),
            COVERAGE_KEY,
            spread_by=ENCOUNTER_KEY,
            key_source=coverage_keys,
        )
        return with_optional_fields(_with_billing_fields(rows), tables)

    if with_lists or not whole.parts:
        return build_from_unbucketed(prefilter_tables(whole, options))
    bucketed, unbucketed = (
        prefilter_tables(whole.parts[part], options) for part in (BUCKETS, APART)
    )
    return build_from_bucketed(bucketed).unionByName(build_from_unbucketed(unbucketed))


def _build_billing_rows_with_lists(
    visits: DataFrame, tables: Extracts, options: AbstractOptions, procedures: DataFrame
) -> DataFrame:
    # Lists are unbounded, so only build them for encounters of the selected class and years.
    selected_keys = (
        _select_typed_encounters(tables, options).select(ENCOUNTER_KEY).distinct()
    )
    procedures, claims = (
        join_dimension(
            lines, selected_keys, ENCOUNTER_KEY, "left_semi", spread_by="line_no"
        )
        for lines in (procedures, tables.claim_lines)
    )
    rows = build_billing_rows(
        visits.join(collect_procedure_lists(procedures), ENCOUNTER_KEY, "left"),
        tables,
        options,
    )
    return rows.join(
        diagnosis_lists(claims, tables.diagnosis_map), ABSTRACT_KEY, "left"
    )


def _with_derived_fields(rows: DataFrame, options: AbstractOptions) -> DataFrame:
    return (
        rows.transform(with_identity_fields, options.country)
        .transform(with_dates_and_charges)
        .transform(with_language_fields)
        .transform(with_procedure_dates)
        .transform(with_admission_draws, ABSTRACT_KEY)
    )
