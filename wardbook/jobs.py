"""Registry of jobs, keyed by name. Each job transforms a folder of extracts into one table."""

from __future__ import annotations

from wardbook.analytics import (
    clinical,
    estimates,
    hospitals,
    insurance,
    maternity,
    populations,
    state_totals,
    utilization,
)
from wardbook.models import charges, language, segments, stays, synthesis
from wardbook.plans import (
    abstracts,
    admissions,
    bucketing,
    bundle,
    conforming,
    diagnoses,
    encounters,
    facilities,
    identifiers,
    inference,
    ingest,
    languages,
    late_claims,
    linkage,
    patients,
    payers,
    procedures,
    public_use,
    publishing,
    subsets,
    suppression,
    translation,
    workbook,
)
from wardbook.quality import (
    claims,
    code_map,
    disclosure,
    edits,
    integrity,
    losses,
    near_matches,
    overlaps,
    specification,
)

JOBS = {
    job.__name__: job
    for job in (
        ingest.ingest_extracts,
        publishing.discharge_abstract,
        publishing.discharge_abstract_csv,
        publishing.discharge_abstract_verbose,
        publishing.discharge_abstract_first_coverage,
        publishing.discharge_abstract_yearly,
        publishing.study_abstract_csv,
        publishing.inpatient_submission_csv,
        publishing.inpatient_submission_verbose,
        publishing.inpatient_submission_fixed_width,
        conforming.conforming_submission,
        public_use.public_use_release,
        bundle.release_bundle,
        bucketing.bucketed_discharge_abstract,
        subsets.study_export_subset,
        workbook.workbook_fill_rates,
        workbook.workbook_demographics,
        workbook.workbook_deliveries,
        suppression.workbook_cell_suppression,
        disclosure.hidden_cell_ranges,
        late_claims.abstract_late_claims_merge,
        inference.extract_type_inference,
        patients.patient_demographics,
        patients.patient_cohort,
        patients.encounter_ages,
        encounters.encounter_dates_charges,
        facilities.encounter_facility,
        payers.encounter_payer,
        languages.encounter_language,
        languages.encounter_language_answers,
        procedures.procedure_slots,
        procedures.delivery_drg,
        translation.procedure_code_translation,
        diagnoses.diagnosis_slots,
        abstracts.abstract_coverage_rows,
        abstracts.abstract_numbering,
        abstracts.full_drg_grouping,
        abstracts.unfilled_abstract_fields,
        admissions.admission_draws,
        identifiers.stable_patient_numbers,
        linkage.patient_linkage,
        edits.submission_edit_checks,
        specification.state_specification_check,
        losses.fixed_width_truncation_audit,
        losses.slot_overflow_audit,
        integrity.referential_integrity,
        integrity.lookup_misses,
        near_matches.lookup_near_matches,
        near_matches.encounter_facility_mended,
        claims.resent_claim_lines,
        claims.claim_receipt_lag,
        claims.charge_reconciliation,
        claims.approx_heavy_claim_keys,
        code_map.unmapped_diagnosis_codes,
        code_map.code_map_change_impact,
        code_map.diagnosis_map_suggestions,
        overlaps.overlapping_stays,
        utilization.readmissions_30_day,
        utilization.care_episodes,
        utilization.daily_census,
        utilization.length_of_stay_by_diagnosis,
        utilization.frequent_emergency_users,
        hospitals.top_procedures_by_hospital,
        hospitals.hospital_acquired_diagnoses,
        hospitals.county_market_shares,
        hospitals.standardized_mortality,
        hospitals.transfer_network_rank,
        maternity.cesarean_rates,
        maternity.postpartum_contraception,
        maternity.birth_spacing_survival,
        insurance.payer_mix_trend,
        insurance.coverage_eligibility,
        insurance.continuous_enrollment,
        populations.payer_member_months,
        populations.diagnosis_incidence,
        clinical.admission_vitals,
        clinical.diagnosis_pairs,
        clinical.comorbidity_sets,
        state_totals.published_totals_comparison,
        state_totals.calibration_weights,
        state_totals.release_sample,
        estimates.approx_distinct_patients,
        estimates.approx_charge_quantiles,
        stays.length_of_stay_model,
        stays.readmission_risk_model,
        charges.charge_regression,
        language.language_imputation_model,
        segments.patient_segments,
        synthesis.synthetic_discharges,
    )
}
