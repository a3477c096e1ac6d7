-- Everything that a layout reports about each abstract row, once with and once without the drawn values.
-- uses: visits, coverage_rows, patient_demographics, visit_dates_charges, visit_ages, encounter_facility
-- uses: encounter_payer, encounter_language, delivery_drg, drawn_admissions, mapped_diagnoses, reported_procedures
WITH diagnosis_lists AS (
    SELECT encounter_id, coverage_id, list(icd_code ORDER BY slot) AS icd_codes, list(poa ORDER BY slot) AS flags
    FROM mapped_diagnoses GROUP BY ALL
), procedure_lists AS (
    SELECT encounter_id, list(reported_code ORDER BY slot) AS codes, list(done::DATE ORDER BY slot) AS days
    FROM reported_procedures GROUP BY ALL
)
SELECT with_draws, r.*, start_day, stop_day, pay_cat, pay_cat_plain, typcare, msdrg, mdc,
    p.* EXCLUDE (patient_id),
    f.* EXCLUDE (encounter_id),
    t.* EXCLUDE (encounter_id, encounter_class),
    a.* EXCLUDE (encounter_id, encounter_class, patient_id),
    CASE WHEN with_draws THEN {
        'origin': srcpo_ns, 'route': srcroute_ns, 'type': admtype_ns, 'disp': disp, 'dnr': dnr,
        'language': pls_wrtin, 'language_code': pls_abbr, 'procedures': codes
    } END AS drawn,
    icd_codes, flags, list_transform(days, lambda day: strftime(day, '%Y%m%d')) AS procedure_dates,
    flatten(list_transform(range(2, 26), lambda n: [icd_codes[n], flags[n]])) AS other_diagnosis_cells,
    flatten(list_transform(range(1, 26), lambda n: [
        CASE WHEN with_draws THEN codes[n] END, strftime(days[n], '%Y%m%d'), (days[n] - start_day)::VARCHAR
    ])) AS procedure_cells
FROM coverage_rows r
JOIN (SELECT *, unnest([true, false]) AS with_draws FROM visits) v USING (encounter_id)
JOIN patient_demographics p USING (patient_id)
JOIN visit_dates_charges t USING (encounter_id)
JOIN visit_ages a USING (encounter_id)
JOIN encounter_facility f USING (encounter_id)
JOIN encounter_payer USING (encounter_id)
JOIN encounter_language USING (encounter_id)
JOIN drawn_admissions ON draw_key = concat_ws(':', r.encounter_id, r.coverage_id)
LEFT JOIN delivery_drg USING (encounter_id)
LEFT JOIN procedure_lists USING (encounter_id)
LEFT JOIN diagnosis_lists USING (encounter_id, coverage_id)
