-- The 213 values of each row of the discharge file, as a list of text.
-- uses: abstract_values, numbered_releases
SELECT release, v.encounter_id, v.coverage_id, with_draws, flatten([
    [typcare, oshpd_id, oshpd_id9, hplzip, hplcnty], [data_id, pat_id]::VARCHAR[], [bthdate, dob_raw],
    [agdyadm, agdydsch, agyradm, agyrdsch]::VARCHAR[], [agecatadm, agecatdsch, agecatdsch10, sex, ethncty, race1],
    list_resize([]::VARCHAR[], 11),
    [admtdate], [admtday, admtmth, qtr_adm, admtyr]::VARCHAR[],
    [dschdate], [mth_dsch, qtr_dsch, dsch_yr, counter, los, los_adj]::VARCHAR[],
    [drawn.origin, drawn.route, drawn.type, mdc, msdrg, NULL, NULL, NULL, diag_p, poa_p],
    other_diagnosis_cells, procedure_cells, list_resize([]::VARCHAR[], 24),
    [ssn, rln, drawn.disp], [charge, charge_adj]::VARCHAR[],
    [abstrec, drawn.dnr, pay_cat, pay_type, pay_plan, drawn.language_code, drawn.language, patcnty, patzip]
]) AS cells
FROM abstract_values v
JOIN numbered_releases n ON n.encounter_id = v.encounter_id AND n.coverage_id IS NOT DISTINCT FROM v.coverage_id
