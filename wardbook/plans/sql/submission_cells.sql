-- The 154 values of each row of the submission, and the 159 of the verbose one, as lists of text.
-- uses: abstract_values
SELECT encounter_id, coverage_id, encounter_class, with_draws, cells,
    flatten([cells[:2], [coalesce(facility_name, '')], cells[3:62], lists[:2], cells[63:137], lists[3:], cells[138:]])
        AS verbose_cells
FROM (
    SELECT *,
        list_transform(flatten([
            [typcare, oshpd_id, bthdate, sex, ethncty, race1, NULL, strftime(start_day, '%Y%m%d')],
            [drawn.origin, drawn.route, drawn.type, strftime(stop_day, '%Y%m%d'), diag_p, poa_p],
            other_diagnosis_cells, procedure_cells,
            [NULL, ssn, drawn.disp, charge::VARCHAR, abstrec, drawn.dnr, pay_cat_plain, pay_type, pay_plan],
            [drawn.language, address, city, state_name, patzip, country, NULL, NULL]
        ]), lambda cell: coalesce(cell, '')) AS cells,
        list_transform(
            [icd_codes, flags, drawn.procedures, procedure_dates],
            lambda entries: coalesce(array_to_string(list_transform(entries,
                lambda entry: coalesce(entry, '')), ';'), '')
        ) AS lists
    FROM abstract_values
)
