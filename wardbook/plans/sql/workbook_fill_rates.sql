-- uses: discharge_cells
WITH fields AS (
    SELECT unnest(range(1, 214))::INT AS field_position, unnest(string_split(concat_ws(' ',
        'typcare oshpd_id oshpd_id9 hplzip hplcnty data_id pat_id bthdate dob_raw',
        'agdyadm agdydsch agyradm agyrdsch agecatadm agecatdsch agecatdsch10 sex ethncty',
        'race1 race2 race3 race4 race5 race_aman race_asian race_black race_nhpi race_white race_other race_grp',
        'admtdate admtday admtmth qtr_adm admtyr dschdate mth_dsch qtr_dsch dsch_yr counter los los_adj',
        'srcpo_ns srcroute_ns admtype_ns mdc msdrg cat_code sev_code grouper diag_p poa_p',
        string_agg(format('odiag{0} opoa{0}', n), ' ' ORDER BY n),
        'proc_p proc_pdt proc_pdy',
        string_agg(format('oproc{0} procdt{0} procdy{0}', n), ' ' ORDER BY n),
        string_agg(format('ecm{0} epoa{0}', n), ' ' ORDER BY n) FILTER (n <= 12),
        'ssn rln disp charge charge_adj abstrec dnr pay_cat pay_type pay_plan pls_abbr pls_wrtin patcnty patzip'
    ), ' ')) AS field_name
    FROM range(1, 25) AS slots(n)
), cells AS (
    SELECT encounter_id, unnest(range(1, 214))::INT AS field_position, unnest(cells) AS cell
    FROM discharge_cells WHERE release = 'inpatient' AND with_draws
)
SELECT field_name, field_position, count(encounter_id) AS row_count, count(*) FILTER (cell <> '') AS filled,
    filled / nullif(row_count, 0) AS fill_rate
FROM fields LEFT JOIN cells USING (field_position)
GROUP BY field_name, field_position
