-- uses: visits
WITH coded AS (
    SELECT payer_id,
        CASE ownership WHEN 'PRIVATE' THEN '03' WHEN 'NO_INSURANCE' THEN '08' WHEN 'GOVERNMENT' THEN
            CASE WHEN lower(payer_name) IN ('medicare', 'dual eligible') THEN '01'
                WHEN lower(payer_name) IN ('medi-cal', 'medical') THEN '02' ELSE '06' END
            ELSE '09' END AS pay_cat_plain,
        CASE payer_name WHEN 'Brevanta' THEN '0476' WHEN 'Corlune' THEN '0043' WHEN 'Drusel' THEN '0126'
            WHEN 'Fenqua' THEN '0176' WHEN 'Galmir' THEN '0152' WHEN 'Ithora' THEN '0303'
            WHEN 'Jorvel' THEN '0055' ELSE '0000' END AS plan_code
    FROM payers
)
SELECT encounter_id, CASE pay_cat_plain WHEN '06' THEN '02' ELSE pay_cat_plain END AS pay_cat, pay_cat_plain, plan_code
FROM visits LEFT JOIN coded USING (payer_id)
