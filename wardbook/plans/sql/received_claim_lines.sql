-- Claim lines with their date of receipt read in each form, and in the first form that fits.
SELECT *, coalesce(as_mdy, as_ymd, as_iso) AS received_day
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(received_date, '\d{8}')
            THEN try_strptime(received_date, '%m%d%Y')::DATE END AS as_mdy,
        CASE WHEN regexp_full_match(received_date, '\d{8}')
            THEN try_strptime(received_date, '%Y%m%d')::DATE END AS as_ymd,
        CASE WHEN regexp_full_match(received_date, '\d{4}-\d\d-\d\d') THEN try_cast(received_date AS DATE) END AS as_iso
    FROM claim_lines
)
