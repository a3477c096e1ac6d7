-- uses: received_claim_lines
SELECT claim_id,
    CASE WHEN regexp_full_match(service_date, '\d{4}-\d\d-\d\d') THEN try_cast(service_date AS DATE) END AS service_day,
    received_day,
    CASE WHEN as_mdy IS NOT NULL THEN 'MMDDYYYY' WHEN as_ymd IS NOT NULL THEN 'YYYYMMDD'
        WHEN as_iso IS NOT NULL THEN 'YYYY-MM-DD' ELSE 'invalid' END AS received_form,
    (received_day - service_day)::INT AS lag_days,
    count(*) OVER (PARTITION BY claim_id) AS line_count
FROM received_claim_lines
QUALIFY line_no = min(line_no) OVER (PARTITION BY claim_id)
