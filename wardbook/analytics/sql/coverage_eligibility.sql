-- uses: visits, current_coverages
SELECT encounter_id, count(*) FILTER (is_active) AS active_periods,
    count(*) FILTER (is_active AND is_billed) > 0 AS payer_match,
    CASE WHEN active_periods = 0 THEN (start_day - max(last_day) FILTER (last_day < start_day))::INT END AS lapse_days
FROM (
    SELECT encounter_id, start_day, last_day, c.payer_id = v.payer_id AS is_billed,
        first_day <= start_day AND (end_date IS NULL OR last_day >= start_day) AS is_active
    FROM visits v LEFT JOIN current_coverages c
        ON c.patient_id = v.patient_id AND first_day IS NOT NULL AND (end_date IS NULL OR last_day >= first_day)
    WHERE v.patient_id IS NOT NULL AND start IS NOT NULL
)
GROUP BY encounter_id, start_day
