-- uses: current_coverages
WITH periods AS (
    SELECT patient_id, first_day, least(last_day, DATE '2023-12-31') AS final_day
    FROM current_coverages
    WHERE patient_id IS NOT NULL AND (end_date IS NULL OR last_day IS NOT NULL) AND final_day >= first_day
), days AS (
    SELECT patient_id, day, count(*) FILTER (day = first_day) AS starts,
        coalesce(day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) > 46, true) AS opens
    FROM (SELECT *, first_day + unnest(range(final_day - first_day + 1))::INT AS day FROM periods)
    GROUP BY patient_id, day
)
SELECT patient_id, min(day) AS spell_start, max(day) AS spell_end, count(*)::INT AS covered_days,
    sum(starts)::BIGINT AS period_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY day) AS spell FROM days)
GROUP BY patient_id, spell
