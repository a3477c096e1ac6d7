-- Each patient's most frequent language answer.
SELECT patient_id, obs_value AS stated
FROM (SELECT DISTINCT * FROM observations WHERE description = 'Preferred language' AND obs_value IS NOT NULL)
GROUP BY patient_id, obs_value
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, obs_value) = 1
