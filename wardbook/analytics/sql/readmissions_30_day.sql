-- uses: stays
SELECT s.encounter_id, later.encounter_id AS next_encounter_id, (later.start_day - s.stop_day)::INT AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted, later.organization_id = s.organization_id AS same_hospital
FROM stays s LEFT JOIN stays later ON later.patient_id = s.patient_id AND later.start_day > s.stop_day
WHERE s.patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY later.start, later.encounter_id) = 1
