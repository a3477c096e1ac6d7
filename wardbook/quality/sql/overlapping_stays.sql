-- uses: stays
SELECT s.encounter_id, s.patient_id, count(*) AS open_stays,
    date_diff('second', s.start, least(s.stop, max(earlier.stop))) AS overlap_seconds
FROM stays s JOIN stays earlier USING (patient_id)
WHERE (earlier.start, earlier.encounter_id) < (s.start, s.encounter_id) AND earlier.stop > s.start
GROUP BY s.encounter_id, s.patient_id, s.start, s.stop
