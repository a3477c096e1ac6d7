-- uses: people
SELECT patient_id, (2023 - year(born))::INT AS age, city,
    EXISTS (
        SELECT 1 FROM procedure_lines l
        WHERE l.patient_id = p.patient_id AND code IN ('66348005', '85548006', '11466000')
    ) AS is_mother
FROM people p
WHERE gender = 'F' AND state_name = 'California' AND 2023 - year(born) BETWEEN 15 AND 50
