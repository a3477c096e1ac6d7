-- uses: reported_procedures
WITH lines AS (
    SELECT patient_id, encounter_id, code, done::DATE AS day
    FROM reported_procedures WHERE patient_id IS NOT NULL AND done::DATE <= DATE '2023-12-31'
), births AS (
    SELECT DISTINCT patient_id, min(day) AS day
    FROM lines WHERE code IN ('66348005', '85548006', '11466000') AND encounter_id IS NOT NULL
    GROUP BY patient_id, encounter_id
), followed AS (
    SELECT day, lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS next_day,
        EXISTS (
            SELECT 1 FROM lines f
            WHERE f.patient_id = b.patient_id AND f.code IN ('65200003', '169553002') AND f.day BETWEEN b.day
                AND b.day + 60
        ) AS contraception
    FROM births b
), months AS (
    SELECT contraception, month_no,
        sum(count(*)) OVER (PARTITION BY contraception ORDER BY month_no DESC)::BIGINT AS at_risk,
        count(next_day) AS events, count(*) - count(next_day) AS censored
    FROM (SELECT *, ((coalesce(next_day, DATE '2023-12-31') - day) // 30)::INT AS month_no FROM followed)
    GROUP BY contraception, month_no
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY contraception ORDER BY month_no) AS survival FROM months
