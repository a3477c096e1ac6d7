-- uses: stays
WITH calendar AS (
    SELECT organization_id, min(start_day) + unnest(range(max(stop_day) - min(start_day) + 1))::INT AS census_date
    FROM stays WHERE organization_id IS NOT NULL GROUP BY organization_id
), counted AS (
    SELECT c.organization_id, census_date, count(*) FILTER (start_day = census_date) AS admissions,
        count(*) FILTER (stop_day = census_date) AS discharges, count(*) FILTER (stop_day > census_date) AS census
    FROM calendar c LEFT JOIN stays s
        ON s.organization_id = c.organization_id AND census_date BETWEEN start_day AND stop_day
    GROUP BY ALL
)
SELECT *, avg(census) OVER (PARTITION BY organization_id ORDER BY census_date ROWS 6 PRECEDING) AS census_7d
    FROM counted
