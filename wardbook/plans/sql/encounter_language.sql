-- uses: visits, timed_observations
WITH languages(language, code, up_to) AS (
    VALUES ('English', 'ENG', 582), ('Spanish', 'SPA', 870), ('Mandarin', 'CMN', 902), ('Tagalog', 'TGL', 924),
        ('Vietnamese', 'VIE', 939), ('Korean', 'KOR', 949), ('Farsi', 'PES', 954), ('Armenian', 'ARM', 959),
        ('Arabic', 'ARA', 964), ('Hindi', 'HIN', 969)
), earliest AS (
    SELECT encounter_id, first(obs_value ORDER BY taken NULLS LAST, obs_value) AS observed
    FROM timed_observations WHERE description = 'Preferred language' AND obs_value IS NOT NULL
    GROUP BY encounter_id
), reported AS (
    SELECT encounter_id, observed, coalesce(observed, (
        SELECT arg_min(language, up_to) FROM languages
        WHERE up_to > ('0x' || left(md5(v.encounter_id || ':language'), 12))::BIGINT % 969
    )) AS pls_wrtin
    FROM visits v LEFT JOIN earliest USING (encounter_id)
)
SELECT reported.*, CASE WHEN pls_wrtin = '' THEN '' ELSE coalesce(code, '-') END AS pls_abbr
FROM reported LEFT JOIN languages ON language = pls_wrtin
