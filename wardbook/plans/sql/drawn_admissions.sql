-- The drawn administrative fields for the key of every encounter and of every abstract row.
-- uses: visits, coverage_rows
WITH tickets AS (
    SELECT draw_key, list_transform(
        ['admission', 'origin', 'route', 'disposition', 'resuscitation'],
        lambda purpose: ('0x' || left(md5(draw_key || ':' || purpose), 12))::BIGINT
    ) AS ticket
    FROM (
        SELECT encounter_id AS draw_key FROM visits
        UNION SELECT concat_ws(':', encounter_id, coverage_id) FROM coverage_rows
    )
)
SELECT draw_key, '1' AS typcare,
    '123459'[1 + ticket[1] % 6] AS admtype_ns,
    CASE admtype_ns WHEN '4' THEN '56'[1 + ticket[2] % 2] ELSE '124568DEFG'[1 + ticket[2] % 10] END AS srcpo_ns,
    CASE admtype_ns WHEN '1' THEN '12'[1 + ticket[3] % 2] ELSE '3' END AS srcroute_ns,
    printf('%02d', flatten([range(8), [20, 21, 43, 50, 51], range(61, 67), [69, 70],
        range(81, 96)])[1 + ticket[4] % 36])
        AS disp,
    'YN'[1 + ticket[5] % 2] AS dnr
FROM tickets
