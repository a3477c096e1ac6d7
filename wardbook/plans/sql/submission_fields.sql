-- The 154 fields of the submission in order, with their widths.
SELECT unnest(range(1, 155)) AS field_no, unnest(fields)[1] AS field_name, unnest(fields)[2]::INT AS width
FROM (
    SELECT list_transform(string_split(concat_ws(' ',
        'typcare:1 oshpd_id:6 bthdate:8 sex:1 ethncty:2 race1:10 unused1:5 admission_date:12',
        'srcpo_ns:1 srcroute_ns:1 admtype_ns:1 discharge_date:12 diag_p:7 poa_p:1',
        string_agg(format('odiag{0}:7 opoa{0}:1', n), ' ' ORDER BY n),
        'proc_p:7 proc_pdt:8 proc_pdy:8',
        string_agg(format('oproc{0}:7 procdt{0}:8 procdy{0}:8', n), ' ' ORDER BY n),
        'external_causes:96 ssn:9 disp:2 charge:8 abstrec:12 dnr:2 pay_cat_plain:2 pay_type:1 pay_plan:4',
        'pls_wrtin:24 address:40 city:30 state_name:2 patzip:5 country:2 homeless:1 unused2:356'
    ), ' '), lambda field: string_split(field, ':')) AS fields
    FROM range(1, 25) AS slots(n)
)
