-- All pairs. DuckDB measures bytes, so each character is first replaced by its number in the pair's own alphabet.
-- uses: lookup_misses
WITH misses AS (
    SELECT lookup, raw_value, encounter_count, regexp_split_to_array(trim(lower(raw_value), ' '), ' +') AS words
    FROM lookup_misses WHERE lookup IN ('facility', 'city') AND raw_value <> '(null)'
), listed AS (
    SELECT 'facility' AS lookup, ltrim(hospital_name, ' ') AS listed_name,
        last(ltrim(facility_id, ' ') ORDER BY line_no) AS listed_code
    FROM hospitals WHERE hospital_name IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'city', city, county_code FROM gazetteer
), pairs AS (
    SELECT *, string_split(array_to_string(words[:count], ' '), '') AS form,
        string_split(regexp_replace(trim(lower(listed_name), ' '), ' +', ' ', 'g'), '') AS name,
        list_distinct(form || name) AS alphabet
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS count FROM misses) JOIN listed USING (lookup)
), matches AS (
    SELECT lookup, raw_value, listed_name, listed_code, min(levenshtein(
        array_to_string(list_transform(form, lambda c: if(c = '', '', chr(list_position(alphabet, c)))), ''),
        array_to_string(list_transform(name, lambda c: if(c = '', '', chr(list_position(alphabet, c)))), '')
    ))::INT AS distance
    FROM pairs GROUP BY ALL HAVING distance <= 2
)
SELECT lookup, raw_value, encounter_count, listed_name, listed_code, distance,
    CASE WHEN distance IS NOT NULL THEN row_number() OVER (
        PARTITION BY lookup, raw_value ORDER BY distance, length(listed_name) DESC, listed_name
    ) END::INT AS place
FROM misses LEFT JOIN matches USING (lookup, raw_value)
