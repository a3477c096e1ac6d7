WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn, speaker, said) AS place
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
    coalesce(sum(length(said)) FILTER (speaker = 'assistant'), 0)::BIGINT AS loss_chars,
    sha256(coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '')) AS loss_sha256,
    sum(
        length('<|im_start|>' || replace(speaker, chr(10), '<\n') || chr(10) || said || '<|im_end|>' || chr(10))
        + len(regexp_extract_all(speaker || chr(10) || said, '<[|\\]'))
    )::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id
