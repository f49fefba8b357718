WITH lines AS (
    SELECT track, unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS text FROM eval_lines
),
records AS (
    SELECT track, text,
        $strict_json AS r
    FROM lines
    WHERE NOT regexp_full_match(text, ' *')
),
fields AS (
    SELECT track, text, r,
        CASE WHEN json_type(r, '$.suite_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> '$.suite_id' AS BIGINT) END AS suite_id,
        CASE WHEN json_type(r, '$.test_set_size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(r ->> '$.test_set_size' AS INT) END AS test_set_size,
        [
            CASE WHEN regexp_full_match(
                t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
            ) AND t[1:4] <> '0000' THEN TRY_CAST(t[1:19] AS TIMESTAMP) - to_minutes(
                CASE t[20] WHEN 'Z' THEN 0 WHEN '+' THEN 1 ELSE -1 END
                * coalesce(TRY_CAST(t[21:22] AS INT) * 60 + TRY_CAST(t[24:25] AS INT), 0)
            ) END
            FOR t IN [r ->> '$.test_set_from', r ->> '$.test_set_to', r ->> '$.created_at']
        ] AS times,
        coalesce(
            json_type(r, '$.type') = 'VARCHAR' AND json_type(r, '$.eval_model') = 'VARCHAR'
            AND json_type(r, '$.eval_json') = 'OBJECT',
            false
        ) AS kinds_fit
    FROM records
),
judged AS (
    SELECT *,
        kinds_fit AND suite_id IS NOT NULL AND test_set_size IS NOT NULL AND list_count(times) = 3
            AS is_good
    FROM fields
)
SELECT track, 'stored' AS status, suite_id, r ->> '$.type' AS type,
    r ->> '$.eval_model' AS eval_model, times[1] AS test_set_from, times[2] AS test_set_to,
    test_set_size, times[3] AS created_at,
    CASE WHEN json_type(r, '$.eval_json.win_model') = 'VARCHAR'
        THEN r ->> '$.eval_json.win_model' END AS win_model
FROM judged WHERE is_good
UNION ALL BY NAME
SELECT track, 'quarantined' AS status, text AS bad_line FROM judged WHERE NOT is_good
