$stored,
readable AS (
    SELECT * EXCLUDE (text),
        $strict_json AS result
    FROM (SELECT *, eval_json AS text FROM stored)
),
evals AS (
    SELECT *,
        CASE WHEN json_type(result, '$.win_model') = 'VARCHAR' THEN result ->> '$.win_model' END
            AS win_model,
        CASE WHEN json_type(result, '$.eval') = 'ARRAY' THEN json_extract(result, '$.eval[*]') END
            AS elements,
        type IS NULL OR eval_model IS NULL OR test_set_from IS NULL OR test_set_to IS NULL
            OR test_set_size IS NULL OR eval_json IS NULL OR created_at IS NULL AS has_null
    FROM readable
)
