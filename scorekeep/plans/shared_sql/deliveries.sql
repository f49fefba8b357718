parsed_deliveries AS (
    SELECT * EXCLUDE (text),
        $strict_json AS result
    FROM (SELECT *, eval_json AS text FROM incoming_evals)
),
deliveries AS (
    SELECT *,
        type IS NULL OR eval_model IS NULL OR test_set_from IS NULL OR test_set_to IS NULL
            OR test_set_size IS NULL OR eval_json IS NULL OR created_at IS NULL AS has_null,
        CASE
            WHEN track NOT IN ('current', 'challenge') THEN 'bad_track'
            WHEN has_null THEN 'null_column'
            WHEN result IS NULL THEN 'bad_json'
            ELSE 'stored'
        END AS status,
        CASE WHEN json_type(result, '$.win_model') = 'VARCHAR' THEN result ->> '$.win_model' END
            AS win_model
    FROM parsed_deliveries
)
