$evals,
entries AS (
    SELECT * EXCLUDE (e, numeric),
        CASE WHEN json_type(e, '$.model_name') = 'VARCHAR' THEN e ->> '$.model_name' END
            AS model_name,
        CASE WHEN json_type(e, '$.avg') IN numeric THEN (e ->> '$.avg')::DOUBLE END AS avg,
        CASE WHEN json_type(e, '$.min') IN numeric THEN (e ->> '$.min')::DOUBLE END AS min,
        CASE WHEN json_type(e, '$.max') IN numeric THEN (e ->> '$.max')::DOUBLE END AS max,
        CASE WHEN json_type(e, '$.std') IN numeric THEN (e ->> '$.std')::DOUBLE END AS std,
        CASE WHEN json_type(e, '$.task_duration_sec') IN numeric
            THEN (e ->> '$.task_duration_sec')::DOUBLE END AS duration,
        CASE WHEN json_type(e, '$.task_duration_sec') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e ->> '$.task_duration_sec' AS BIGINT) END AS whole_duration
    FROM (
        SELECT * EXCLUDE (elements, result, eval_json),
            unnest(elements) AS e,
            generate_subscripts(elements, 1)::INT AS entry_no,
            ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numeric
        FROM evals
    )
),
usable AS (SELECT * FROM entries WHERE model_name IS NOT NULL AND avg BETWEEN 1 AND 5)
