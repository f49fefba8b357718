WITH $evals,
objects AS (
    SELECT track, id AS row_id, 'result' AS level, result AS body FROM evals
    UNION ALL
    SELECT track, id, 'entry', unnest(elements) FROM evals
)
SELECT track, level, member.key AS key_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS kind,
    count(*) AS occurrences, count(DISTINCT row_id) AS stored_rows, min(row_id) AS first_id
FROM objects, json_each(body) AS member
WHERE json_type(body) = 'OBJECT'
GROUP BY ALL
