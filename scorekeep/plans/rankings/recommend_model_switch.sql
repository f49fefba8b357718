WITH $entries,
dated AS (SELECT * FROM usable WHERE type IS NOT NULL AND test_set_from IS NOT NULL),
means AS (
    SELECT track, suite_id, type, model_name, count(*) AS n,
        sum((avg::VARCHAR::DECIMAL(9, 2) * 100)::BIGINT) AS points
    FROM dated
    GROUP BY ALL
),
serving AS (
    SELECT suite_id, type, model_name, n, points
    FROM dated JOIN means USING (track, suite_id, type, model_name)
    WHERE track = 'current'
    QUALIFY row_number() OVER (
        PARTITION BY suite_id, type ORDER BY test_set_from DESC, id DESC, entry_no
    ) = 1
),
best AS (
    SELECT * FROM means WHERE track = 'challenge'
    QUALIFY row_number() OVER (
        PARTITION BY suite_id, type ORDER BY points / n DESC, n DESC, model_name
    ) = 1
)
SELECT suite_id, type, serving.model_name AS serving_model,
    serving.points / serving.n / 100 AS serving_avg, best.model_name AS best_model,
    best.points / best.n / 100 AS best_avg, best.n AS contests,
    best_model <> serving_model AND best.points * serving.n > serving.points * best.n
        AS should_switch
FROM serving JOIN best USING (suite_id, type)
