WITH $counted,
means AS (
    SELECT suite_id, item_id, count(*) AS scores, count(DISTINCT model_name) AS models,
        sum(points) / count(*) AS mean_points, max(score)::DOUBLE AS best_score
    FROM counted
    GROUP BY ALL
    HAVING models >= 3
)
SELECT means.suite_id,
    (row_number() OVER (PARTITION BY means.suite_id ORDER BY mean_points, item_id))::INT AS place,
    item_id, scores, models, mean_points / 100 AS mean_score, best_score, prompt
FROM means LEFT JOIN test_items USING (item_id)
QUALIFY place <= 10
