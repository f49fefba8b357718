WITH $counted,
item_scores AS (
    SELECT type, item_id, model_name, sum(points) AS total, count(*) AS n
    FROM counted WHERE track = 'challenge' GROUP BY ALL
),
gaps AS (
    SELECT type, a.model_name AS model_a, b.model_name AS model_b,
        (a.total * b.n - b.total * a.n) / (100 * a.n * b.n) AS gap
    FROM item_scores AS a JOIN item_scores AS b USING (type, item_id)
    WHERE a.model_name < b.model_name
)
SELECT type, model_a, model_b, count(*) AS items, count(*) FILTER (gap > 0) AS a_better,
    count(*) FILTER (gap = 0) AS ties, count(*) FILTER (gap < 0) AS b_better, avg(gap) AS mean_gap,
    CASE WHEN count(DISTINCT gap) > 1 THEN avg(gap) * sqrt(count(*)) / stddev_samp(gap) END
        AS t_value
FROM gaps
GROUP BY ALL
