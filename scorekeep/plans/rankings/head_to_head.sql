WITH $ranked,
finishers AS (
    SELECT * FROM ranked QUALIFY rank = min(rank) OVER (PARTITION BY id, model_name)
)
SELECT type, a.model_name AS model_a, b.model_name AS model_b, count(*) AS meetings,
    count(*) FILTER (a.rank < b.rank) AS a_wins, count(*) FILTER (b.rank < a.rank) AS b_wins,
    avg(a.avg) AS mean_avg_a, avg(b.avg) AS mean_avg_b
FROM finishers AS a JOIN finishers AS b USING (id, type)
WHERE a.model_name < b.model_name
GROUP BY ALL
