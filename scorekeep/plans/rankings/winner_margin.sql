WITH $ranked
SELECT id, b.model_name AS runner_up, a.avg - b.avg AS margin,
    CASE
        WHEN a.avg <> b.avg THEN 'avg'
        WHEN a.std IS DISTINCT FROM b.std THEN 'std'
        WHEN a.duration IS DISTINCT FROM b.duration THEN 'duration'
        ELSE 'position'
    END AS decided_by,
    CASE WHEN a.test_set_size > 0 AND (a.std <> 0 OR b.std <> 0)
        THEN margin / sqrt((a.std ^ 2 + b.std ^ 2) / a.test_set_size) END AS z_score,
    coalesce(z_score > 1.96, false) AS clear_win
FROM ranked AS a JOIN ranked AS b USING (id)
WHERE a.rank = 1 AND b.rank = 2
