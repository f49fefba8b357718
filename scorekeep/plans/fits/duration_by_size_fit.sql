WITH $entries,
points AS (
    SELECT model_name, duration AS y, test_set_size / 1000 AS x
    FROM entries
    WHERE model_name IS NOT NULL AND duration BETWEEN 10 AND 300
        AND test_set_size BETWEEN 5000 AND 30000
)
SELECT model_name, count(*) AS entries,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base_sec,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS sec_per_1000_items,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY model_name
