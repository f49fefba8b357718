WITH $entries,
models AS (
    SELECT suite_id, type, model_name, count(*) AS n,
        sum((avg::VARCHAR::DECIMAL(9, 2) * 100)::BIGINT) AS points, sum(whole_duration) AS seconds
    FROM usable
    WHERE track = 'challenge' AND type IS NOT NULL AND whole_duration IS NOT NULL
    GROUP BY ALL
)
SELECT suite_id, type, model_name, n AS entries, points / n / 100 AS mean_avg,
    seconds / n AS mean_duration_sec
FROM models AS own
WHERE NOT EXISTS (
    FROM models AS other
    WHERE other.suite_id = own.suite_id AND other.type = own.type
        AND other.points * own.n >= own.points * other.n
        AND other.seconds * own.n <= own.seconds * other.n
        AND (other.points * own.n > own.points * other.n
            OR other.seconds * own.n < own.seconds * other.n)
)
