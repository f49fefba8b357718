WITH $ranked,
totals AS (
    SELECT type, model_name, count(*) AS contests, count(*) FILTER (rank = 1) AS wins,
        wins / contests AS win_rate, avg(rank) AS mean_rank, avg(avg) AS mean_avg
    FROM ranked
    WHERE type IS NOT NULL
    GROUP BY type, model_name
)
SELECT *,
    (row_number() OVER (PARTITION BY type ORDER BY win_rate DESC, contests DESC, model_name))::INT
        AS place
FROM totals
