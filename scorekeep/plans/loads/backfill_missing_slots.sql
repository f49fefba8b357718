WITH $stored,
$planned_slots,
$reported,
lineups AS (
    SELECT * FROM reported
    SEMI JOIN planned_slots USING (track, suite_id, type, test_set_from)
    ANTI JOIN stored USING (track, suite_id, type, test_set_from)
    QUALIFY track = 'challenge'
        OR pos = min(pos) OVER (PARTITION BY track, suite_id, type, test_set_from)
)
SELECT track, suite_id, type, test_set_from, max(test_set_size) AS test_set_size,
    first(model_name ORDER BY avg DESC, std, task_duration_sec, pos) AS win_model
FROM lineups
GROUP BY ALL
