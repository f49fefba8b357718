WITH $deliveries,
versions AS (
    SELECT DISTINCT track, suite_id, type, test_set_from, delivery_id, received_at, win_model
    FROM deliveries
    WHERE status = 'stored'
)
SELECT track, suite_id, type, test_set_from, count(*) AS deliveries,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    first(win_model ORDER BY received_at, delivery_id) AS first_winner,
    last(win_model ORDER BY received_at, delivery_id) AS last_winner,
    first_winner IS DISTINCT FROM last_winner AS winner_changed
FROM versions
GROUP BY track, suite_id, type, test_set_from
HAVING count(*) > 1
