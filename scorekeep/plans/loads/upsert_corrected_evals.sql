WITH $evals,
$deliveries,
newest AS (
    SELECT * FROM deliveries WHERE status = 'stored'
    QUALIFY row_number() OVER (
        PARTITION BY track, suite_id, type, test_set_from
        ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)
SELECT track, e.id AS old_id,
    CASE WHEN e.id IS NULL THEN 'inserted' WHEN delivery_id IS NULL THEN 'kept' ELSE 'updated' END
        AS action,
    suite_id, type, test_set_from,
    coalesce(n.test_set_size, e.test_set_size) AS test_set_size,
    coalesce(n.created_at, e.created_at) AS created_at,
    CASE WHEN delivery_id IS NULL THEN e.win_model ELSE n.win_model END AS win_model
FROM evals AS e FULL JOIN newest AS n USING (track, suite_id, type, test_set_from)
