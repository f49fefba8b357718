WITH $deliveries
SELECT track, suite_id, type, delivery_id, test_set_from, test_set_size, win_model
FROM deliveries
WHERE NOT has_null AND win_model IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track, suite_id, type
    ORDER BY test_set_from DESC, received_at DESC, delivery_id DESC
) = 1
