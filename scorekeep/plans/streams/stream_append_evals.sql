WITH $deliveries
SELECT DISTINCT delivery_id, status, track, suite_id, type, test_set_from,
    CASE WHEN status = 'stored' THEN coalesce(json_array_length(result, '$.eval'), 0)::INT END
        AS entry_count
FROM deliveries
