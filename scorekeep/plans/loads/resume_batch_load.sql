WITH $deliveries
SELECT track, received_at::DATE AS received_date,
    count(*) FILTER (status = 'stored') AS stored_rows,
    count(*) FILTER (status <> 'stored') AS quarantined_rows,
    coalesce(sum(test_set_size) FILTER (status = 'stored'), 0)::BIGINT AS total_size
FROM (SELECT DISTINCT delivery_id, track, received_at, status, test_set_size FROM deliveries)
GROUP BY ALL
