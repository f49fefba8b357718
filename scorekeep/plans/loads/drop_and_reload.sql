WITH $deliveries
SELECT track, type, count(*) AS cnt, count(*) AS distinct_ids,
    sum(test_set_size)::BIGINT AS total_size,
    min(test_set_from) AS first_from, max(test_set_from) AS last_from
FROM deliveries
WHERE status = 'stored'
GROUP BY ALL
