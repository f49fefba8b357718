WITH $counted
SELECT suite_id, type, test_set_from, model_name,
    $rounded_statistics
FROM counted
WHERE track = 'current'
GROUP BY ALL
