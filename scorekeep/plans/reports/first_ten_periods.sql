WITH $stored
SELECT track, test_set_from, count(*) AS cnt,
    (sum(count(*)) OVER (PARTITION BY track))::BIGINT AS total_rows,
    count(test_set_from) OVER (PARTITION BY track) AS unique_times
FROM stored
GROUP BY track, test_set_from
QUALIFY row_number() OVER (PARTITION BY track ORDER BY test_set_from NULLS FIRST) <= 10
