WITH $evals
SELECT track, count(*) AS total_rows, count(DISTINCT test_set_from) AS unique_times,
    min(test_set_from) AS first_from, max(test_set_to) AS last_to,
    (epoch_us(last_to) - epoch_us(first_from)) / 86400e6 AS days_covered,
    avg(coalesce(len(elements), 0)) FILTER (result IS NOT NULL) AS entries_per_row
FROM evals
GROUP BY track
