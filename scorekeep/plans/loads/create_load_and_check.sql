WITH $reported,
slots AS (
    SELECT DISTINCT track, suite_id, type, test_set_from
    FROM reported
    WHERE track IN ('current', 'challenge')
)
SELECT track, suite_id,
    count(*) AS row_count,
    count(DISTINCT test_set_from) AS unique_times,
    min(test_set_from) AS first_from,
    max(test_set_from) AS last_from,
    4 * num_periods::BIGINT AS expected_rows,
    coalesce(row_count = expected_rows, false) AS row_count_ok,
    coalesce(unique_times = num_periods, false) AS periods_ok,
    coalesce(
        count_if(type = 'EXTRACT') = num_periods AND count_if(type = 'MATCH') = num_periods
        AND count_if(type = 'COMPARE') = num_periods AND count_if(type = 'SUMMARY') = num_periods,
        false
    ) AS types_ok
FROM slots LEFT JOIN eval_suites USING (suite_id)
GROUP BY track, suite_id, num_periods
