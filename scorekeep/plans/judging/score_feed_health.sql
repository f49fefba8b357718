WITH $counted,
copies AS (SELECT score_id, count(*) AS copies FROM judge_scores GROUP BY score_id)
SELECT track, item_time::DATE AS item_date, judge_name, sum(copies)::BIGINT AS received_rows,
    count(*) AS scores,
    count(*) FILTER (score IS NULL) AS null_scores,
    count(*) FILTER (score < 1 OR score > 5) AS out_of_range,
    count(*) FILTER (scored_at < item_time) AS early_scores,
    count(*) FILTER (scored_at > created_at) AS late_scores,
    count(DISTINCT suite_id) AS suites
FROM windowed JOIN copies USING (score_id)
GROUP BY ALL
