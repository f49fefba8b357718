WITH $entries
SELECT track, id, entry_no, suite_id,
    CASE WHEN type IN ('EXTRACT', 'MATCH', 'COMPARE', 'SUMMARY') THEN type ELSE 'UNKNOWN' END
        AS type,
    test_set_from, test_set_size, model_name, avg, min, max, std,
    TRY_CAST(whole_duration AS INT) AS task_duration_sec,
    coalesce(model_name = win_model, false) AS declared_winner
FROM entries
