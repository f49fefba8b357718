$counted,
final_scores AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY track, type, item_id, item_time, model_name, judge_name
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
