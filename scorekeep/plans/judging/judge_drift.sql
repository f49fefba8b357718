WITH $final_scores,
leads AS (
    SELECT own.judge_name, item_time::DATE AS item_date,
        (any_value(own.points) - avg(peer.points)) / 100 AS lead
    FROM final_scores AS own
    JOIN final_scores AS peer USING (track, type, item_id, item_time, model_name)
    WHERE own.judge_name <> peer.judge_name
    GROUP BY track, type, item_id, item_time, model_name, own.judge_name
),
days AS (
    SELECT judge_name, item_date, count(*) AS answers, avg(lead) AS lead FROM leads GROUP BY ALL
)
SELECT days.judge_name, days.item_date, answers, days.lead, avg(earlier.lead) AS usual_lead,
    days.lead - usual_lead AS drift
FROM days
LEFT JOIN leads AS earlier
    ON earlier.judge_name = days.judge_name AND days.item_date - earlier.item_date BETWEEN 1 AND 7
GROUP BY days.judge_name, days.item_date, answers, days.lead
