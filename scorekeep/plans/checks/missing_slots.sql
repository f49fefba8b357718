WITH $stored,
$planned_slots
SELECT *, count(*) OVER (PARTITION BY track, suite_id, test_set_from) = 4 AS whole_period
FROM planned_slots ANTI JOIN stored USING (track, suite_id, type, test_set_from)
