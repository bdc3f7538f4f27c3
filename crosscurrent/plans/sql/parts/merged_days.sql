-- The metrics table after the ticks, with its numbers as doubles.
WITH stored AS {{upsert_daily_metrics}}
SELECT * FROM {{stored_doubles}}
