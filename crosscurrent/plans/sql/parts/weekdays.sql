-- Every instrument on every Monday to Friday of the year.
SELECT series_id, metric_date
FROM (SELECT series_id, DATE '2024-01-01' + unnest(range(366))::INT AS metric_date FROM instruments)
WHERE isodow(metric_date) <= 5
