SELECT series_id, bar_date, CASE WHEN isfinite(COLUMNS('_price')) THEN COLUMNS('_price') END, volume
FROM price_bars
WHERE bar_date BETWEEN DATE '2023-12-22' AND DATE '2024-12-31'
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY series_id, bar_date)
