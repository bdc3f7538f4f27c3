-- Every article with its tone, its day within the year, and the theme filters that it passes.
WITH texts AS (SELECT *, split_part(tone_list, ',', 1) AS text FROM articles)
SELECT article_id, series_id, published, number AS tone,
    CASE WHEN published BETWEEN 20240101000000 AND 20241231235959
        THEN try_strptime(left(published::VARCHAR, 8), '%Y%m%d')::DATE END AS metric_date,
    regexp_matches(themes, '(?s)ECON.|FINANCE|STOCK|MARKET') AS for_backfill,
    regexp_matches(themes, 'ECON|FINANCE|STOCK|MARKET|TAX|WB_|GENERAL_BUSINESS|WORLDBANK')
        AS for_live
FROM {{finite_number}}
