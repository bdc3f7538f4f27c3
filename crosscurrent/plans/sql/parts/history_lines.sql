-- Each history file as its header names and its further non-empty lines.
SELECT file_id, series_id, coalesce(string_split(lines[1], ','), []) AS names, lines[2:] AS body
FROM (
    SELECT *, list_filter(
        string_split_regex(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM history_files
)
