WITH named AS (
    SELECT DISTINCT poll_id, list_filter(
        list_transform(string_split(manifest_text, chr(10)),
            lambda line: regexp_extract_all(line, '[^[:space:]]+')[3]),
        lambda url: contains(url, 'gkg.csv.zip'))[1] AS archive_url
    FROM polls
)
SELECT poll_id, archive_url, feed_name IS NOT NULL AS landed
FROM named LEFT JOIN news_archives USING (archive_url)
