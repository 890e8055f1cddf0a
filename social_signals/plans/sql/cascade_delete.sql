-- cascade_delete
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
),
fp AS (
    SELECT * FROM sp WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
),
gone AS (
    SELECT id FROM fp WHERE coalesce(conversation_id = id, false)
      AND make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) >= TIMESTAMP '2024-01-01'
      AND make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) < TIMESTAMP '2024-02-01'
),
survivors AS (
    SELECT * FROM fp WHERE id NOT IN (SELECT id FROM gone)
      AND (conversation_id IS NULL OR conversation_id NOT IN (SELECT id FROM gone))
),
bridge AS (
    SELECT unnest(list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(tweet, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> '')))) AS hashtag, id, 1::BIGINT AS count FROM survivors
)
SELECT s.id, b.hashtag
FROM survivors s LEFT JOIN bridge b ON b.id = s.id
