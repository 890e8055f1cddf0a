-- post_hashtag_bridge
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
),
fp AS (
    SELECT * FROM sp WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
),
bridge AS (
    SELECT unnest(list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(tweet, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> '')))) AS hashtag, id, 1::BIGINT AS count FROM fp
)
SELECT hashtag, id, count FROM bridge
