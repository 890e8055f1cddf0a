-- author_dataset
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
),
posts AS (
    SELECT search AS search_filter, link AS tweet_id, username AS twitter_handle, name AS twitter_name,
           place AS tweet_place, tweet,
           NULL::DOUBLE AS sentiment, NULL::DOUBLE AS how_positive, NULL::DOUBLE AS how_neutral,
           NULL::DOUBLE AS how_negative,
           list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(tweet, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> ''))) AS hashtags,
           make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) AS created_at,
           source AS device, language, nretweets AS num_rts, nlikes AS num_likes, nreplies AS num_replies,
           CASE WHEN json_valid(geo) AND json_extract(geo, '$.coordinates') IS NOT NULL
                THEN json_extract(geo, '$.coordinates')::VARCHAR ELSE nullif(geo, '') END AS geo,
           near, try_strptime(nullif(retweet_date, ''), '%Y-%m-%d %H:%M:%S') AS rt_date,
           tweet AS original_message, false AS translated, language AS original_language
    FROM sp WHERE search IS NOT NULL AND link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search, link ORDER BY rn) = 1
)
SELECT tweet_id AS id, twitter_name AS name, twitter_handle AS users_tagged, 1 AS tag_count FROM posts
