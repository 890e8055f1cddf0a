-- hashtag_trends_daily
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
),
resp AS (
    SELECT *, row_number() OVER () AS rn FROM api_responses
),
items AS (
    SELECT regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS twitter_handle,
           timezone('UTC', retrieved_at) AS retrieved_at, rn,
           generate_subscripts(data, 1) AS item_pos, unnest(data) AS d
    FROM resp
    WHERE meta IS NOT NULL AND data IS NOT NULL AND coalesce(meta.result_count <> 0, true)
),
roster AS (
    SELECT lower(replace(CASE WHEN position('social.example.com/' IN profile_url) > 0
                 THEN substr(profile_url, position('social.example.com/' IN profile_url) + 19)
                 ELSE profile_url END, '@', '')) AS handle, account_group
    FROM watch_accounts WHERE platform = 'social' AND profile_url IS NOT NULL
),
tenants AS (SELECT handle, min(account_group) AS tenant FROM roster GROUP BY handle),
api AS (
    SELECT t.tenant, i.twitter_handle, d.text AS tweet, d.id AS tweet_id,
           timezone('UTC', date_trunc('second', try_cast(d.created_at AS TIMESTAMPTZ))) AS created_at,
           retrieved_at AS retrieved_date,
           list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(d.text, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> ''))) AS hashtags,
           coalesce(len(d.entities.urls) > 0, false) AS contains_url,
           coalesce(len(d.referenced_tweets) > 0, false) AS references_other_tweets,
           d.possibly_sensitive AS possibly_sensitive, d.source AS device, d.lang AS language,
           d.public_metrics.retweet_count AS num_rts, d.public_metrics.like_count AS num_likes,
           d.public_metrics.reply_count AS num_replies, d.public_metrics.quote_count AS num_quotes,
           rn, item_pos
    FROM items i JOIN tenants t ON lower(i.twitter_handle) = t.handle
    QUALIFY row_number() OVER (PARTITION BY i.twitter_handle, d.text
        ORDER BY retrieved_at NULLS LAST, date_trunc('second', try_cast(d.created_at AS TIMESTAMPTZ)) NULLS LAST,
                 d.id NULLS LAST, rn, item_pos) = 1
),
ev AS (
    SELECT *, row_number() OVER () AS rn FROM chat_events
),
channels AS (
    SELECT DISTINCT trim(profile_url) AS streamer FROM watch_accounts
    WHERE platform = 'live' AND profile_url IS NOT NULL
),
cand AS (
    SELECT url AS streamer, channel_id, "timestamp", make_timestamp("timestamp") AS formatted_date,
           message_id, message_type, message, author.id AS author_id, author.name AS author_name,
           author.is_moderator AS author_is_moderator, author.is_subscriber AS author_is_subscriber,
           author.is_turbo AS author_is_turbo, rn
    FROM ev WHERE url IN (SELECT streamer FROM channels) AND message IS NOT NULL
),
checked AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN streamer IS NULL OR streamer = '' THEN 'null:streamer' END,
        CASE WHEN channel_id IS NULL OR channel_id = '' THEN 'null:channel_id' END,
        CASE WHEN "timestamp" IS NULL THEN 'null:timestamp' END,
        CASE WHEN message_id IS NULL OR message_id = '' THEN 'null:message_id' END,
        CASE WHEN message_type IS NULL OR message_type = '' THEN 'null:message_type' END,
        CASE WHEN message IS NULL OR message = '' THEN 'null:message' END,
        CASE WHEN author_id IS NULL OR author_id = '' THEN 'null:author_id' END,
        CASE WHEN author_name IS NULL OR author_name = '' THEN 'null:author_name' END,
        CASE WHEN author_is_moderator IS NULL THEN 'null:author_is_moderator' END,
        CASE WHEN author_is_subscriber IS NULL THEN 'null:author_is_subscriber' END,
        CASE WHEN author_is_turbo IS NULL THEN 'null:author_is_turbo' END,
        CASE WHEN strlen(streamer) > 50 THEN 'bytes:streamer' END,
        CASE WHEN strlen(channel_id) > 50 THEN 'bytes:channel_id' END,
        CASE WHEN strlen(message_id) > 50 THEN 'bytes:message_id' END,
        CASE WHEN strlen(message_type) > 50 THEN 'bytes:message_type' END,
        CASE WHEN strlen(author_id) > 50 THEN 'bytes:author_id' END,
        CASE WHEN strlen(author_name) > 50 THEN 'bytes:author_name' END,
        CASE WHEN strlen(message) > 1000 THEN 'bytes:message' END
    ], lambda r: r IS NOT NULL)) AS reasons
    FROM cand
),
lc AS (
    SELECT * FROM checked WHERE len(reasons) = 0
    QUALIFY row_number() OVER (PARTITION BY streamer, message_id ORDER BY rn) = 1
)
SELECT day, tag, source, count(*) AS items FROM (
    SELECT CAST(created_at AS DATE) AS day, unnest(list_distinct(list_filter(list_transform(list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(tweet, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> ''))), lambda t: regexp_replace(lower(t), '\p{P}+$', '')), lambda t: t <> ''))) AS tag, 'posts' AS source
    FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY search_filter) = 1)
    UNION ALL
    SELECT CAST(created_at AS DATE), unnest(list_distinct(list_filter(list_transform(list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(tweet, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> ''))), lambda t: regexp_replace(lower(t), '\p{P}+$', '')), lambda t: t <> ''))), 'api_posts' FROM api
    UNION ALL
    SELECT CAST(formatted_date AS DATE), unnest(list_distinct(list_filter(list_transform(list_sort(list_distinct(list_filter(list_transform(list_filter(regexp_extract_all(coalesce(message, ''), '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: starts_with(t, '#')), lambda t: substr(t, 2)), lambda t: t <> ''))), lambda t: regexp_replace(lower(t), '\p{P}+$', '')), lambda t: t <> ''))), 'live_chat' FROM lc
) GROUP BY 1, 2, 3
