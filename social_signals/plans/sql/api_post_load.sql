-- api_post_load
WITH resp AS (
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
)
SELECT tenant, twitter_handle, tweet, tweet_id, created_at, retrieved_date, hashtags, contains_url,
       references_other_tweets, possibly_sensitive, device, language, num_rts, num_likes, num_replies, num_quotes
FROM api
