-- chat_author_registry
WITH ev AS (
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
),
listed AS (
    SELECT streamer, listed_at, unnest(data).url AS vod_url FROM video_listings WHERE data IS NOT NULL
),
videos AS (
    SELECT first(streamer ORDER BY listed_at, streamer) AS streamer_name, vod_url, false AS processed
    FROM listed WHERE vod_url IS NOT NULL GROUP BY vod_url
),
rcand AS (
    SELECT url AS vod_url, "timestamp", make_timestamp("timestamp") AS formatted_date, message_type, message,
           author.id AS author_id, author.name AS author_name, message_id, rn
    FROM ev WHERE url IN (SELECT vod_url FROM videos) AND message IS NOT NULL
),
rc AS (
    SELECT * FROM rcand
    WHERE vod_url IS NOT NULL AND vod_url <> '' AND "timestamp" IS NOT NULL AND message <> ''
      AND author_id IS NOT NULL AND author_id <> ''
      AND coalesce(strlen(vod_url) <= 128, true) AND coalesce(strlen(message_id) <= 128, true)
      AND coalesce(strlen(author_id) <= 100, true) AND coalesce(strlen(author_name) <= 50, true)
      AND coalesce(strlen(message_type) <= 50, true) AND strlen(message) <= 1000
    QUALIFY row_number() OVER (PARTITION BY vod_url, message_id ORDER BY rn) = 1
)
SELECT DISTINCT author_name, false AS processed
FROM (SELECT author_name FROM lc UNION ALL SELECT author_name FROM rc)
WHERE author_name IS NOT NULL
