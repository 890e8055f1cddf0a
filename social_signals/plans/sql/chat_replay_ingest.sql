-- chat_replay_ingest
WITH ev AS (
    SELECT *, row_number() OVER () AS rn FROM chat_events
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
SELECT vod_url, "timestamp", formatted_date, message_type, message, author_id, author_name,
       NULL::DOUBLE AS sentiment, NULL::DOUBLE AS how_positive, NULL::DOUBLE AS how_neutral,
       NULL::DOUBLE AS how_negative, message_id, 'UNKNOWN' AS language, message AS original_message,
       false AS translated, 'UNKNOWN' AS original_language
FROM rc
