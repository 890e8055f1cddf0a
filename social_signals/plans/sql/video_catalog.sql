-- video_catalog
WITH listed AS (
    SELECT streamer, listed_at, unnest(data).url AS vod_url FROM video_listings WHERE data IS NOT NULL
),
videos AS (
    SELECT first(streamer ORDER BY listed_at, streamer) AS streamer_name, vod_url, false AS processed
    FROM listed WHERE vod_url IS NOT NULL GROUP BY vod_url
)
SELECT streamer_name, vod_url, processed FROM videos
