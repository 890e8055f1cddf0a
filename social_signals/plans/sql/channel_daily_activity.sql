-- channel_daily_activity
SELECT channel_id, CAST(timezone('UTC', try_cast(posted AS TIMESTAMPTZ)) AS DATE) AS day, count(*) AS messages,
       count(DISTINCT author_id) AS authors, count(content) AS with_content, count(attachments) AS with_attachments
FROM channel_export GROUP BY 1, 2
