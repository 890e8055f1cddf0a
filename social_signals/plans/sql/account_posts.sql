-- account_posts
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
)
SELECT id, username, make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) AS created_at
FROM sp WHERE lower(username) = 'acme_news' AND language = 'en'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
