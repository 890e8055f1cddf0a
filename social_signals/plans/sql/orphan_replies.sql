-- orphan_replies
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
),
fp AS (
    SELECT * FROM sp WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
)
SELECT id, conversation_id,
       conversation_id IS NULL OR conversation_id IN (SELECT id FROM scraped_posts WHERE id IS NOT NULL) AS kept
FROM fp WHERE NOT coalesce(conversation_id = id, false)
