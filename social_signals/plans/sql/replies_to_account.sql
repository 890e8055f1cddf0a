-- replies_to_account
WITH sp AS (
    SELECT *, row_number() OVER () AS rn FROM scraped_posts
)
SELECT id, conversation_id
FROM sp WHERE coalesce(len(list_filter(reply_to, lambda r: lower(r.screen_name) = 'city_desk')) > 0, false)
  AND NOT coalesce(conversation_id = id, false)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
