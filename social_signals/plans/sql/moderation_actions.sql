-- moderation_actions
SELECT url, message_type, count(DISTINCT message_id) + count(*) FILTER (WHERE message_id IS NULL) AS events
FROM chat_events WHERE message_type IS NULL OR message_type <> 'text_message'
GROUP BY 1, 2
