-- duplicate_delivery_report
SELECT url, sum(c)::BIGINT AS rows, count(*) AS keys, count(*) FILTER (WHERE c > 1) AS redelivered,
       (sum(c) - count(*))::BIGINT AS dropped
FROM (SELECT url, message_id, count(*) AS c FROM chat_events WHERE message_id IS NOT NULL GROUP BY 1, 2)
GROUP BY url
