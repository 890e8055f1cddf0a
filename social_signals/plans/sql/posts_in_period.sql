-- posts_in_period
SELECT id, bool_or(coalesce(ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01', false)) AS in_range,
       bool_or(coalesce(ts >= TIMESTAMP '2024-03-24' AND ts < TIMESTAMP '2024-03-31 12:00:00', false)) AS in_lookback
FROM (SELECT id, make_timestamp(CAST(round(created_at * 1000) AS BIGINT)) AS ts FROM scraped_posts
      WHERE id IS NOT NULL)
GROUP BY id HAVING bool_or(coalesce(ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-03-01', false))
    OR bool_or(coalesce(ts >= TIMESTAMP '2024-03-24' AND ts < TIMESTAMP '2024-03-31 12:00:00', false))
