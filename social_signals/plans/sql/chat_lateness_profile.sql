-- chat_lateness_profile
SELECT url,
       CASE WHEN prev IS NULL OR prev - ts <= 0 THEN 'on_time'
            WHEN prev - ts < 60000000 THEN 'under_1m'
            WHEN prev - ts < 3600000000 THEN 'under_1h'
            WHEN prev - ts < 86400000000 THEN 'under_1d'
            ELSE 'over_1d' END AS bucket,
       count(*) AS rows
FROM (
    SELECT url, ts, max(ts) OVER (PARTITION BY url ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM (SELECT url, "timestamp" AS ts, row_number() OVER () AS rn FROM chat_events)
    WHERE ts IS NOT NULL
)
GROUP BY 1, 2
