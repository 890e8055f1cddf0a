-- page_reaction_daily
WITH pf AS (
    SELECT *, row_number() OVER () AS rn FROM page_feed
),
fpp AS (
    SELECT * FROM pf QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY rn) = 1
)
SELECT CAST(timezone('UTC', time) AS DATE) AS day, e.key AS reaction, count(*) AS posts,
       sum(e.value)::BIGINT AS total
FROM (SELECT time, unnest(map_entries(reactions)) AS e FROM fpp WHERE time IS NOT NULL)
WHERE e.value IS NOT NULL GROUP BY 1, 2
