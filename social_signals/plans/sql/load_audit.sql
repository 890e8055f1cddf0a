-- load_audit
SELECT search AS search_filter,
       count(DISTINCT link) FILTER (WHERE search IS NOT NULL AND link IS NOT NULL) AS inserted,
       count(*) - count(DISTINCT link) FILTER (WHERE search IS NOT NULL AND link IS NOT NULL)
           - count(*) FILTER (WHERE search IS NULL OR link IS NULL) AS duplicates,
       count(*) FILTER (WHERE search IS NULL OR link IS NULL) AS invalid
FROM scraped_posts GROUP BY search
