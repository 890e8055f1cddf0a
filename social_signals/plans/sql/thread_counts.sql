-- thread_counts
SELECT search AS search_filter, count(*) AS total,
       count(*) FILTER (WHERE conversation_id = id) AS roots,
       count(*) - count(*) FILTER (WHERE conversation_id = id) AS replies
FROM scraped_posts GROUP BY search
