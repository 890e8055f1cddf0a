-- top_commenters
WITH pf AS (
    SELECT *, row_number() OVER () AS rn FROM page_feed
),
fpp AS (
    SELECT * FROM pf QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY rn) = 1
),
exploded AS (
    SELECT post_id, post_url, generate_subscripts(comments_full, 1) AS pos, unnest(comments_full) AS c FROM fpp
),
comments AS (
    SELECT post_id, post_url, c.comment_id, c.commenter_id FROM exploded
    QUALIFY row_number() OVER (PARTITION BY post_id, c.comment_id ORDER BY pos) = 1
)
SELECT page, rank::INTEGER AS rank, commenter_id, comments FROM (
    SELECT page, commenter_id, comments,
           row_number() OVER (PARTITION BY page ORDER BY comments DESC, commenter_id ASC) AS rank
    FROM (SELECT regexp_extract(post_url, 'pages\.example\.org/([^/?#]+)', 1) AS page, commenter_id,
                 count(*) AS comments
          FROM comments WHERE commenter_id IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
