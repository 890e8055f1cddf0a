-- emoji_usage
WITH msgs AS (
    SELECT row_number() OVER (ORDER BY file_name NULLS LAST, line_no NULLS LAST, author_id NULLS LAST,
                              posted NULLS LAST, content NULLS LAST)::DECIMAL(30,0) AS id, *
    FROM channel_export
),
pieces AS (
    SELECT id AS msgid, piece, row_number() OVER (PARTITION BY id ORDER BY k)::INTEGER AS position
    FROM (SELECT id, trim(unnest(string_split_regex(reactions, ',+'))) AS piece,
                 generate_subscripts(string_split_regex(reactions, ',+'), 1) AS k
          FROM msgs WHERE reactions IS NOT NULL)
    WHERE piece <> ''
),
parsed AS (
    SELECT *, regexp_matches(piece, '^(?s:.*) \(\d+\)$') AND trim(regexp_extract(piece, '^(?s:(.*)) \((\d+)\)$', 1)) <> ''
              AND try_cast(regexp_extract(piece, '^(?s:(.*)) \((\d+)\)$', 2) AS BIGINT) IS NOT NULL AS ok,
           trim(regexp_extract(piece, '^(?s:(.*)) \((\d+)\)$', 1)) AS emoji,
           try_cast(regexp_extract(piece, '^(?s:(.*)) \((\d+)\)$', 2) AS BIGINT) AS counter
    FROM pieces
),
names AS (SELECT token, min(label) AS label FROM lexicon WHERE kind = 'emoji' GROUP BY token),
reactions_table AS (
    SELECT row_number() OVER (ORDER BY msgid, position) AS id, msgid, emoji,
           coalesce(n.label, emoji) AS emoji_translated, counter
    FROM parsed LEFT JOIN names n ON n.token = parsed.emoji WHERE ok
)
SELECT m.channel_id, r.emoji_translated, count(DISTINCT r.msgid) AS messages, sum(r.counter)::BIGINT AS total
FROM reactions_table r JOIN msgs m ON m.id = r.msgid GROUP BY 1, 2
