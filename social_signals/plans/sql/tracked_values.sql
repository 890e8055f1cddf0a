-- tracked_values
SELECT DISTINCT kind, value FROM (
    SELECT 'keyword' AS kind, keyword AS value FROM watch_keywords WHERE keyword_group = 'games'
    UNION ALL
    SELECT 'page', facebook_keyword FROM watch_keywords WHERE keyword_group = 'games' AND facebook_keyword IS NOT NULL
    UNION ALL
    SELECT 'account', profile_url FROM watch_accounts WHERE account_group = 'games' AND profile_url IS NOT NULL
)
