-- roster_clean
SELECT platform,
       replace(CASE WHEN host IS NOT NULL AND position(host || '/' IN profile_url) > 0
                    THEN substr(profile_url, position(host || '/' IN profile_url) + length(host) + 1)
                    ELSE profile_url END, '@', '') AS name,
       account_group
FROM (SELECT *, CASE platform WHEN 'social' THEN 'social.example.com' WHEN 'live' THEN 'live.example.net'
                             WHEN 'pages' THEN 'pages.example.org' END AS host
      FROM watch_accounts WHERE profile_url IS NOT NULL)
