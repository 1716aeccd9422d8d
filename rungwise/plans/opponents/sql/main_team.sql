-- Each player's most used recent team.
-- uses: recent_matches
SELECT DISTINCT ON (character_id)
       character_id, own_uid AS main_uid, count(*) AS matches,
       count(*) OVER (PARTITION BY character_id) AS teams_used
FROM recent_matches
WHERE own_uid IS NOT NULL
GROUP BY character_id, own_uid
ORDER BY matches DESC, min(recency)
