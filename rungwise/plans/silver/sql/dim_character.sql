-- Each character as of its newest snapshot, with its first and last day.
-- uses: fct_ladder_team_snapshot
SELECT DISTINCT ON (character_id)
       character_id,
       min(region) OVER (PARTITION BY character_id) AS region,
       character_name AS name,
       pro_id,
       pro_nickname,
       min(snapshot_date) OVER (PARTITION BY character_id) AS first_seen,
       snapshot_date AS last_seen
FROM fct_ladder_team_snapshot
ORDER BY snapshot_date DESC, team_id DESC NULLS LAST
