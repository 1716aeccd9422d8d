-- Each character's runs of observed days with one name and pro link.
-- uses: fct_ladder_team_snapshot
WITH days AS (
    SELECT DISTINCT ON (character_id, snapshot_date)
           character_id, snapshot_date, character_name AS name, pro_id, pro_nickname
    FROM fct_ladder_team_snapshot
    WHERE character_id IS NOT NULL
    ORDER BY team_id DESC NULLS LAST
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY character_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY character_id, name, pro_id, pro_nickname ORDER BY snapshot_date) AS island
    FROM days
), runs AS (
    SELECT character_id, name, pro_id, pro_nickname, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen
    FROM islands
    GROUP BY character_id, name, pro_id, pro_nickname, island
)
SELECT character_id, (row_number() OVER in_order)::INT AS version_no, name, pro_id, pro_nickname,
       valid_from, lead(valid_from) OVER in_order AS valid_to, last_seen
FROM runs
WINDOW in_order AS (PARTITION BY character_id ORDER BY valid_from)
