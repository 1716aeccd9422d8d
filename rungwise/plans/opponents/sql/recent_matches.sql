-- Each character's newest 100 ranked matches.
-- uses: ranked_matches
WITH seats AS (
    SELECT match_id, match_ts, len(participants)::INT AS participant_count,
           unnest(participants) AS own, generate_subscripts(participants, 1) AS seat
    FROM ranked_matches
), first_seats AS (
    SELECT DISTINCT ON (match_id, own.character_id) * FROM seats WHERE own.character_id IS NOT NULL ORDER BY seat
)
SELECT own.character_id AS character_id, match_id,
       (row_number() OVER (PARTITION BY own.character_id ORDER BY match_ts DESC NULLS LAST, match_id DESC))::INT
           AS recency,
       match_ts, participant_count, own.decision AS decision, own.team.legacy_uid AS own_uid
FROM first_seats
QUALIFY recency <= 100
