-- The points of every line with at least two on each player's chart.
-- uses: recent_opponents, main_team, daily_last_rating
WITH lines AS (
    SELECT character_id, false AS is_own, opponent_uid AS legacy_uid FROM recent_opponents
    UNION ALL
    SELECT character_id, true, main_uid FROM main_team SEMI JOIN recent_opponents USING (character_id)
)
SELECT character_id, is_own, legacy_uid, epoch_millis, rating,
       (count(*) OVER (PARTITION BY character_id, is_own, legacy_uid))::INT AS points
FROM lines JOIN daily_last_rating USING (legacy_uid)
QUALIFY points >= 2
