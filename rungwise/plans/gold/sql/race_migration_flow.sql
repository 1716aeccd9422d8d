-- Characters by their most played race before and after each version's regional releases.
-- uses: patch_releases, fct_ladder_team_snapshot
WITH played AS (
    SELECT version, region, character_id, race,
           snapshot_date >= timezone('UTC', release_ts)::DATE AS is_post, sum(games_delta) AS games
    FROM fct_ladder_team_snapshot JOIN patch_releases USING (region)
    WHERE games_delta > 0 AND race IS NOT NULL
      AND snapshot_date - timezone('UTC', release_ts)::DATE BETWEEN -28 AND 27
    GROUP BY version, region, character_id, race, is_post
), moves AS (
    SELECT version, region,
           ifnull(last(race ORDER BY games, race) FILTER (NOT is_post), 'NEW') AS race_from,
           ifnull(last(race ORDER BY games, race) FILTER (is_post), 'CHURN') AS race_to
    FROM played
    GROUP BY version, region, character_id
)
SELECT *, count(*) AS character_count FROM moves GROUP BY version, region, race_from, race_to
