-- The rows and null values of each published dataset.
-- uses: serve_profile, serve_game_length, serve_season_delta, serve_patch_event
WITH published AS (
    SELECT 'profile' AS dataset, to_json(served) AS object FROM serve_profile served
    UNION ALL SELECT 'game_length', to_json(served) FROM serve_game_length served
    UNION ALL SELECT 'season_delta', to_json(served) FROM serve_season_delta served
    UNION ALL SELECT 'patch_event', to_json(served) FROM serve_patch_event served
)
SELECT dataset, count(object) AS row_count,
       ifnull(sum(len(json_keys(object)) - list_count(object ->> '$.*')), 0)::BIGINT AS null_values,
       '2025-07-01T00:00:00Z' AS generated_at
FROM (SELECT unnest(['profile', 'game_length', 'season_delta', 'patch_event']) AS dataset)
LEFT JOIN published USING (dataset)
GROUP BY dataset
