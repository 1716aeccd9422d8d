-- The last rating bounds of every hour, season, region, league and tier.
-- uses: parsed_files, league_codes
WITH bounds AS (
    SELECT file_path, ingest_ts, try_cast(params ->> 'season' AS INT) AS season_bnet_id,
           regions.key AS region, leagues.key AS league_key, tiers.key AS tier_key, tiers.value AS pair
    FROM (FROM parsed_files WHERE feed = 'ladder/tier-thresholds' AND json_type(body) = 'OBJECT'),
         json_each(body) regions, json_each(regions.value) leagues, json_each(leagues.value) tiers
    WHERE regions.type = 'OBJECT' AND leagues.type = 'OBJECT'
)
SELECT DISTINCT ON (floor(epoch(ingest_ts) / 3600), season_bnet_id, region, league_key, tier_key)
       ingest_ts AS snapshot_ts, season_bnet_id, region, league,
       try_cast(tier_key AS INT) AS tier,
       try_cast(pair ->> '$[0]' AS INT) AS mmr_min,
       try_cast(pair ->> '$[1]' AS INT) AS mmr_max
FROM bounds
LEFT JOIN league_codes ON league_code = try_cast(league_key AS INT)
ORDER BY ingest_ts DESC, file_path DESC
