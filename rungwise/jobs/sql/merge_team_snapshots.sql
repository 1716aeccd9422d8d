-- The difference, by day, between the snapshots of the early files and those of all files.
-- uses: team_listings, fct_ladder_team_snapshot
WITH early_days AS (
    SELECT DISTINCT ON (team_id, snapshot_date) * EXCLUDE (file_path, place)
    FROM team_listings
    WHERE file_path IN (SELECT file_path FROM raw_teams WHERE arrived_ts < TIMESTAMPTZ '2025-05-09 12:00:00+00')
    ORDER BY ingest_ts DESC, file_path DESC, place DESC
), early AS (
    SELECT * EXCLUDE (earlier_total),
           wins + losses - if(earlier_total <= wins + losses, earlier_total, 0) AS games_delta
    FROM (SELECT *, lag(wins + losses) OVER (PARTITION BY team_id ORDER BY ingest_ts) AS earlier_total
          FROM early_days)
)
SELECT merged.snapshot_date,
       count(*) - count(early.snapshot_date) AS inserted,
       count(early.snapshot_date) FILTER (early IS DISTINCT FROM merged) AS updated,
       count(*) FILTER (early IS NOT DISTINCT FROM merged) AS unchanged,
       sum(merged.games_delta)::BIGINT AS games
FROM fct_ladder_team_snapshot merged
LEFT JOIN early ON early.snapshot_date = merged.snapshot_date AND early.team_id IS NOT DISTINCT FROM merged.team_id
GROUP BY merged.snapshot_date
