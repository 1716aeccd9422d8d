-- The streamed columns of the team snapshots.
-- uses: fct_ladder_team_snapshot
SELECT team_id, snapshot_date, ingest_ts, character_id, league, race, rating, wins, losses
FROM fct_ladder_team_snapshot
