-- Each team's last listing of every day, with the games played since its previous one.
-- uses: team_listings
WITH daily AS (
    SELECT DISTINCT ON (team_id, snapshot_date) * EXCLUDE (file_path, place)
    FROM team_listings
    ORDER BY ingest_ts DESC, file_path DESC, place DESC
), counted AS (
    SELECT *, lag(wins + losses) OVER (PARTITION BY team_id ORDER BY ingest_ts) AS earlier_total FROM daily
)
SELECT * EXCLUDE (earlier_total),
       wins + losses - if(earlier_total <= wins + losses, earlier_total, 0) AS games_delta
FROM counted
