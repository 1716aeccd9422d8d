-- Each team's days, games, resets and last day.
-- uses: fct_ladder_team_snapshot
WITH totals AS (
    SELECT *, wins + losses AS total, lag(total) OVER (PARTITION BY team_id ORDER BY ingest_ts) AS earlier_total
    FROM fct_ladder_team_snapshot
    WHERE team_id IS NOT NULL
)
SELECT team_id, count(*) AS days, ifnull(sum(games_delta), 0)::BIGINT AS games,
       count(*) FILTER (total < earlier_total) AS resets, max(snapshot_date) AS last_date,
       last(total ORDER BY snapshot_date) AS last_total, last(games_delta ORDER BY snapshot_date) AS last_delta
FROM totals
GROUP BY team_id
