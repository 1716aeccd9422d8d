-- The difference between the pro matches of the early files and those of all files.
-- uses: pro_match_copies
WITH states AS (
    SELECT *, unnest(if(arrived_ts < TIMESTAMPTZ '2025-05-10 00:00:00+00', ['early', 'all'], ['all'])) AS files
    FROM pro_match_copies NATURAL JOIN (SELECT DISTINCT file_path, arrived_ts FROM raw_pro_matches)
), stored AS (
    FROM (SELECT DISTINCT ON (files, match_id) * FROM states ORDER BY ingest_ts DESC, file_path DESC, place DESC)
    WHERE race_a SIMILAR TO '[TPZ]' AND race_b SIMILAR TO '[TPZ]'
)
SELECT match_id,
       CASE WHEN count(*) = 2 THEN 'update' WHEN min(files) = 'all' THEN 'insert' ELSE 'delete' END AS action,
       max(match_date) FILTER (files = 'all') AS match_date,
       max(score_a) FILTER (files = 'all') AS score_a,
       max(score_b) FILTER (files = 'all') AS score_b
FROM stored
GROUP BY match_id
HAVING count(*) = count(DISTINCT (stored.match_date, period_uri, player_a, player_b, race_a, race_b,
                                  stored.score_a, stored.score_b, offline))
