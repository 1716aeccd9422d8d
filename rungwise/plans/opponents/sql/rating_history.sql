-- The last 90 days of points of every team on some page.
-- uses: rating_points, recent_opponents, main_team
SELECT legacy_uid, position, to_timestamp(epoch_second) AS point_ts, rating
FROM rating_points
WHERE age_days <= 90
  AND legacy_uid IN (SELECT opponent_uid FROM recent_opponents UNION SELECT main_uid FROM main_team)
