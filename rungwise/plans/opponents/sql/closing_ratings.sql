-- Each team's last point of every day.
-- uses: rating_points
SELECT DISTINCT ON (legacy_uid, epoch_day)
       legacy_uid, floor(epoch_second / 86400)::INT AS epoch_day, epoch_second * 1000 AS epoch_millis,
       rating, age_days
FROM rating_points
WHERE age_days <= 90
ORDER BY epoch_second DESC, position DESC
