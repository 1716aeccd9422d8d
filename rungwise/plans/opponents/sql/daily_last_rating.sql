-- The closing ratings of the last 30 days.
-- uses: closing_ratings
SELECT * EXCLUDE (age_days) FROM closing_ratings WHERE age_days <= 30
