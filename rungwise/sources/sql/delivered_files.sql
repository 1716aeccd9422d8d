-- Every delivered file of every feed, once.
FROM raw_calendar
UNION FROM raw_stats
UNION FROM raw_official
UNION FROM raw_teams
UNION FROM raw_balance_reports
UNION FROM raw_pro_matches
UNION FROM raw_pro_ratings
