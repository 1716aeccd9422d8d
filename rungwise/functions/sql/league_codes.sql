-- The leagues and their codes.
FROM (VALUES (0, 'BRONZE'), (1, 'SILVER'), (2, 'GOLD'), (3, 'PLATINUM'), (4, 'DIAMOND'), (5, 'MASTER'),
             (6, 'GRANDMASTER')) AS codes(league_code, league)
