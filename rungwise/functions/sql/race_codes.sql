-- The races and their codes.
FROM (VALUES ('1', 'TERRAN'), ('2', 'PROTOSS'), ('3', 'ZERG'), ('4', 'RANDOM')) AS codes(race_code, race)
