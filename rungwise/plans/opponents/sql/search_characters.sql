-- The 20 best current profiles for each example term.
WITH profiles AS (
    SELECT DISTINCT ON (character_id) * FROM ladder_characters ORDER BY fetched_ts DESC
), terms AS (
    SELECT trim(unnest(['vel', ' QUA ', 'ÉL', '#12', 'r.x', ' ']), ' ') AS term
)
SELECT term,
       (row_number() OVER (PARTITION BY term ORDER BY rating_max DESC NULLS LAST, character_id))::INT AS position,
       character_id, name, battle_tag, region, rating_max, total_games_played
FROM profiles JOIN terms ON contains(lower(name), lower(term)) OR contains(lower(battle_tag), lower(term))
WHERE term != ''
QUALIFY position <= 20
