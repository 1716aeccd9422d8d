-- Connected components of the match graph: the least id spreads until no label falls any more.
-- uses: ranked_sides
WITH RECURSIVE links AS (
    SELECT DISTINCT own.character_id AS character_id, other.character_id AS neighbour
    FROM ranked_sides
    WHERE own.character_id != other.character_id
), pools(character_id, pool_id) USING KEY (character_id) AS (
    SELECT DISTINCT character_id, character_id FROM links
    UNION ALL
    SELECT links.character_id, min(lowered.pool_id)
    FROM pools lowered
    JOIN links ON links.neighbour = lowered.character_id
    JOIN recurring.pools known ON known.character_id = links.character_id
    WHERE lowered.pool_id < known.pool_id
    GROUP BY links.character_id
)
SELECT character_id, pool_id, count(*) OVER (PARTITION BY pool_id) AS pool_size, opponents
FROM pools NATURAL JOIN (SELECT character_id, count(*) AS opponents FROM links GROUP BY character_id)
