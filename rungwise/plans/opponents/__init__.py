"""The opponent page, computed for all players at once. Filter on ``character_id`` for a single player's page."""
