"""Silver layer: typed tables deduplicated to the latest ingested record per key."""
