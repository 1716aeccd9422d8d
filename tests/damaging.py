"""Create a heavily corrupted copy of an archive. The corruption is synthetic and only used for testing."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rungwise.sources.archive import DELIVERY_TABLES, SCHEMAS
from tests.building import add_to_archive

# The columns that identify a row and are never null.
_IDENTITY_COLUMNS = {
    **dict.fromkeys(
        DELIVERY_TABLES, ("file_path", "source", "endpoint", "ingest_ts", "arrived_ts")
    ),
    "ladder_characters": ("character_id", "fetched_ts"),
    "ladder_matches": ("match_id", "requested_character_id", "fetched_ts"),
    "rating_histories": ("legacy_uid", "fetched_ts"),
}
_CORRUPTION_RATE = 0.015


def _corrupt_json(value, dice: random.Random):
    """Randomly drop fields and replace values with nulls, unparseable strings or quoted numbers, at any depth."""
    if dice.random() < 2 * _CORRUPTION_RATE:
        return dice.choice(
            [None, "n/a", str(value) if type(value) in (int, float) else None]
        )
    if isinstance(value, dict):
        return {
            key: _corrupt_json(item, dice)
            for key, item in value.items()
            if dice.random() > _CORRUPTION_RATE
        }
    return (
        [_corrupt_json(item, dice) for item in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_text(text: str | None, dice: random.Random) -> str | None:
    try:
        return json.dumps(
            _corrupt_json(json.loads(text), dice), indent=dice.choice([None, None, 1])
        )
    except (TypeError, ValueError):
        return text


def _inject_nulls(value, dice: random.Random):
    if dice.random() < _CORRUPTION_RATE:
        return None
    if isinstance(value, dict):
        return {key: _inject_nulls(item, dice) for key, item in value.items()}
    return (
        [_inject_nulls(item, dice) for item in value]
        if isinstance(value, list)
        else value
    )


def write_corrupted_archive(source: Path, target: Path, seed: int = 0) -> None:
    """Corrupt each table, duplicate about 10% of its rows, and write the rows to two files in random order."""
    for name in SCHEMAS:
        original = pq.read_table(source / f"{name}.parquet")
        corrupt = _corrupt_text if name in DELIVERY_TABLES else _inject_nulls
        rows = []
        for row in original.to_pylist():
            row_key = {column: row[column] for column in _IDENTITY_COLUMNS[name]}
            # Seed with the row key so that duplicates of a row are corrupted identically.
            rng = random.Random(f"{seed} {row_key}")
            corrupted = {
                column: corrupt(value, rng)
                for column, value in row.items()
                if column not in row_key
            }
            if corrupted.get("payload") and rng.random() < _CORRUPTION_RATE:
                corrupted["payload"] += rng.choice(["]", "}", " x", ",1"])
            rows += [corrupted | row_key] * (2 if rng.random() < 0.1 else 1)
        random.Random(seed).shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            add_to_archive(
                target, name, pa.Table.from_pylist(file_rows, original.schema)
            )
