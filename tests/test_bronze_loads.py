"""Test that bronze loads keep the right duplicate of each envelope without shuffling the envelope text."""

import gzip
import json
from pathlib import Path

import pytest

from rungwise.sources import feeds
from rungwise.sources.bronze import BronzeStore
from rungwise.sources.landing import LandingZone
from tests.comparing import sorted_rows

FOLDER = "raw/source=ladder/endpoint=teams/dt=2025-04-01"


def make_envelope_line(file_name: str, payload: int, day: int = 1) -> str:
    fields = {
        "file_path": f"{FOLDER}/{file_name}",
        "ingest_ts": f"2025-04-{day:02d}T12:00:00Z",
        "payload": payload,
    }
    return json.dumps(fields, separators=(",", ":"))


def load_bundle(spark, root: Path, bundle_name: str, *lines: str) -> BronzeStore:
    (root / FOLDER).mkdir(parents=True, exist_ok=True)
    (root / FOLDER / f"{bundle_name}.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    bronze = BronzeStore(spark, str(root / "bronze"))
    bronze.load(LandingZone(spark, str(root)))
    return bronze


@pytest.mark.parametrize("has_too_many_ids", [False, True])
def test_shuffles_envelopes_only_when_ids_exceed_broadcast_limit(
    spark, tmp_path, settings, shuffles, monkeypatch, has_too_many_ids
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if has_too_many_ids:
        monkeypatch.setattr("rungwise.sources.bronze._MAX_BROADCAST_IDS", 0)
    # Dropping the last character of a line simulates a corrupt record.
    duplicates = [
        make_envelope_line("a", 1),
        make_envelope_line("a", 1),
        make_envelope_line("b", 2),
        make_envelope_line("b", 3, day=9),
        make_envelope_line("c", 4)[:-1],
        make_envelope_line("c", 4),
    ]
    load_bundle(
        spark,
        tmp_path,
        "mostly new",
        *duplicates,
        make_envelope_line("cut", 5)[:-1],
        make_envelope_line("d", 6),
    )
    bronze = load_bundle(
        spark,
        tmp_path,
        "mostly known",
        *duplicates,
        make_envelope_line("cut", 5),
        make_envelope_line("d", 7),
        make_envelope_line("e", 8),
    )

    file_name_expr = "substring_index(file_path, '/', -1)"
    stored = bronze.table(feeds.TEAMS).selectExpr(file_name_expr, "int(payload)")
    assert sorted_rows(stored) == [("a", 1), ("b", 3), ("c", 4), ("d", 6), ("e", 8)]
    assert sorted_rows(bronze.quarantine().selectExpr(file_name_expr, "envelope")) == [
        ("cut", make_envelope_line("cut", 5)[:-1])
    ]
    assert any("envelope#" in shuffle for shuffle in shuffles) == has_too_many_ids
