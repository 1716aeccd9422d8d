import gzip
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from rungwise.sources import feeds
from rungwise.sources.archive import read_deliveries
from rungwise.sources.bronze import BronzeStore
from rungwise.sources.exports import read_dataset, write_dataset
from rungwise.sources.files import Folder
from rungwise.sources.landing import LandingZone
from rungwise.sources.scratch import ScratchTables, scratch_path
from rungwise.sources.tables import StoredTable
from tests.building import utc_timestamp, make_delivery, make_documents, noon, table
from tests.comparing import assert_same_rows, sorted_rows

TEAMS_FOLDER = "raw/source=ladder/endpoint=teams/dt=2025-04-01"


def read_landed_envelopes(root: Path) -> list[tuple[str, dict]]:
    return [
        (str(path.parent.relative_to(root)), json.loads(line))
        for path in sorted(root.glob("raw/**/*.gz"))
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def collect(root: Path, name: str, payload: str = "[]") -> Path:
    """Simulate a collector by writing one envelope to its own gzipped JSON file."""
    path = root / TEAMS_FOLDER / f"{name}.json.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    envelope = f'{{"ingest_ts":"2025-04-01T02:20:00+00:00","request_params":{{}},"extra":1,"payload":{payload}}}'
    path.write_bytes(gzip.compress(envelope.encode()))
    return path


def read_bronze_rows(bronze: BronzeStore) -> list[tuple[str, str]]:
    return sorted_rows(
        bronze.table(feeds.TEAMS).selectExpr(
            "substring_index(file_path, '/', -1)", "to_json(payload)"
        )
    )


def test_replace_partitions_preserves_other_partitions_and_earlier_versions(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), "k")
    stored_table.replace(
        table("k STRING, v INT", [("a/b", 1), ("gone", 2), ("kept", 3), (None, 4)])
    )
    stored_table.replace_partitions(
        table("k STRING, v INT", [("a/b", 5), (None, 6)]), ["a/b", "gone", None]
    )
    stored_table.append(table("k STRING, v INT", [("kept", 7)]))
    assert sorted_rows(stored_table.read()) == [
        (None, 6),
        ("a/b", 5),
        ("kept", 3),
        ("kept", 7),
    ]
    assert sorted_rows(stored_table.read([None, "a/b", "unknown"], version=1)) == [
        (None, 4),
        ("a/b", 1),
    ]
    assert stored_table.partitions_changed_since(2) == ["kept"]
    assert len(stored_table.superseded_folders()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(2))
    with pytest.raises(Exception, match="failing on purpose"):
        stored_table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('failing on purpose')) AS id"
            )
        )
    assert sorted_rows(stored_table.read()) == [(0,), (1,)]


@pytest.mark.parametrize("partitioning", [None, "k"])
def test_compaction_merges_small_files_and_is_idempotent(spark, tmp_path, partitioning):
    stored_table = StoredTable(spark, str(tmp_path), partitioning)
    rows = [(None, 1), ("a", 2)]
    for _ in range(3):
        stored_table.append(table("k STRING, v INT", rows))
    for _ in range(2):
        stored_table.compact()
        assert stored_table.expire() == [] and stored_table.version() == 4
    assert sorted_rows(stored_table.read()) == [rows[0]] * 3 + [rows[1]] * 3
    assert len(list(tmp_path.rglob("*.parquet"))) == (2 if partitioning else 1)


@pytest.mark.parametrize("partitioning", [None, "k"])
def test_compaction_does_not_shuffle_large_partitions(
    spark, tmp_path, shuffles, partitioning
):
    stored_table = StoredTable(spark, str(tmp_path), partitioning)
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 'a/b', NULL) AS k", "sha2(string(id), 256) AS v"
    )
    for _ in range(2):
        stored_table.append(df)
    shuffles.clear()
    for _ in range(2):
        stored_table.compact()
        assert stored_table.expire() == [] and stored_table.version() == 3
    assert shuffles == []
    assert sorted_rows(stored_table.read()) == sorted_rows(df.union(df))
    assert len(list(tmp_path.rglob("*.parquet"))) == (2 if partitioning else 1)


def test_large_and_small_partitions_are_compacted_in_one_commit(
    spark, tmp_path, stop_at_commit
):
    stored_table = StoredTable(spark, str(tmp_path), "k")
    df = spark.range(10_000).selectExpr(
        "if(id < 3, 'small', 'large') AS k", "sha2(string(id), 256) AS v"
    )
    for _ in range(2):
        stored_table.append(df)
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        stored_table.compact()
    assert stored_table.read().count() == 20_000
    stored_table.compact()
    assert stored_table.expire() == [] and stored_table.version() == 3
    assert [
        stored_table.read([partition]).count() for partition in ("small", "large")
    ] == [6, 19_994]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_cleanup_only_removes_folders_written_by_current_process(spark, tmp_path):
    previous_run_dir = tmp_path / "data" / "of-an-earlier-run"
    previous_run_dir.mkdir(parents=True)
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(spark.range(1))
    assert stored_table.expire() == [str(previous_run_dir)]
    assert (
        not Folder(spark, str(tmp_path)).remove_if_own("data")
        and previous_run_dir.exists()
    )


def test_scratch_tables_are_deleted_when_no_longer_needed(spark):
    with ScratchTables(spark) as scratch:
        step_dfs = [
            scratch.store(spark.range(1, numPartitions=1), "step") for _ in range(2)
        ]
        paths = [Path(df.inputFiles()[0].removeprefix("file://")) for df in step_dfs]
        scratch.keep_only(step_dfs[1])
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert scratch_path(make_fake_session("hdfs:///shared/"), "work").startswith(
        "hdfs:///shared/rungwise/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session(None), "work")


def test_landing_deduplicates_responses_into_daily_and_hourly_partitions(
    spark, tmp_path
):
    ingest_ts = utc_timestamp("2026-08-12T07:30:00.000123")
    # The third response has a synthetic malformed payload.
    responses = [
        make_delivery(feeds.ACTIVITY, None, ingest_ts) | {"request_params": "{cut off"},
        make_delivery(feeds.PATCHES, '[\n"é\\n"\r\n]', ingest_ts, season=7),
        make_delivery(feeds.PATCHES, "[1", ingest_ts),
    ]
    zone = LandingZone(spark, str(tmp_path))
    zone.land(make_documents(*responses[1:] * 2))
    zone.land(make_documents(*responses))
    zone.land(make_documents(*responses))
    assert [
        (folder, envelope["request_params"], envelope["payload"])
        for folder, envelope in read_landed_envelopes(tmp_path)
    ] == [
        ("raw/source=ladder/endpoint=activity/dt=2026-08-12/hh=07", {}, None),
        ("raw/source=ladder/endpoint=patches/dt=2026-08-12", {"season": "7"}, ["é\n"]),
    ]
    assert {
        envelope["ingest_ts"] for _, envelope in read_landed_envelopes(tmp_path)
    } == {"2026-08-12T07:30:00.000123Z"}
    assert sorted_rows(zone.rejected.read(), "payload") == [("[1",)]


def test_payload_cannot_override_envelope_ingest_ts(spark, tmp_path):
    # Synthetic malformed payload that tries to inject an envelope field.
    zone = LandingZone(spark, str(tmp_path))
    zone.land(
        make_documents(
            make_delivery(feeds.TEAMS, '[{"id":1}],"ingest_ts":"2099-01-01T00:00:00Z"')
        )
    )
    assert read_landed_envelopes(tmp_path) == [] and zone.rejected.read().count() == 1


def test_landing_splits_large_partition_and_writes_small_partition_as_one_file(
    spark, tmp_path
):
    large_deliveries = [make_delivery(feeds.TEAMS, ["x" * 500]) for _ in range(40)]
    small_deliveries = [make_delivery(feeds.PATCHES, []) for _ in range(20)]
    LandingZone(spark, str(tmp_path)).land(
        make_documents(*large_deliveries, *small_deliveries), bundle_bytes=2000
    )
    team_file_count, patch_file_count = (
        len(list(tmp_path.glob(f"raw/*/endpoint={name}/*/*.gz")))
        for name in ("teams", "patches")
    )
    assert team_file_count > 3 and patch_file_count == 1


def test_landing_does_not_commit_temporary_files_from_killed_job(spark, tmp_path):
    stale_task_dir = (
        tmp_path
        / "raw/_temporary/0/task_1_0001_m_000000"
        / TEAMS_FOLDER.removeprefix("raw/")
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-0.txt.gz").write_bytes(
        gzip.compress(b'{"payload": "never committed"}')
    )
    LandingZone(spark, str(tmp_path)).land(
        make_documents(make_delivery(feeds.TEAMS, "[]"))
    )
    assert [envelope["payload"] for _, envelope in read_landed_envelopes(tmp_path)] == [
        []
    ]


def test_accepted_payloads_round_trip_through_landing_and_bronze(
    spark, damaged_archive, tmp_path
):
    deliveries_df = read_deliveries(spark, damaged_archive).filter(
        "ingest_ts < TIMESTAMP '2025-03-05T00:00:00Z'"
    )
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    zone.land(deliveries_df)
    bronze.load(zone)
    valid_df = deliveries_df.join(zone.rejected.read(), "file_path", "left_anti")
    expected = {
        path: json.loads(payload or "null")
        for path, payload in sorted_rows(valid_df, "file_path", "payload")
    }
    assert {
        envelope["file_path"]: envelope["payload"]
        for _, envelope in read_landed_envelopes(tmp_path)
    } == expected
    bronze_dfs = (
        bronze.table(feed).selectExpr("file_path", "to_json(payload)")
        for feed in feeds.ALL_FEEDS
    )
    assert {
        path: json.loads(payload)
        for df in bronze_dfs
        for path, payload in sorted_rows(df)
    } == expected


def test_bronze_loads_each_path_once_regardless_of_mtime_or_overwrites(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    bronze.load(zone)
    assert all(bronze.table(feed).isEmpty() for feed in feeds.ALL_FEEDS)

    collect(tmp_path, "first page+1", "[1]")
    # Synthetic truncated payload.
    collect(tmp_path, "cut", "[2")
    bronze.load(zone)
    collect(tmp_path, "first page+1", "[3]")
    os.utime(collect(tmp_path, "backfill", "null"), (10**9, 10**9))
    bronze.load(zone)
    bronze.load(zone)

    assert read_bronze_rows(bronze) == [
        ("backfill.json.gz", "null"),
        ("first page+1.json.gz", "[1]"),
    ]
    assert [
        json.loads(envelope)["extra"]
        for (envelope,) in sorted_rows(bronze.table(feeds.TEAMS), "envelope")
    ] == [1, 1]
    ((path, envelope),) = sorted_rows(bronze.quarantine(), "file_path", "envelope")
    assert path == f"{TEAMS_FOLDER}/cut.json.gz" and envelope.endswith('"payload":[2}')


def test_bronze_keeps_zstd_compression_after_compaction(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    for name in ("a", "b"):
        collect(tmp_path, name)
        bronze.load(zone)
    bronze.store.compact()
    files = tmp_path.glob("bronze/data/*/*/*.parquet")
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    ] == ["ZSTD"] * 3


def test_bronze_reads_multiline_envelopes(spark, tmp_path):
    collect(tmp_path, "pretty", "[\n1\n]")
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    bronze.load(LandingZone(spark, str(tmp_path)))
    assert read_bronze_rows(bronze) == [("pretty.json.gz", "[1]")]


def test_bronze_loads_or_quarantines_every_file(spark, tmp_path):
    valid_bytes = collect(tmp_path, "good [1] {a,b} 100%", "[1]").read_bytes()
    collect(tmp_path, "pretty", "[\n2\n]")
    # Synthetic corrupt files.
    corrupt_files = {
        "cut off": valid_bytes[:-12],
        "empty": gzip.compress(b""),
        "no bytes": b"",
        "not packed": b"plain text",
        "two": gzip.compress(
            gzip.decompress(valid_bytes) + b"\n" + gzip.decompress(valid_bytes)
        ),
    }
    for name, content in corrupt_files.items():
        collect(tmp_path, name).write_bytes(content)
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    for _ in range(2):
        bronze.load(zone, files_per_batch=4)

    assert read_bronze_rows(bronze) == [
        ("good [1] {a,b} 100%.json.gz", "[1]"),
        ("pretty.json.gz", "[2]"),
    ]
    quarantined = sorted_rows(bronze.quarantine(), "file_path", "endpoint", "envelope")
    assert [row[:2] for row in quarantined] == [
        (f"{TEAMS_FOLDER}/{name}.json.gz", "teams") for name in corrupt_files
    ]
    assert quarantined[-1][2] == gzip.decompress(corrupt_files["two"]).decode()
    assert bronze.opened.version() == 2


def test_unreadable_file_is_retried_and_leaves_quarantine_once_valid(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    collect(tmp_path, "good", "[1]")
    # Simulate three truncated uploads. Two are completed later, one of them with invalid JSON.
    for name in ("finished", "invalid", "lost"):
        path = collect(tmp_path, name, "[2]")
        path.write_bytes(path.read_bytes()[:-12])
    bronze.load(zone)
    collect(tmp_path, "finished", "[2]")
    collect(tmp_path, "invalid", "[2")
    version_before = bronze.store.version()
    for _ in range(2):
        bronze.load(zone)

    assert read_bronze_rows(bronze) == [
        ("finished.json.gz", "[2]"),
        ("good.json.gz", "[1]"),
    ]
    quarantined = [
        (path, envelope is None)
        for path, envelope in sorted_rows(bronze.quarantine(), "file_path", "envelope")
    ]
    assert quarantined == [
        (f"{TEAMS_FOLDER}/invalid.json.gz", False),
        (f"{TEAMS_FOLDER}/lost.json.gz", True),
    ]
    assert bronze.store.version() == version_before + 1


def test_single_day_load_reads_only_its_weekly_partition(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    zone.land(
        make_documents(
            *(make_delivery(feeds.TEAMS, [], noon(offset)) for offset in (0, 7, 14))
        )
    )
    bronze.load(zone)
    for path in tmp_path.glob("bronze/data/*/*/*.parquet"):
        if path.parent.name != "part=ladder.teams.2025-04-14":
            path.write_bytes(b"spoilt for the test, so that opening it would fail")
    zone.land(make_documents(make_delivery(feeds.TEAMS, [], noon(15))))
    bronze.load(zone)
    assert bronze.store.read(["ladder.teams.2025-04-14"]).count() == 2


@pytest.mark.parametrize("has_committed", [False, True])
def test_bronze_resumes_after_interruption(spark, tmp_path, monkeypatch, has_committed):
    original_append = StoredTable.append

    def interrupt_append(*args):
        if has_committed:
            original_append(*args)
        raise InterruptedError("stopped on purpose")

    collect(tmp_path, "a")
    zone = LandingZone(spark, str(tmp_path))
    bronze = BronzeStore(spark, str(tmp_path / "bronze"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", interrupt_append)
        bronze.load(zone)
    collect(tmp_path, "b")
    bronze.load(zone)
    assert read_bronze_rows(bronze) == [("a.json.gz", "[]"), ("b.json.gz", "[]")]


def test_exports_serialize_values_as_strings_and_round_trip(spark, tmp_path):
    schema = "n BIGINT, x DOUBLE, flag BOOLEAN, moment TIMESTAMP, note STRING"
    edge_case_row = (
        2**62 + 1,
        1 / 3,
        True,
        utc_timestamp("2025-03-26T01:00"),
        ' "é", 8.10 ',
    )
    df = table(schema, [edge_case_row, (None, 1e-9, False, None, "")])
    write_dataset(df, str(tmp_path / "lines"))
    records = [
        json.loads(line)
        for path in sorted(tmp_path.glob("lines/*.json"))
        for line in path.open("rb")
    ]
    assert records[0]["moment"] == "2025-03-26T01:00:00Z"
    assert records[1] == {
        "n": None,
        "x": "1.0E-9",
        "flag": "false",
        "moment": None,
        "note": "",
    }

    (tmp_path / "array.json").write_text(
        "\n " + json.dumps(records, indent=2), encoding="utf-8-sig"
    )
    for layout in ("lines", "array.json"):
        assert sorted_rows(
            read_dataset(spark, str(tmp_path / layout), schema)
        ) == sorted_rows(df)
    assert_same_rows(
        read_dataset(spark, str(tmp_path / "missing"), schema), df.limit(0)
    )


def test_read_dataset_handles_mixed_json_lines_and_array_files(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": "1"}\n{"n": "2"}\n')
    (tmp_path / "b.json").write_text(" " * 100_000 + '[\n{"n": "3"},\n{"n": "4"}\n]')
    (tmp_path / "c.json").write_text("")
    assert sorted_rows(read_dataset(spark, str(tmp_path), "n INT")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
