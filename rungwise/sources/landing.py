"""Landing zone: collected responses stored as gzipped JSON envelopes, partitioned by feed and time.

    ROOT/raw/source=SOURCE/endpoint=ENDPOINT/dt=YYYY-MM-DD[/hh=HH]/NAME.gz

An envelope is a JSON object with ``ingest_ts``, ``request_params`` and ``payload``. A collector writes one per
file, possibly over multiple lines, identified by the file's path. Spark writes *bundles* with one envelope per line;
each of those starts with an extra ``file_path`` field that identifies it.
"""

import secrets
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rungwise.functions.json_text import is_broken
from rungwise.functions.syntax import to_columns, is_in, struct_of
from rungwise.functions.utc import (
    hour_label,
    format_iso_timestamp,
    parse_iso_timestamp,
    utc_date,
)
from rungwise.operators.joins import null_safe_join
from rungwise.operators.ranking import latest_per_key
from rungwise.sources.feeds import ALL_FEEDS
from rungwise.sources.files import Folder, escape_glob
from rungwise.sources.scratch import materialized
from rungwise.sources.tables import StoredTable

_IS_HOURLY = is_in("endpoint", [feed.endpoint for feed in ALL_FEEDS if feed.hourly])
_DAILY_PARTITION_COLUMNS = ("source", "endpoint", "dt")
_FOLDERS_PER_LISTING = 2000

# Target bundle size. Each file is read whole, so that a corrupt one can be quarantined as a unit.
BUNDLE_BYTES = 16 * 1024 * 1024


def envelope_expr() -> str:
    """Build SQL that serializes a response as one line. The payload is embedded as is, so validate it first."""
    params = "coalesce(from_json(request_params, 'MAP<STRING, STRING>'), map())"
    fields = [
        "file_path",
        f"{format_iso_timestamp('ingest_ts', microseconds=True)} AS ingest_ts",
        f"{params} AS request_params",
    ]
    json_prefix = (
        f"""regexp_replace(to_json({struct_of(fields)}), '[}}]$', ',"payload":')"""
    )
    # Replace line breaks with tabs: both are whitespace between JSON values, and both are invalid inside a string.
    payload_line = r"if(contains(payload, '\n') OR contains(payload, '\r'), translate(payload, '\n\r', '\t\t'), payload)"
    return f"concat({json_prefix}, coalesce({payload_line}, 'null'), '}}')"


def _with_landing_metadata(files: DataFrame, uri_col: str) -> DataFrame:
    """Add each file's relative path (``landed_as``) and the ``source``, ``endpoint`` and ``folder`` parsed from it."""
    return files.selectExpr(
        "*",
        f"regexp_extract(url_decode(replace({uri_col}, '+', '%2B')), '(?s).*/(raw/.*)') AS landed_as",
        "regexp_extract(landed_as, '/source=([^/]*)/') AS source",
        "regexp_extract(landed_as, '/endpoint=([^/]*)/') AS endpoint",
        "regexp_replace(landed_as, '/[^/]*$', '') AS folder",
    )


def _split_envelopes(text_df: DataFrame) -> DataFrame:
    """Split file contents into one row per ``envelope``, with the ``file_path`` that identifies it.

    A bundled envelope's path is extracted from the start of its text, so it is available even if the rest is corrupt.
    """
    lines = r"""split(rtrim('\n', value), r'\n(?=\{"file_path":")')"""
    envelope_array = (
        f"""if(startswith(value, '{{"file_path":"'), {lines}, array(value))"""
    )
    file_path_field = (
        r"""regexp_extract(envelope, r'^\{"file_path":"(?:[^"\\]++|\\.)*+"', 0)"""
    )
    return (
        _with_landing_metadata(text_df, "_metadata.file_path")
        .selectExpr("* EXCEPT (value)", f"explode({envelope_array}) AS envelope")
        .selectExpr(
            f"coalesce(get_json_object(concat({file_path_field}, '}}'), '$.file_path'), landed_as) AS file_path",
            "*",
        )
    )


class LandingZone:
    """The landed files under ``root``, and the ``rejected`` table of responses that failed validation."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self.rejected = StoredTable(spark, self._root.join("rejected"))

    def is_empty(self) -> bool:
        return not self._root.children("raw")

    def _texts(self, patterns: Sequence[str]) -> DataFrame:
        """Read each file's full text as one row, skipping files that cannot be decompressed."""
        reader = self._spark.read.schema("value STRING").option(
            "ignoreCorruptFiles", True
        )
        # Daily and hourly folders differ in depth, which Spark's partition discovery would reject.
        return reader.text(list(patterns), wholetext=True, recursiveFileLookup=True)

    def scan(self, *patterns: str) -> DataFrame:
        """Read envelopes from the folders matching any of ``patterns`` (default: all), skipping unreadable files."""
        paths = [
            self._root.join(pattern)
            for pattern in patterns or ["raw"]
            if self._root.has_match(pattern)
        ]
        return _split_envelopes(self._texts(paths))

    def listings(self) -> Iterator[list[str]]:
        """Yield the URIs of all landed files, including empty ones, in bounded batches of daily folders."""
        names = ["raw"]
        for prefix in ("source=", "endpoint=", ""):
            names = [
                f"{name}/{child}"
                for name in names
                for child in self._root.children(name)
                if child.startswith(prefix)
            ]
        for start in range(0, len(names), _FOLDERS_PER_LISTING):
            folders = [
                escape_glob(self._root.join(name))
                for name in names[start : start + _FOLDERS_PER_LISTING]
            ]
            yield sorted(self._texts(folders).inputFiles())

    def described(self, uris: Sequence[str]) -> DataFrame:
        """Return one row of path metadata per URI, without opening the files."""
        return _with_landing_metadata(
            self._spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())})),
            "uri",
        )

    def read(self, uris: Sequence[str]) -> DataFrame:
        """Read the envelopes in the given files. Files that are empty or cannot be decompressed produce no rows."""
        return _split_envelopes(
            self._texts([escape_glob(unquote(uri)) for uri in uris])
        )

    def land(self, responses: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> None:
        """Write the responses that have not landed yet. Those with invalid JSON are appended to ``rejected``."""
        columns = [
            "file_path",
            "source",
            "endpoint",
            "ingest_ts",
            "request_params",
            "payload",
        ]
        dated_df = responses.selectExpr(*columns, f"{utc_date('ingest_ts')} AS dt")
        new_df = latest_per_key(dated_df, ["file_path"], ["ingest_ts"])
        for existing_df in self._known_paths(dated_df):
            new_df = null_safe_join(
                new_df, existing_df.select("file_path"), ["file_path"], "left_anti"
            )
        validation_exprs = [
            f"{is_broken('payload')} AS is_broken",
            "octet_length(payload) AS size",
        ]
        with materialized(
            new_df.selectExpr("*", *validation_exprs), "responses"
        ) as validated_df:
            self.rejected.append(validated_df.filter("is_broken").select(*columns))
            self._write(validated_df.filter("NOT is_broken"), bundle_bytes)

    def _write(self, responses: DataFrame, bundle_bytes: int) -> None:
        """Write one file per small partition and shard large ones, since gzip files are not splittable."""
        # Small enough to broadcast: one row per feed and day.
        shard_counts = responses.groupBy(*_DAILY_PARTITION_COLUMNS).agg(
            *to_columns(f"sum(size) div {bundle_bytes} + 1 AS shards")
        )
        # Even a small partition needs its own file, so set the task count rather than let AQE coalesce by size.
        total_bytes = responses.selectExpr("coalesce(sum(size), 0)").first()[0]
        num_tasks = (
            total_bytes // bundle_bytes + self._spark.sparkContext.defaultParallelism
        )
        lines = null_safe_join(
            responses, F.broadcast(shard_counts), _DAILY_PARTITION_COLUMNS
        ).selectExpr(
            *_DAILY_PARTITION_COLUMNS,
            f"{hour_label('ingest_ts')} AS hh",
            "pmod(hash(file_path), shards) AS shard",
            f"{envelope_expr()} AS line",
        )
        for predicate, partition_cols in (
            (f"NOT {_IS_HOURLY}", _DAILY_PARTITION_COLUMNS),
            (_IS_HOURLY, (*_DAILY_PARTITION_COLUMNS, "hh")),
        ):
            sharded_df = (
                lines.filter(predicate)
                .repartition(num_tasks, *partition_cols, "shard")
                .select(*partition_cols, "line")
            )
            writer = sharded_df.write.mode("append").partitionBy(*partition_cols)
            # With the default attempt id, this write would also commit the leftover output of a killed job.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
            writer.text(self._root.join("raw"), compression="gzip")

    def _known_paths(self, dated_df: DataFrame) -> list[DataFrame]:
        """Return the data to deduplicate against: rejected responses and the matching daily partitions."""
        existing_dfs = [self.rejected.read()] if self.rejected.exists() else []
        if not self.is_empty():
            dates = "array_join(collect_set(string(dt)), ',')"
            pattern = f"format_string('raw/source=%s/endpoint=%s/dt={{%s}}', source, endpoint, {dates})"
            feed_patterns = (
                dated_df.groupBy("source", "endpoint")
                .agg(*to_columns(f"{pattern} AS pattern"))
                .collect()
            )
            if feed_patterns:
                existing_dfs.append(self.scan(*(row.pattern for row in feed_patterns)))
        return existing_dfs


def folder_inventory(envelopes: DataFrame) -> DataFrame:
    """Return the envelope counts and ingest time range for each landing folder."""
    header = (
        "from_json(envelope, 'ingest_ts STRING, request_params MAP<STRING, STRING>')"
    )
    return (
        envelopes.selectExpr("folder", f"inline(array({header}))")
        .groupBy("folder")
        .agg(
            *to_columns(
                "count(*) AS documents",
                "count_if(cardinality(request_params) = 0) AS without_params",
                f"min({parse_iso_timestamp('ingest_ts')}) AS first_ingest_ts",
                f"max({parse_iso_timestamp('ingest_ts')}) AS last_ingest_ts",
            )
        )
    )
