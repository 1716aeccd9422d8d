"""Publish the dashboard datasets.

    OUT/releases/RELEASE_ID/DATASET/part-*.json
    OUT/meta.json

``meta.json`` is a manifest of the generation time and the current release's files, which a static page
cannot list by itself. It is written last, so readers switch atomically between complete releases.
"""

import json
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import quoted
from rungwise.functions.utc import as_utc
from rungwise.jobs.concurrency import run_concurrently
from rungwise.plans.serving import datasets
from rungwise.sources.exports import read_dataset, write_dataset
from rungwise.sources.files import Folder

_META_FILE = "meta.json"
# Maps each dataset to its source gold table and transform.
_DATASETS = {
    "profile": ("balance_profile", datasets.serve_profile),
    "game_length": ("balance_by_game_length", datasets.serve_game_length),
    "season_delta": ("balance_season_delta", datasets.serve_season_delta),
    "patch_event": (
        "patch_event_study",
        lambda df: datasets.serve_patch_event(df).orderBy(
            "release_ts", "version", "matchup"
        ),
    ),
}


def publish_dashboard(
    spark: SparkSession,
    gold_tables: Mapping[str, DataFrame],
    out: str,
    generated_at: datetime,
) -> None:
    """Publish a new release of the datasets to ``out``. ``gold_tables`` maps table names to DataFrames."""
    site_dir = Folder(spark, out)
    release = site_dir.new_name("releases/")

    def export_dataset(name: str) -> None:
        table_name, transform = _DATASETS[name]
        write_dataset(
            transform(gold_tables[table_name]), site_dir.join(f"{release}/{name}")
        )

    run_concurrently(spark, [partial(export_dataset, name) for name in _DATASETS])
    meta = {
        "generated_at": f"{as_utc(generated_at):%Y-%m-%dT%H:%M:%SZ}",
        "release": release,
        "files": {name: site_dir.children(f"{release}/{name}") for name in _DATASETS},
    }
    site_dir.publish_text(_META_FILE, json.dumps(meta, indent=2), replace=True)


def _read_meta(site_dir: Folder) -> dict:
    return (
        json.loads(site_dir.read_bytes(_META_FILE))
        if site_dir.exists(_META_FILE)
        else {}
    )


def expire_releases(spark: SparkSession, out: str) -> list[str]:
    """Delete superseded releases written by this process and return the paths of the rest for a retention job."""
    site_dir = Folder(spark, out)
    superseded = {f"releases/{name}" for name in site_dir.children("releases")} - {
        _read_meta(site_dir).get("release")
    }
    return [
        site_dir.join(name)
        for name in sorted(superseded)
        if not site_dir.remove_if_own(name)
    ]


def count_rows_and_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and the total ``null_values`` across all columns."""
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.selectExpr("count(*) AS row_count", f"{null_count_expr} AS null_values")


class Dashboard:
    """Reader pinned to the release current at ``out`` on construction. Datasets are empty before the first release."""

    def __init__(self, spark: SparkSession, out: str):
        self._spark = spark
        site_dir = Folder(spark, out)
        meta = _read_meta(site_dir)
        self.generated_at: str | None = meta.get("generated_at")
        # Sites exported by other tools have one file per dataset instead of release directories.
        path_template = f"{meta['release']}/{{}}" if "release" in meta else "{}.json"
        self._paths = {
            name: site_dir.join(path_template.format(name)) for name in _DATASETS
        }

    def dataset(self, name: str) -> DataFrame:
        return read_dataset(self._spark, self._paths[name], datasets.SCHEMAS[name])

    def inventory(self) -> DataFrame:
        """Return the row count, null count and generation time of each dataset."""
        generated_at_expr = (
            quoted(self.generated_at) if self.generated_at else "string(NULL)"
        )

        def summarize_dataset(name: str) -> DataFrame:
            return count_rows_and_nulls(self.dataset(name)).selectExpr(
                f"'{name}' AS dataset", "*", f"{generated_at_expr} generated_at"
            )

        return reduce(DataFrame.union, map(summarize_dataset, _DATASETS))
