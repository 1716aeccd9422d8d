"""Parse raw JSON into typed columns.

*Documents* are rows of ``file_path``, ``source``, ``endpoint``, ``ingest_ts``, ``request_params`` and
JSON text: just the ``payload`` in the archive, or the full ``envelope`` in the bronze layer.

Decoding never fails. A payload that is missing, truncated or of the wrong JSON type becomes null. A single
value that does not match its declared type becomes null and leaves the rest of its record intact.
Quoted numbers are parsed as numbers.
"""

from pyspark.sql import DataFrame

from rungwise.functions.json_text import typed_value, replace_numeric_types
from rungwise.functions.syntax import with_pushdown_barrier
from rungwise.sources.feeds import Feed

# Ordering columns for deduplication: the record with the greatest values is the latest.
RECORD_VERSION = ("ingest_ts", "file_path", "position")


def decode(documents: DataFrame, feed: Feed) -> DataFrame:
    """Parse the documents of ``feed`` into ``ingest_ts``, ``file_path``, typed ``payload`` and typed ``params``."""
    if "envelope" in documents.columns:
        payload = (
            typed_value("envelope", f"STRUCT<payload: {feed.payload}>") + ".payload"
        )
    else:
        payload = typed_value("payload", feed.payload)
    columns = ["ingest_ts", "file_path", f"{with_pushdown_barrier(payload)} AS payload"]
    if feed.params:
        params = f"from_json(request_params, '{replace_numeric_types('STRING', feed.params)}')"
        columns.append(f"try_cast({params} AS {feed.params}) AS params")
    return documents.filter(
        f"source = '{feed.source}' AND endpoint = '{feed.endpoint}'"
    ).selectExpr(*columns)


def explode_records(decoded_df: DataFrame, array_expr: str = "payload") -> DataFrame:
    """Explode ``array_expr`` into one row per element, adding ``record`` and its zero-based ``position``."""
    return decoded_df.selectExpr("*", f"posexplode({array_expr}) AS (position, record)")


def records(documents: DataFrame, feed: Feed, array_expr: str = "payload") -> DataFrame:
    """Return all records of ``feed``, including superseded versions."""
    return explode_records(decode(documents, feed), array_expr)
