"""Track schema drift by profiling each feed's fields and types, including fields that no table reads."""

import json
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.json_text import is_broken
from rungwise.functions.syntax import to_columns
from rungwise.functions.utc import utc_date
from rungwise.operators.ranking import latest_per_key

# Pickle the UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNTS_TYPE = (
    "ARRAY<STRUCT<json_path: STRING, json_type: STRING, occurrences: BIGINT>>"
)


def _count_json_paths(payload: object) -> list[tuple[str, str, int]]:
    """Count a parsed payload's values by JSON path and type. Values that share a path are traversed as a batch."""
    counts = defaultdict(int)
    stack = [("$", [payload])]
    while stack:
        path, values = stack.pop()
        value_types = list(map(type, values))
        for value_type in set(value_types):
            counts[path, _JSON_TYPES[value_type]] += value_types.count(value_type)
            if value_type is list:
                stack.append(
                    (
                        f"{path}[]",
                        [
                            item
                            for value in values
                            if type(value) is list
                            for item in value
                        ],
                    )
                )
            elif value_type is dict:
                values_by_key = defaultdict(list)
                for value in values:
                    if type(value) is dict:
                        for key, item in value.items():
                            values_by_key[
                                "*" if key.isdigit() and key.isascii() else key
                            ].append(item)
                # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
                stack += [
                    (f"{path}.{key.encode(errors='replace').decode()}", children)
                    for key, children in values_by_key.items()
                ]
    return [(path, json_type, count) for (path, json_type), count in counts.items()]


def _count_json_paths_batch(payloads: pa.Array) -> pa.Array:
    """Count paths in a batch of valid JSON byte strings. Numbers are not converted, as only their type matters."""
    parse = json.JSONDecoder(parse_int=len, parse_float=len).decode
    count_type = pa.struct(
        [
            ("json_path", pa.string()),
            ("json_type", pa.string()),
            ("occurrences", pa.int64()),
        ]
    )
    return pa.array(
        [
            _count_json_paths(parse(payload.as_py().decode(errors="replace")))
            for payload in payloads
        ],
        pa.list_(count_type),
    )


def feed_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Return value counts, file counts and first and last seen dates per feed, JSON path and JSON type.

    In paths, ``[]`` denotes any array element and ``.*`` any all-digit key. Invalid JSON is skipped and files are
    deduplicated by path. If an object has duplicate keys, only the last value is counted.

    Payloads are reduced to counts on the map side, so neither the raw text nor individual values are shuffled.
    """
    valid_deliveries = deliveries.filter(
        f"payload IS NOT NULL AND NOT {is_broken('payload')}"
    )
    with_counts = valid_deliveries.withColumn(
        "counts",
        F.arrow_udf(_count_json_paths_batch, _PATH_COUNTS_TYPE)(
            F.col("payload").cast("binary")
        ),
    )
    return (
        latest_per_key(with_counts, ["file_path"], ["ingest_ts"])
        .selectExpr(
            "source",
            "endpoint",
            "file_path",
            f"{utc_date('ingest_ts')} AS day",
            "inline(counts)",
        )
        .groupBy("source", "endpoint", "json_path", "json_type")
        .agg(
            *to_columns(
                "sum(occurrences) AS occurrences",
                "count(file_path) AS files",
                "min(day) AS first_seen",
                "max(day) AS last_seen",
            )
        )
    )
