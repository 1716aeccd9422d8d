"""JSON datasets for the dashboard, in which every value is a string or an explicit null."""

import codecs
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rungwise.functions.utc import format_iso_timestamp
from rungwise.sources.files import Folder, escape_glob


def write_dataset(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as JSON Lines. Sort order is preserved across the part files."""
    string_exprs = (
        f"{format_iso_timestamp(name) if dtype == 'timestamp' else f'string({name})'} AS {name}"
        for name, dtype in df.dtypes
    )
    df.selectExpr(*string_exprs).write.json(
        path, encoding="UTF-8", ignoreNullFields=False
    )


def _is_json_array(location: Folder, name: str) -> bool:
    """Return whether a file starts with a JSON array, ignoring any BOM and leading whitespace."""
    with closing(location.read_blocks(name, 4096)) as blocks:
        stripped_blocks = (
            block.removeprefix(codecs.BOM_UTF8).lstrip() for block in blocks
        )
        return next(filter(None, stripped_blocks), b"").startswith(b"[")


def read_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dataset and cast its columns to the types in the DDL ``schema``.

    ``path`` is a file or a folder of files, each either a JSON array or JSON Lines. An unpublished dataset is
    read as empty. Malformed JSON raises an error instead of producing rows of nulls.
    """
    fields = StructType.fromDDL(schema).fields
    location = Folder(spark, path)
    reader = spark.read.schema(", ".join(f"{field.name} STRING" for field in fields))
    files = {True: [], False: []}
    for name in (
        [""] if location.exists() and location.is_file() else location.children()
    ):
        files[_is_json_array(location, name)].append(escape_glob(location.join(name)))
    array_df, jsonl_df = (
        reader.json(paths, multiLine=is_array, mode="FAILFAST")
        for is_array, paths in files.items()
    )
    return array_df.union(jsonl_df).selectExpr(
        *(
            f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
    )
