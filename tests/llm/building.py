"""Builders for small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rungwise import duckdb_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï çödé\u00a0ΣΑΣ İ 漢字 🙂 e\u0301 \x00 \x1f\u2028end",
    "a a a a a a a a\na a a a a a a a\n\n\na a a a a a a a\r\n",
    "${x} `q` 'it''s' \\n 100% <b>#*$&|</b>",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words of lowercase letters, without digits or punctuation."""
    rng = Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "w" + word_id.translate(str.maketrans("0123456789", "aeioubcdfg"))
        for word_id in word_ids
    )


def make_documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).coalesce(2)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    table = df.toArrow().sort_by(df.columns[0])
    values = [table[column].to_pylist() for column in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def read_column(data_dir: Path, table_name: str, column: str) -> list:
    """Read one column of an input table, sorted by the table's first column."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()


def run_reference_sql(name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(duckdb_sql.statement(name)).to_arrow_table()
