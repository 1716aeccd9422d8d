"""Readers for a corpus directory: Parquet tables of ``documents``, web ``pages``, ``benchmark`` items and ``labels``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rungwise.llm.bpe import ByteTokenizer

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

# Selects the 25% of documents whose labels are held out from training and used for evaluation.
HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return ByteTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
