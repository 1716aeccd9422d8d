"""Five-stage pipeline that turns raw documents into training tokens.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.
All stages but the last preserve the schema of ``docs``, including extra columns. No stage drops a document because its
text is null or empty or another column is null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rungwise.llm.bpe import encode_texts
from rungwise.llm.corpus import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_default_tokenizer,
    read_training_labels,
)
from rungwise.llm.decontamination import flag_contamination
from rungwise.llm.jaccard import drop_near_duplicates
from rungwise.llm.line_dedup import deduplicate_lines
from rungwise.llm.rows import restore_columns, stash_columns, update_stashed_columns
from rungwise.llm.toxicity.classifier import score_toxicity, train_toxicity
from rungwise.sources.scratch import ScratchTables, materialize


def _alias_input_columns(docs: DataFrame) -> DataFrame:
    """Stash the columns of ``docs`` so they cannot collide with an operator's output columns."""
    return stash_columns(docs, doc_id="doc_id", text="text")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and drop the toxic documents. Identical texts are kept or dropped together."""
    classifier = train_toxicity(docs, read_training_labels(spark, sf_dir))
    return restore_columns(
        docs,
        score_toxicity(_alias_input_columns(docs), classifier).filter(
            f"score < {TOXICITY_THRESHOLD}D"
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, recompute ``n_chars``, and drop documents that lose all their text.

    Duplicate rows count as one document and are not deduplicated against each other.
    """
    deduped_df = deduplicate_lines(_alias_input_columns(docs)).filter(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    return restore_columns(
        docs,
        update_stashed_columns(
            docs, deduped_df, "n_removed_lines > 0", text="text", n_chars="length(text)"
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Identical texts are kept or dropped together."""
    flagged_df = flag_contamination(
        _alias_input_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return restore_columns(docs, flagged_df.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return encode_texts(docs, load_default_tokenizer()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokenized documents. Each stage's output is materialized to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchTables(spark) as tables:
        for name, stage in cleaning_stages:
            docs = tables.store(stage(spark, docs, sf_dir), name)
            tables.keep_only(docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
