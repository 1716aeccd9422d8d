"""Queries that run each operator with its production settings over a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from rungwise.functions.syntax import is_in
from rungwise.llm.bpe import decode_tokens, encode_texts
from rungwise.llm.corpus import (
    HOLDOUT_CONDITION,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_default_tokenizer,
    read_training_labels,
)
from rungwise.llm.decontamination import flag_contamination
from rungwise.llm.extraction.extractor import extract_main_text, train_extractor
from rungwise.llm.extraction.layouts import generate_pages
from rungwise.llm.jaccard import jaccard_join
from rungwise.llm.language_model import score_stupid_backoff
from rungwise.llm.licenses.scan import scan_licenses
from rungwise.llm.line_dedup import deduplicate_lines
from rungwise.llm.quality import apply_quality_rules
from rungwise.llm.toxicity.classifier import score_toxicity, train_toxicity

# Notices for which the license report includes separate counts and positions.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names and units."""
    return flag_contamination(
        _texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, the resulting usage terms, and the positions of the base notices."""
    base_findings = f"filter(findings, found -> found.kind = 'notice' AND {is_in('found.matched', BASE_NOTICES)}) AS base"
    return (
        scan_licenses(_texts(spark, data_dir))
        .selectExpr("*", base_findings)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(flatten(base.labels))), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "score",
            "terms",
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at 0.9 Jaccard similarity on word trigrams."""
    return jaccard_join(_texts(spark, data_dir), shingle_words=3, threshold=0.9).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the holdout labels."""
    docs = _texts(spark, data_dir)
    return score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing three-line spans that occur earlier in the corpus."""
    return deduplicate_lines(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
        "bigint(size(removed_spans)) AS n_removed_spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, along with its quality metrics."""
    quality_df = apply_quality_rules(_texts(spark, data_dir))
    return quality_df.selectExpr(
        "* EXCEPT (text, clean_text)", "bigint(length(clean_text)) AS clean_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model of the corpus."""
    return score_stupid_backoff(_texts(spark, data_dir)).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, dropping site boilerplate."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, train_extractor(generate_pages(spark)))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    tokenizer = load_default_tokenizer(tokenizer_dir)
    return decode_tokens(
        encode_texts(_texts(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
