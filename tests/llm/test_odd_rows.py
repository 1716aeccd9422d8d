"""Test every operator and pipeline stage on edge-case rows, unusual column names and empty tables."""

import pytest

import corpus_pipeline
from rungwise.llm.bpe import encode_texts
from rungwise.llm.corpus import load_default_tokenizer
from rungwise.llm.decontamination import flag_contamination
from rungwise.llm.extraction.extractor import extract_main_text, train_extractor
from rungwise.llm.extraction.layouts import generate_pages
from rungwise.llm.jaccard import jaccard_join
from rungwise.llm.language_model import score_stupid_backoff
from rungwise.llm.licenses.scan import scan_licenses
from rungwise.llm.line_dedup import deduplicate_lines
from rungwise.llm.quality import apply_quality_rules
from rungwise.llm.toxicity.classifier import score_toxicity, train_toxicity
from rungwise.llm.url_filter import UrlRule, filter_urls
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, random_text

NATIVE_OPERATORS = {
    "decontamination": lambda docs: flag_contamination(
        docs, docs.selectExpr("doc_id item_id", "left(text, 99) text")
    ),
    "urls": lambda docs: filter_urls(docs, docs, [UrlRule("block", "org")]),
    "lines": deduplicate_lines,
    "quality": apply_quality_rules,
}
OPERATORS = NATIVE_OPERATORS | {
    "licenses": scan_licenses,
    "jaccard": jaccard_join,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 3 toxic"))
    ),
    "language_model": score_stupid_backoff,
    "extraction": lambda docs: extract_main_text(
        docs, train_extractor(generate_pages(docs.sparkSession, 40))
    ),
    "bpe": lambda docs: encode_texts(docs, load_default_tokenizer()),
}

# Column names that collide with the operators' output or intermediate columns, or that need quoting.
EXTRA_COLUMNS = """score n_words kept contaminated component_id verdict token_ids n_removed_lines document words lines
    computed key chunk label _input_0 _block with.dot with`tick""".split()
REPEATED_TEXT = "\n".join(random_text(seed, 12) for seed in range(4))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, REPEATED_TEXT),
    (20, REPEATED_TEXT),
    (21, random_text(5, 30)),
    (21, random_text(6, 30)),
    (None, random_text(7, 30)),
    (None, random_text(8, 30)),
    (None, None),
    (30, random_text(9, 60_000)),
    (31, "x" * 100_000),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (row_id, doc_id, text, text, text, *[None] * len(EXTRA_COLUMNS))
        for row_id, (doc_id, text) in enumerate(ROWS)
    ]
    extra_schema = ", ".join(f"extra_{i} STRING" for i in range(len(EXTRA_COLUMNS)))
    docs = spark.createDataFrame(
        rows,
        f"row INT, doc_id BIGINT, text STRING, url STRING, html STRING, {extra_schema}",
    )
    docs = docs.coalesce(2).toDF(*docs.columns[:5], *EXTRA_COLUMNS).cache()
    yield docs
    docs.unpersist()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_each_row_once_with_same_result_for_duplicates(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    assert len(set(result.columns)) == len(result.columns) and set(
        odd_docs.columns
    ) <= set(result.columns)
    rows = sorted(
        (row.asDict() for row in result.collect()), key=lambda row: row["row"]
    )
    assert [(row.pop("row"), row["doc_id"], row["url"]) for row in rows] == [
        (row_id, *row) for row_id, row in enumerate(ROWS)
    ]
    first, second = (row for row in rows if row["doc_id"] == 20)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(odd_docs, name):
    result = OPERATORS[name](odd_docs.where("row < 0"))
    assert result.collect() == [] and set(odd_docs.columns) <= set(result.columns)


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operator_plan_has_no_python_udfs_or_nested_loop_joins(
    spark, data_root, name
):
    docs = spark.read.parquet(
        str(data_root / "sf0.001" / "documents.parquet")
    ).selectExpr("*", "source AS url")
    plan = NATIVE_OPERATORS[name](docs)._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if node in plan
    ]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write labels and a benchmark, both with nulls, that flag no edge-case row as toxic or contaminated."""
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(1, 0), (20, 0), (21, None), (None, 1), (99, 1)]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark = make_documents(
        spark, [random_text(99, 30), "", None]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_clean_edge_case_rows(spark, odd_folder, odd_docs, name, stage):
    result = stage(spark, odd_docs, odd_folder)
    assert result.columns == odd_docs.columns or name == "tokenization"
    assert len(result.collect()) == len(ROWS) - (name == "near_duplicates")
    assert stage(spark, odd_docs.where("row < 0"), odd_folder).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(unhex('61FF20C3')) AS text")
    assert scan_licenses(docs).select("n_words").first() == (2,)
    assert encode_texts(docs, load_default_tokenizer()).select("n_tokens").first() == (
        3,
    )
