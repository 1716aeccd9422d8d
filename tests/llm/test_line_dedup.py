from random import Random

import pytest

from rungwise.llm import queries
from rungwise.llm.line_dedup import deduplicate_lines
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_reference_sql,
    make_documents,
)


def brute_force_line_dedup(texts, window_size):
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            window = tuple(
                lines[i].encode().strip()
                for i in non_blank_indices[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(
                        non_blank_indices[start],
                        non_blank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_removes_later_occurrences_and_merges_windows_into_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "b\nc\nd",
        "a\nb",
        None,
    ]
    deduplicated = deduplicate_lines(make_documents(spark, texts)).selectExpr(
        "*", "string(removed_spans) AS spans"
    )
    assert collect_by_id(deduplicated, "text", "n_lines", "spans") == [
        ("a\nb\nc\nd", 4, "[]"),
        ("x\ny", 10, "[{1, 5}, {7, 9}]"),
        ("a\nb\nz\nc\nd", 5, "[]"),
        ("", 3, "[{0, 2}]"),
        ("a\nb", 2, "[]"),
        (None, 0, "[]"),
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_matches_sequential_brute_force(spark, size):
    rng = Random(size)
    lines = ["", " ", "a ", *"abcdefghij"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(rng.choices(lines, k=50_000))]
    deduplicated = deduplicate_lines(make_documents(spark, texts), size)
    assert collect_by_id(deduplicated, "text", "n_removed_lines") == list(
        brute_force_line_dedup(texts, size)
    )


def test_duplicate_rows_keep_text_and_null_id_sorts_first(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d\ne\nf"), (None, "d\ne\nf")]
    deduplicated = deduplicate_lines(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    )
    assert collect_by_id(deduplicated, "doc_id", "text") == [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, ""),
        (None, "d\ne\nf"),
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.deduplicated_lines(spark, str(data_dir)),
        run_reference_sql("deduplicated_lines", data_dir),
    )
