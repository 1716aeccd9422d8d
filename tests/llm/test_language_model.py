from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rungwise.llm import queries
from rungwise.llm.counting import encode_varints, decode_varints
from rungwise.llm.language_model import score_stupid_backoff
from rungwise.llm.ragged import lengths_to_bounds
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_reference_sql,
    make_documents,
    random_text,
)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**62))))
def test_varint_encoding_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    bounds = lengths_to_bounds(np.array(list(map(len, lists)), np.int64))
    decoded, decoded_bounds = decode_varints(encode_varints(values, bounds))
    assert (
        decoded.tolist() == values.tolist()
        and decoded_bounds.tolist() == bounds.tolist()
    )


def test_scores_with_training_corpus_match_hand_computed_values(spark):
    training_docs = make_documents(spark, ["a b c", "A, b d", "x b c", None])
    scored = score_stupid_backoff(
        make_documents(spark, ["a b c", "x b d", "a b z", "", None]), training_docs
    )
    expected = [
        3 / 10 * 2 / 2 * 1 / 2,
        2 / 10 * 1 / 1 * (0.4 * 1 / 3),
        3 / 10 * 2 / 2 * (0.4 * 0.4 * 1 / 10),
    ]
    rows = collect_by_id(scored, "log10_score", "perplexity", "n_backoffs", "n_unseen")
    assert [row[0] for row in rows] == pytest.approx([*map(log10, expected), 0, 0])
    assert [row[1] for row in rows] == pytest.approx(
        [*(score ** (-1 / 3) for score in expected), None, None]
    )
    assert [row[2:] for row in rows] == [(0, 0), (1, 0), (2, 1), (0, 0), (0, 0)]


def test_leave_one_out_excludes_own_counts_even_with_duplicate_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a a a a"), (1, "a a a a"), (2, "b")], "doc_id BIGINT, text STRING"
    )
    assert collect_by_id(
        score_stupid_backoff(docs, order=2), "n_unseen", "n_backoffs"
    ) == [(4, 3), (4, 3), (1, 0)]


def test_scores_match_reference_sql_with_small_chunks(spark, tmp_path):
    docs = make_documents(
        spark,
        [random_text(seed, seed % 90, 12) for seed in range(150)]
        + EDGE_CASE_TEXTS
        + ["the same"] * 70,
    )
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    scored = score_stupid_backoff(docs, chunk_bytes=1000).drop("text")
    assert_same_rows(scored, run_reference_sql("language_model_scores", tmp_path))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.language_model_scores(spark, str(data_dir)),
        run_reference_sql("language_model_scores", data_dir),
    )
