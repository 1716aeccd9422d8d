from random import Random

import numpy as np
import pytest

from rungwise.llm import queries
from rungwise.llm.corpus import HOLDOUT_CONDITION
from rungwise.llm.toxicity.classifier import score_toxicity, train_toxicity
from rungwise.llm.toxicity.label_model import fit_label_model
from tests.llm.building import collect_by_id, make_documents, random_text


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = [
        (0.8, 0.02),
        (0.7, 0.03),
        (0.7, 0.02),
        (0.6, 0.01),
        (0.75, 0.04),
        (0.5, 0.05),
    ]
    votes = np.column_stack(
        [rng.random(len(is_toxic)) < np.where(is_toxic, *pair) for pair in vote_rates]
    )
    votes = np.column_stack([votes, votes[:, 5] & (rng.random(len(is_toxic)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), -1), np.ones(7, bool)
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.02
    )
    assert {frozenset(pair) for pair in enumerate(model.parents) if pair[1] >= 0} == {
        frozenset([5, 6])
    }
    assert model.correlations[5, 6] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 0, 1, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.02)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    # Synthetic toxic texts: insults from the lexicon mostly co-occur with invented ones.
    rng = Random(0)
    lexicon_words = ["idiot", "moron", "stupid", "pathetic", "crap"]
    invented_words = ["grobnik", "snarvel"]
    toxic_texts = [
        f"{random_text(seed, 60)} {' '.join(rng.sample(lexicon_words, 4) + invented_words)}"
        for seed in range(150)
    ]
    clean_texts = [random_text(seed, 60) for seed in range(1000, 2000)]
    classifier = train_toxicity(
        make_documents(spark, toxic_texts + clean_texts), max_examples=800
    )
    test_texts = [
        f"{random_text(1, 60)} grobnik snarvel GROBNIK «snarvel»",
        f"{random_text(2, 3000)} {toxic_texts[0]}",
    ]
    test_texts += [random_text(3, 60), "", None]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, test_texts), classifier), "score"
    )
    assert (
        min(scores[:2]) > 0.5 and max(scores[2:]) < 0.1 and scores[3] == scores[4] > 0
    )


@pytest.mark.parametrize("n_texts", [0, 3])
def test_tiny_or_mostly_toxic_corpus_does_not_cause_false_positives(spark, n_texts):
    # The first text is a synthetic toxic example.
    docs = make_documents(
        spark, ["You stupid, worthless idiot.", random_text(1, 50), None]
    )
    classifier = train_toxicity(
        docs.filter(f"doc_id < {n_texts}"), docs.selectExpr("doc_id", "1 AS toxic")
    )
    toxic_score, *clean_scores = collect_by_id(
        score_toxicity(docs, classifier), "score"
    )
    assert toxic_score > 0.5 and max(clean_scores) <= 0.1


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    # Synthetic toxic texts using invented words. A third of the corpus is near-duplicates of one of them.
    rng = Random(0)
    words = random_text(0, 200, 3000).split()
    near_duplicates = [
        " ".join(words[:pos] + [f"edit{pos}"] + words[pos + 1 :])
        for pos in rng.choices(range(200), k=800)
    ]
    toxic_texts = [
        f"{text} grobnik snarvel"
        for text in near_duplicates
        + [random_text(seed, 200, 3000) for seed in range(1, 100)]
    ]
    docs = make_documents(
        spark, toxic_texts + [random_text(seed, 200, 3000) for seed in range(100, 1600)]
    )
    labels = docs.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"
    )
    flagged = (
        np.array(
            collect_by_id(score_toxicity(docs, train_toxicity(docs, labels)), "score")
        )
        >= 0.3
    )
    assert (
        flagged[: len(toxic_texts)].all() and flagged[len(toxic_texts) :].mean() < 0.01
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).filter("held_out")
    labeled = scores.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    predicted, is_toxic = np.array(collect_by_id(labeled, "predicted", "toxic"), bool).T
    assert is_toxic[predicted].mean() > 0.93 and predicted[is_toxic].mean() > 0.9


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    docs, labels = (
        spark.read.parquet(str(data_dir / f"{table}.parquet"))
        for table in ("documents", "labels")
    )
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    expected, actual = (
        collect_by_id(queries.toxicity_scores(spark, str(path)), "score")
        for path in (data_dir, tmp_path)
    )
    assert actual == pytest.approx(expected)
