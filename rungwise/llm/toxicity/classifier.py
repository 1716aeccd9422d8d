"""Train a linear classifier on the label model's posteriors and use it to score a corpus."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rungwise.functions.syntax import to_columns
from rungwise.llm.batches import map_batches, struct_array, with_arrow_udf_columns
from rungwise.llm.ragged import list_array, parent_indices
from rungwise.llm.rows import clean_text
from rungwise.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from rungwise.llm.toxicity.terms import Terms, mine_terms
from rungwise.llm.toxicity.voters import (
    LEXICONS,
    MINED_TIERS,
    UNLABELLED,
    LabellingFunctions,
)
from rungwise.llm.words import tokenize_alphanumeric, mix64
from rungwise.operators.ranking import latest_per_key
from rungwise.sources.scratch import materialized

_MIN_FEATURE_STRENGTH = 0.3

# The training sample is reduced if documents contain more than this many vocabulary terms on average.
_TERMS_PER_EXAMPLE = 50

_SIGNATURE_COLUMNS = ("first_signature", "second_signature", "third_signature")

# Default weight of a fixed-lexicon word when the corpus provides no evidence about it.
_LEXICON_PRIOR_WEIGHT = 1.0

# Cap on the bias, in log odds. A text with no vocabulary terms scores at most 0.1, however toxic the corpus is.
_MAX_BIAS = -2.2


@dataclass(frozen=True)
class WeakLabeller:
    """Labelling functions and the label model fitted to their votes."""

    voters: LabellingFunctions
    model: LabelModel

    def __call__(self, terms: Terms, batch: pa.RecordBatch) -> np.ndarray:
        """Return each text's observed label if it has one, otherwise its posterior probability of being toxic."""
        labels = batch["label"].to_numpy()
        return np.where(
            labels == UNLABELLED,
            self.model.posterior(self.voters.vote(terms, labels)),
            labels,
        )


@dataclass(frozen=True)
class _Features:
    """A sparse (COO) matrix of log-scaled term frequencies, plus each document's log length."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, terms: Terms, vocabulary: pa.Array) -> "_Features":
        rows, ids, counts = terms.counts(vocabulary)
        return cls(rows, ids, 1 + np.log(counts), np.log1p(terms.n_words / 100))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.ids], len(self.lengths)
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on term frequencies and text length, with the ``labeller`` that produced its targets."""

    vocabulary: pa.Array
    weights: np.ndarray
    length_weight: float
    bias: float
    labeller: WeakLabeller

    def score(self, texts: pa.Array) -> np.ndarray:
        features = _Features.of(Terms(texts), self.vocabulary)
        return sigmoid(
            features.times(self.weights)
            + self.length_weight * features.lengths
            + self.bias
        )


def _deduplicate_labelled(labelled_df: DataFrame) -> DataFrame:
    """Return the ``lot`` (document hash) and ``label`` of roughly one document per group of near-duplicates.

    Duplicates would otherwise leak labels to each other through the mined terms. Near-duplicates usually have the same
    MinHash of their word 5-grams, and most of those missed by one signature are caught by the next.
    """

    def add_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_alphanumeric(batch["text"])
        is_full_ngram = words.places >= 4
        hashes = words.ngram_hashes(5)[4, is_full_ngram]
        rows = words.rows[is_full_ngram]
        result = batch.drop_columns("text")
        for name in _SIGNATURE_COLUMNS:
            hashes = mix64(hashes)
            min_hashes = np.where(
                words.counts >= 5, np.iinfo(np.int64).max, batch["lot"]
            )
            np.minimum.at(min_hashes, rows, hashes.view(np.int64))
            result = result.append_column(name, pa.array(min_hashes))
        return result

    schema = ", ".join(
        ["lot BIGINT", "label INT", *(f"{name} BIGINT" for name in _SIGNATURE_COLUMNS)]
    )
    signatures_df = map_batches(
        labelled_df.select("lot", "label", "text"), add_signatures, schema
    )
    for name in _SIGNATURE_COLUMNS:
        signatures_df = latest_per_key(signatures_df, [name, "label"], ["lot"])
    return signatures_df.select("lot", "label")


def _fit_labeller(
    examples_df: DataFrame, labelling_functions: LabellingFunctions
) -> tuple[WeakLabeller, int]:
    """Fit the weak labeller and return it with the document count.

    The labelling functions are nested, so fewer than a million distinct vote patterns can be collected to the driver.
    """
    bit_masks = 1 << np.arange(len(labelling_functions.names))

    def encode_votes(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = labelling_functions.vote(
            Terms(batch["text"]), batch["label"].to_numpy()
        )
        return pa.record_batch({"pattern": votes @ bit_masks, "label": batch["label"]})

    pattern_counts_df = (
        map_batches(examples_df, encode_votes, "pattern BIGINT, label INT")
        .groupBy("pattern", "label")
        .count()
    )
    patterns, labels, counts = (
        np.array(sorted(pattern_counts_df.collect()), np.int64).reshape(-1, 3).T
    )
    model = fit_label_model(
        patterns[:, None] & bit_masks > 0,
        counts,
        labels,
        labelling_functions.says_toxic,
    )
    return WeakLabeller(labelling_functions, model), int(counts.sum())


def _build_training_set(
    sample_df: DataFrame, labeller: WeakLabeller, vocabulary: pa.Array, limit: int
) -> tuple[_Features, np.ndarray]:
    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(batch["text"])
        features = _Features.of(terms, vocabulary)
        bounds = np.searchsorted(features.rows, np.arange(batch.num_rows + 1))
        return pa.record_batch(
            {
                "lot": batch["lot"],
                "ids": list_array(features.ids.astype(np.int32), bounds),
                "values": list_array(features.values.astype(np.float32), bounds),
                "length": features.lengths,
                "toxicity": labeller(terms, batch),
            }
        )

    schema = "lot BIGINT, ids ARRAY<INT>, values ARRAY<FLOAT>, length DOUBLE, toxicity DOUBLE"
    table = (
        map_batches(sample_df, featurize, schema).orderBy("lot").limit(limit).toArrow()
    )
    ids, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("ids", "values")
    )
    rows = parent_indices(pc.list_value_length(table["ids"]).to_numpy())
    return (
        _Features(rows, ids, values, table["length"].to_numpy()),
        table["toxicity"].to_numpy(),
    )


def _add_lexicon_terms(mined_terms: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the mined and fixed-lexicon terms, each with its ``strength`` and ``prior`` weight for regularization."""
    mined_strengths = dict(
        zip(mined_terms["term"].to_pylist(), mined_terms["strength"].to_pylist())
    )
    strengths = dict.fromkeys(chain(*LEXICONS.values()), 1.0) | mined_strengths
    priors = [
        _LEXICON_PRIOR_WEIGHT * (term not in mined_strengths) for term in strengths
    ]
    return pa.record_batch(
        {"term": list(strengths), "strength": list(strengths.values()), "prior": priors}
    )


def _fit_logistic(
    features: _Features,
    targets: np.ndarray,
    terms: pa.RecordBatch,
    l2_penalty: float = 0.3,
    n_steps: int = 400,
) -> tuple[np.ndarray, float, float]:
    """Minimize cross-entropy on soft ``targets`` with projected Adam; return the term weights, length weight and bias.

    Term weights are constrained to be non-negative, and weaker terms get a larger L2 penalty.
    """
    penalties = np.append(
        l2_penalty / terms["strength"].to_numpy() ** 2, [l2_penalty, l2_penalty]
    )
    priors = np.append(terms["prior"].to_numpy(), [0, _MAX_BIAS])
    parameters = priors.copy()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(n_steps):
        errors = (
            sigmoid(
                features.times(parameters)
                + parameters[-2] * features.lengths
                + parameters[-1]
            )
            - targets
        )
        term_gradient = np.bincount(
            features.ids, features.values * errors[features.rows], terms.num_rows
        )
        gradient = np.append(
            term_gradient, [errors @ features.lengths, errors.sum()]
        ) + penalties * (parameters - priors)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        parameters -= (
            0.3 * (1 - step / n_steps) * first_moment / (np.sqrt(second_moment) + 1e-6)
        )
        parameters = np.append(
            parameters[:-2].clip(min=0), parameters[-2:].clip(max=priors[-2:])
        )
    return parameters[:-2], parameters[-2], parameters[-1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labels: int = 500_000,
    max_examples: int = 100_000,
    max_terms: int = 20_000,
) -> ToxicityClassifier:
    """Train a toxicity classifier on a corpus, with optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1) for a subset.

    Labels are used to mine additional lexicons, in any language, and to anchor the label model. At most ``max_labels``
    are sampled by hash and broadcast. Votes and term counts are computed over all documents. The classifier uses the
    ``max_terms`` strongest terms and is fitted on at most ``max_examples`` documents, also sampled by hash. The sample
    is reduced if documents average more than about 50 of those terms.

    Labels containing nulls are ignored, and a document with conflicting labels is treated as toxic. Roughly one
    document per group of labelled near-duplicates keeps its label; duplicate rows are counted once per occurrence. For
    an empty corpus, the vocabulary contains only the fixed lexicons.
    """
    labels = (
        docs.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    labels_by_doc = labels.filter(
        "doc_id IS NOT NULL AND int(toxic) IN (0, 1)"
    ).groupBy("doc_id")
    sampled_labels_df = (
        labels_by_doc.agg(*to_columns("max(int(toxic)) AS label"))
        .orderBy(*to_columns("xxhash64(doc_id)"))
        .limit(max_labels)
    )
    texts_df = docs.selectExpr(
        "doc_id", f"{clean_text('text')} AS text", "xxhash64(doc_id, text) AS lot"
    )
    with materialized(
        _deduplicate_labelled(texts_df.join(F.broadcast(sampled_labels_df), "doc_id")),
        "toxicity-labels",
    ) as deduped_labels_df:
        examples_df = (
            texts_df.drop("doc_id")
            .join(F.broadcast(deduped_labels_df), "lot", "left")
            .fillna(UNLABELLED, "label")
        )
        labelled_df = examples_df.filter(f"label != {UNLABELLED}")
        mined_lexicon = mine_terms(
            labelled_df,
            lambda _, batch: batch["label"].to_numpy(),
            min(MINED_TIERS),
            max_terms,
        )
        labeller, n_documents = _fit_labeller(
            examples_df, LabellingFunctions(mined_lexicon)
        )
        predictive_terms = mine_terms(
            examples_df, labeller, _MIN_FEATURE_STRENGTH, max_terms
        )
        feature_terms = _add_lexicon_terms(predictive_terms)
        effective_corpus_size = max(
            n_documents,
            predictive_terms["documents"].to_numpy().sum() // _TERMS_PER_EXAMPLE,
        )
        sample_df = examples_df.filter(
            f"(lot / pow(2, 64) + 0.5) * {effective_corpus_size} <= {max_examples}"
        )
        features, targets = _build_training_set(
            sample_df, labeller, feature_terms["term"], max_examples
        )
    coefficients = _fit_logistic(features, targets, feature_terms)
    return ToxicityClassifier(feature_terms["term"], *coefficients, labeller)


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every document, without a shuffle.

    The score depends only on the document's full text, so identical texts get identical scores. A text with no
    vocabulary terms, including null or empty text, scores at most 0.1.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(score=classifier.score(texts))

    return with_arrow_udf_columns(docs, clean_text("text"), score_batch, "score DOUBLE")
