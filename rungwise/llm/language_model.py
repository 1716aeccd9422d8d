"""Score documents with an n-gram language model using stupid backoff (Brants et al., 2007)."""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rungwise.llm.counting import CHUNK_BYTES, join_with_counts
from rungwise.llm.rows import DOCUMENT_KEY, restore_columns, stash_columns, clean_text
from rungwise.llm.words import tokenize_alphanumeric
from rungwise.sources.scratch import materialize

# At this key width, about one n-gram in two million collides with another and shares its count, at any corpus size.
_KEY_BITS = 40

_SUMS_SCHEMA = """counted BOOLEAN, n_words BIGINT, n_backoffs BIGINT, n_unseen BIGINT, n_without_context BIGINT,
    log_ratios DOUBLE"""


class _Ngrams:
    """The n-grams of all orders in a chunk of documents."""

    def __init__(self, chunk: pa.Table, order: int, backoff: float):
        self.chunk, self.backoff = chunk, backoff
        self.words = tokenize_alphanumeric(chunk["text"])
        self.exists = self.words.places >= np.arange(order)[:, None]
        self.hashes = self.words.ngram_hashes(order)[self.exists]
        self.rows = np.broadcast_to(
            self.words.rows.astype(np.int32), self.exists.shape
        )[self.exists]

    def finish(self, total_counts: np.ndarray, own_counts: np.ndarray) -> pa.Table:
        """Aggregate word scores per document. Unigram scores are not yet normalised by the corpus size."""
        counts = np.zeros(self.exists.shape)
        counts[self.exists] = (
            total_counts - own_counts * self.chunk["counted"].to_numpy()[self.rows]
        )
        ratios = counts[0] + 1
        context_lengths = np.zeros(counts.shape[1], np.int64)
        for length in range(1, len(counts)):
            idx = (
                np.flatnonzero(
                    (counts[length, 1:] > 0)
                    & (counts[length, 1:] <= counts[length - 1, :-1])
                )
                + 1
            )
            ratios[idx], context_lengths[idx] = (
                counts[length, idx] / counts[length - 1, idx - 1],
                length,
            )
        backoffs = self.exists.sum(axis=0) - 1 - context_lengths
        sum_by_document = partial(
            np.bincount, self.words.rows, minlength=self.chunk.num_rows
        )
        return pa.table(
            {
                "counted": self.chunk["counted"],
                "n_words": self.words.counts,
                "n_backoffs": sum_by_document(backoffs).astype(np.int64),
                "n_unseen": sum_by_document(counts[0] == 0).astype(np.int64),
                "n_without_context": sum_by_document(context_lengths == 0).astype(
                    np.int64
                ),
                "log_ratios": sum_by_document(
                    np.log10(ratios) + backoffs * log10(self.backoff)
                ).astype(np.float64),
            }
        )


def score_stupid_backoff(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``log10_score``, ``perplexity``, ``n_backoffs`` and ``n_unseen`` to every document.

    Words are lowercased runs of letters and digits. A word's score is ``count(context word) / count(context)`` for
    the longest context, of up to ``order - 1`` words, in which it was observed, multiplied by ``backoff`` for each
    context word dropped. The unigram fallback is ``(count(word) + 1) / (total words + 1)``.

    Counts come from all of ``training``. By default they are leave-one-out counts over ``docs``, because a document
    that counted its own n-grams would never back off. Copies of its text under other ids are still counted.

    A text without words gets a score of 0 and a null perplexity. Duplicate rows are counted once and get equal scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    texts = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document",
        f"{clean_text('text')} AS text",
        f"{training is None} AS counted",
    )
    if training is not None:
        texts = texts.union(
            training.selectExpr(DOCUMENT_KEY, clean_text("text"), "true")
        )
    extract_ngrams = partial(_Ngrams, order=order, backoff=backoff)
    doc_sums = materialize(
        join_with_counts(texts, extract_ngrams, _SUMS_SCHEMA, _KEY_BITS, chunk_bytes),
        "backoff-sums",
    )

    total_words = (
        doc_sums.filter("counted").selectExpr("coalesce(sum(n_words), 0)").first()[0]
    )
    training_words_expr = f"{total_words} - if(counted, n_words, 0)"
    scores = doc_sums.filter(f"counted = {training is None}").selectExpr(
        "*",
        f"log_ratios - n_without_context * log10({training_words_expr} + 1) AS log10_score",
    )
    return restore_columns(
        docs,
        stash_columns(docs, document=DOCUMENT_KEY).join(scores, "document", "left"),
        "n_words",
        "log10_score",
        "pow(10, -try_divide(log10_score, n_words)) AS perplexity",
        "n_backoffs",
        "n_unseen",
    )
