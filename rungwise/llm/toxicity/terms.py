"""Extract terms (words and their stems) and mine those that predict toxicity."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.llm.batches import map_batches
from rungwise.llm.ragged import run_bounds
from rungwise.llm.words import tokenize_alphanumeric

STEM_LENGTH = 5

# Pseudocount of clean documents added to every term, which lowers the strength of rare terms.
STRENGTH_SMOOTHING = 3


class Terms:
    """The words and stems in a batch of texts. A stem is a word prefix followed by an asterisk, as in ``idiot*``."""

    def __init__(self, texts: pa.Array):
        words = tokenize_alphanumeric(texts)
        prefixes = pc.utf8_slice_codeunits(
            words.vocabulary, 0, STEM_LENGTH
        ).dictionary_encode()
        stems = pc.binary_join_element_wise(prefixes.dictionary, "*", "")
        self.texts, self.n_words = texts, words.counts
        self.vocabulary = pa.concat_arrays([words.vocabulary, stems])
        self._ids = np.append(
            words.ids, len(words.vocabulary) + prefixes.indices.to_numpy()[words.ids]
        )
        self._rows = np.tile(words.rows, 2)

    def counts(
        self, vocabulary: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as ``(rows, term IDs, counts)``.

        Term IDs index into ``vocabulary`` if it is given, otherwise into the batch's own vocabulary.
        """
        rows, ids = self._rows, self._ids
        if vocabulary is not None:
            ids = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()[ids]
            rows, ids = rows[ids >= 0], ids[ids >= 0]
        packed_keys = np.sort(rows << 32 | ids)
        bounds = run_bounds(packed_keys)
        return (
            packed_keys[bounds[:-1]] >> 32,
            packed_keys[bounds[:-1]] & 0xFFFFFFFF,
            np.diff(bounds),
        )


def mine_terms(
    examples_df: DataFrame,
    toxicity_fn: Callable[[Terms, pa.RecordBatch], np.ndarray],
    min_strength: float,
    max_terms: int,
) -> pa.RecordBatch:
    """Return the strongest terms in ``examples_df``, with document frequency (``documents``) and total ``toxicity``.

    A term's ``strength`` is the fraction of documents containing it that are toxic, smoothed by ``STRENGTH_SMOOTHING``.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(batch["text"])
        rows, ids, _ = terms.counts()
        toxicity_sums = np.bincount(ids, toxicity_fn(terms, batch)[rows]).astype(
            np.float64
        )
        return pa.record_batch(
            {
                "term": terms.vocabulary,
                "documents": np.bincount(ids),
                "toxicity": toxicity_sums,
            }
        )

    top_terms = (
        map_batches(
            examples_df,
            aggregate_batch,
            "term STRING, documents BIGINT, toxicity DOUBLE",
        )
        .groupBy("term")
        # Round so that the result does not depend on floating-point summation order.
        .agg(
            *to_columns(
                "sum(documents) AS documents",
                "rint(1000 * sum(toxicity)) / 1000 AS toxicity",
            )
        )
        .selectExpr("*", f"toxicity / (documents + {STRENGTH_SMOOTHING}) AS strength")
        .filter(f"strength >= {min_strength}")
        .orderBy(*to_columns("-strength", "term"))
        .limit(max_terms)
        .toArrow()
    )
    return pa.record_batch(
        {name: top_terms[name].combine_chunks() for name in top_terms.column_names}
    )
