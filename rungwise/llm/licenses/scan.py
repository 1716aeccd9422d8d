"""Find licence notices and SPDX tags in a single Aho-Corasick pass over each document."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from rungwise.functions.syntax import array_of, quoted
from rungwise.llm.batches import struct_array, with_arrow_udf_columns
from rungwise.llm.licenses.expressions import (
    LICENSE_CATEGORIES,
    Grant,
    evaluate_expression,
)
from rungwise.llm.rows import restore_columns, stash_columns, clean_text

# Common licence notice phrases, mapped to their licence labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "under the bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Confidence that a single finding of each kind is a real licence statement.
CONFIDENCE = {"tag": 0.99, "notice": 0.9, "unreadable_tag": 0.3}

_SPDX_TAG = "spdx license identifier"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_EXPRESSION = re.compile(rb"[ \t]*:?([A-Za-z0-9.+:() \t-]*)")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()

_STRING_TYPE = pa.string()
_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "kind": _STRING_TYPE,
        "matched": _STRING_TYPE,
        "labels": pa.list_(_STRING_TYPE),
        "terms": _STRING_TYPE,
    }
)
_SCAN_SCHEMA = """n_words BIGINT,
    findings ARRAY<STRUCT<word: BIGINT, kind: STRING, matched: STRING, labels: ARRAY<STRING>, terms: STRING>>"""


def _normalise_text(text: bytes) -> str:
    """Return the lowercased words, separated and surrounded by single spaces, decoded as one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _parse_spdx_tags(text: bytes, tag_starts: set[int]) -> Iterator[tuple]:
    """Yield a finding for the SPDX tag at each word offset in ``tag_starts``. Expressions never span lines."""
    for start, last_word in enumerate(_WORD.finditer(text), 1 - len(_SPDX_TAG.split())):
        if start in tag_starts:
            expression = (
                _EXPRESSION.match(text, last_word.end())[1].decode().strip(" \t.-")
            )
            try:
                grant = evaluate_expression(expression)
            except ValueError:
                yield start, "unreadable_tag", expression, [], "unknown"
            else:
                yield start, "tag", expression, sorted(grant.labels), grant.terms


@dataclass(frozen=True)
class _Scanner:
    automaton: ahocorasick.Automaton

    @classmethod
    def of(cls, notices: Mapping[str, str]) -> "_Scanner":
        automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, _SPDX_TAG: None}.items():
            key = _normalise_text(phrase.encode())
            automaton.add_word(
                key,
                (key.count(" ") - 1, phrase, label and Grant.of(label).terms, label),
            )
        automaton.make_automaton()
        return cls(automaton)

    def _findings(self, text: bytes, normalised: str) -> list[tuple]:
        findings = []
        tag_starts = set()
        char_offset = 0
        word_offset = 0
        for end, (n_words, phrase, category, label) in self.automaton.iter(normalised):
            char_offset, word_offset = end, word_offset + normalised.count(
                " ", char_offset, end
            )
            if label:
                findings.append(
                    (word_offset - n_words, "notice", phrase, [label], category)
                )
            else:
                tag_starts.add(word_offset - n_words)
        return sorted(
            (
                [*findings, *_parse_spdx_tags(text, tag_starts)]
                if tag_starts
                else findings
            ),
            key=lambda finding: finding[0],
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalised_texts = list(map(_normalise_text, raw_texts))
        return struct_array(
            n_words=pa.array(
                [text.count(" ") - 1 for text in normalised_texts], pa.int64()
            ),
            findings=pa.array(
                map(self._findings, raw_texts, normalised_texts),
                pa.list_(_FINDING_TYPE),
            ),
        )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, ``findings``, ``licenses``, ``terms`` and ``score`` to every document, without a shuffle.

    Text is split on ASCII punctuation, whitespace and control characters, and A-Z are lowercased. A finding is a match
    of one of the ``notices`` or of an ``SPDX-License-Identifier`` tag, located by its zero-based word offset. Findings
    may overlap. A tag with a malformed expression has no labels and unknown terms.

    ``licenses`` holds the sorted, distinct labels of all findings. Every statement in a document applies, so ``terms``
    is the most restrictive category found. ``score`` is the probability that at least one finding is a real licence
    statement. A text without findings, including a null or empty one, has no licences, null terms and a score of 0.
    Each row, including any duplicate, is scanned independently and in full.
    """
    scanned = with_arrow_udf_columns(
        docs, clean_text("text"), _Scanner.of(notices), _SCAN_SCHEMA
    )
    categories_expr = array_of(map(quoted, LICENSE_CATEGORIES))
    confidence_cases = " ".join(
        f"WHEN '{kind}' THEN {value}D" for kind, value in CONFIDENCE.items()
    )
    return restore_columns(
        scanned,
        stash_columns(scanned, findings="findings"),
        "array_sort(array_distinct(flatten(findings.labels))) AS licenses",
        f"try_element_at(array_intersect({categories_expr}, findings.terms), -1) AS terms",
        f"1 - aggregate(findings, 1D, (doubt, found) -> doubt * (1 - CASE found.kind {confidence_cases} END)) AS score",
    )
