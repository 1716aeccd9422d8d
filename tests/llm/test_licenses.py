import re

import pytest

from rungwise.llm import queries
from rungwise.llm.licenses.expressions import evaluate_expression, to_postfix
from rungwise.llm.licenses.scan import scan_licenses
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_column,
)

BASE_PATTERNS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d") == "a b c d with and or".split()
    assert to_postfix("((a or b)) and c and d") == "a b or c and d and".split()


@pytest.mark.parametrize(
    "expression, terms, labels",
    [
        ("MIT OR GPL-3.0-only", "permissive", "gpl-3 mit"),
        ("MIT AND GPL-2.0+", "copyleft", "gpl-2 mit"),
        ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", "permissive", "apache-2 cc-by-nc-4 mit"),
        (
            "(MIT OR Apache-2.0) AND CC-BY-NC-4.0",
            "non-commercial",
            "apache-2 cc-by-nc-4 mit",
        ),
        ("GPL-2.0 WITH Classpath-exception-2.0", "weak-copyleft", "gpl-2"),
        ("GPL-2.0 WITH Other-exception", "copyleft", "gpl-2"),
        ("LGPL-2.1 AND LicenseRef-Own", "unknown", "lgpl-2.1 licenseref-own"),
        pytest.param(
            "(" * 5000 + "CC0-1.0" + ")" * 5000, "public-domain", "cc0-1", id="deep"
        ),
    ],
)
def test_evaluates_spdx_expression(expression, terms, labels):
    grant = evaluate_expression(expression)
    assert (grant.terms, sorted(grant.labels)) == (terms, labels.split())


@pytest.mark.parametrize(
    "expression",
    ["", "()", "a b", "a OR", "OR a", "(a", "a)", "a (b)", "(a OR b) WITH c"],
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_scan_derives_labels_terms_and_score_from_tags_and_notices(spark):
    texts = [
        "é x /* SPDX-License-Identifier: MIT OR GPL-3.0 */\nAND more",
        "<!-- spdx-license-identifier: Apache-2.0 --> All rights reserved.",
        "SPDX-License-Identifier: MIT AND\nBSD",
        "thunder the mit license, cc by ncé",
        None,
    ]
    scanned = scan_licenses(make_documents(spark, texts)).selectExpr(
        "*", "findings.word", "round(score, 3) AS rounded"
    )
    assert collect_by_id(scanned, "word", "licenses", "terms", "rounded") == [
        ([2], ["gpl-3", "mit"], "permissive", 0.99),
        ([0, 6], ["all-rights-reserved", "apache-2"], "proprietary", 0.999),
        ([0], [], "unknown", 0.3),
        ([], [], None, 0.0),
        ([], [], None, 0.0),
    ]


def brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PATTERNS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_license_report_matches_brute_force(spark, data_root, tmp_path):
    texts = read_column(data_root / "sf0.01", "documents", "text") + EDGE_CASE_TEXTS
    texts += [
        "CC_BY\nNC cc-by-nc",
        "apache license version 20",
        f"{random_text(1, 50_000)} UNDER the [MIT] License",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.license_report(spark, str(tmp_path))
    rows = collect_by_id(
        report, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"
    )
    assert [row[:5] for row in rows] == list(map(brute_force, texts))
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels in rows
    )
