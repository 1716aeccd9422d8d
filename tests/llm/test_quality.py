import re
from collections import Counter

import numpy as np

from rungwise.llm import queries
from rungwise.llm.quality import apply_quality_rules
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_column,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark, data_root):
    texts = (
        read_column(data_root / "sf0.01", "documents", "text")
        + EDGE_CASE_TEXTS
        + [random_text(1, 100_000, 60)]
    )
    texts += [random_text(n_words, n_words, 2) for n_words in range(12)]
    texts += [
        f"{random_text(1, 15)} {random_text(2, n_filler_words)} {random_text(1, 15)}"
        for n_filler_words in (29, 30)
    ]
    result = apply_quality_rules(make_documents(spark, texts))
    metrics = collect_by_id(
        result,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert metrics == list(map(brute_force, texts))
    assert [row[-1] for row in metrics[-2:]] == [True, False]


def test_removes_and_counts_failing_lines(spark):
    valid_lines = [
        random_text(1, 200) + ".",
        "",
        "She said “yes.”",
        "これは文です。",
        "It has three parts:",
    ]
    navigation = ["Home | News | Sport.", "  Read more »"]
    boilerplate = ["This site USES COOKIES."]
    bad_punctuation = [
        "a heading without an end",
        "version 2.0",
        "win$$$ big### now***.",
    ]
    text = "\n".join(
        [*navigation, valid_lines[0], *boilerplate, *valid_lines[1:], *bad_punctuation]
    )
    result = apply_quality_rules(make_documents(spark, [text]))
    columns = (
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert collect_by_id(result, *columns) == [("\n".join(valid_lines), 2, 1, 3, True)]


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    sentence = random_text(1, 200)[:699] + "."
    texts = [f"{sentence}\n{'x' * 300}", f"{sentence}\n{'x' * 301}", "Too short.", None]
    verdicts = collect_by_id(
        apply_quality_rules(make_documents(spark, texts)),
        "kept",
        "base_failed",
        "lost_share",
    )
    assert verdicts == [
        (True, False, 0.3),
        (False, False, 301 / 1001),
        (False, True, 0.0),
        (False, True, 0.0),
    ]


def test_verdicts_correlate_with_quality_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts = queries.quality_verdicts(spark, str(data_dir)).filter("NOT base_failed")
    labeled = verdicts.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    is_kept, is_high_quality = np.array(
        collect_by_id(labeled, "kept", "quality"), bool
    ).T
    assert (
        is_kept[is_high_quality].mean() > 0.98
        and is_kept[~is_high_quality].mean() < 0.5
    )
