"""Removing runs of lines that the corpus already holds, in SQL alone (after Raffel et al., 2020)."""

from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns
from rungwise.llm.rows import (
    DOCUMENT_KEY,
    restore_columns,
    stash_columns,
    clean_text,
    with_columns_evaluated_once,
)
from rungwise.operators.joins import null_safe_join

_LINES_EXPR = f"split({clean_text('text')}, '\\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r\u000B\u000C')"


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` lines with text: 128 bits of hash, the ``place`` where it begins, and its last line."""
    numbered = f"transform(lines, (line, number) -> struct(number, xxhash64({_TRIMMED_LINE_EXPR}) AS hash))"
    hashed = with_columns_evaluated_once(
        docs.selectExpr(f"{DOCUMENT_KEY} AS document", f"{_LINES_EXPR} AS lines"),
        filled=f"filter({numbered}, line -> line.hash != xxhash64(''))",
    )
    hashes = ", ".join(f"filled[start + {step}].hash" for step in range(size))
    window = f"""struct(
        xxhash64({hashes}) AS hash, xxhash64(1, {hashes}) AS second_hash,
        struct(document, filled[start].number AS first_line) AS place,
        filled[start + {size - 1}].number AS last_line)"""
    return hashed.filter(f"size(filled) >= {size}").selectExpr(
        f"inline(transform(sequence(0, size(filled) - {size}), start -> {window}))"
    )


def _find_duplicate_spans(windows: DataFrame) -> DataFrame:
    """For each document that has later occurrences, the separate ``spans`` of lines that they cover."""
    key = ["hash", "second_hash"]
    repeated = windows.groupBy(*key).agg(
        *to_columns("min(place) AS earliest", "count(*) AS occurrences")
    )
    later = null_safe_join(windows, repeated.filter("occurrences > 1"), key).filter(
        "place != earliest"
    )
    covered = later.groupBy("place.document").agg(
        *to_columns(
            "array_sort(collect_set(struct(place.first_line, last_line))) AS covers"
        )
    )
    # Windows that begin later also end later, so a span ends wherever two neighbours leave a gap.
    opening = "filter(covers, (cover, at) -> at = 0 OR cover.first_line > get(covers, at - 1).last_line + 1)"
    closing = "filter(covers, (cover, at) -> coalesce(get(covers, at + 1).first_line > cover.last_line + 1, true))"
    return covered.selectExpr(
        "document",
        f"zip_with({opening}, {closing}, (head, tail) -> struct(head.first_line, tail.last_line)) AS spans",
    )


def deduplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove repeated runs of lines from ``text``, and add ``n_lines``, ``n_removed_lines`` and ``removed_spans``.

    A window is ``window_lines`` consecutive lines, compared without the white space around them and passing over
    blank lines. Its first occurrence in the corpus, by id and then line, is the original; a null id comes first, and
    equal ids are ordered by a hash of the text. Every line that a later occurrence covers is removed, in the same
    document too. The spans are the first and last lines, from 0, of the stretches that went.

    A text that loses nothing is returned as it was, also if it is null, empty or shorter than a window. One that
    loses everything becomes empty. Repeated rows are one document, and remove nothing from each other.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    working = stash_columns(docs, document=DOCUMENT_KEY, text="text")
    joined = with_columns_evaluated_once(
        working.join(
            _find_duplicate_spans(_hash_line_windows(docs, window_lines)),
            "document",
            "left",
        ),
        lines=_LINES_EXPR,
    )
    removed = (
        "flatten(transform(spans, span -> sequence(span.first_line, span.last_line)))"
    )
    remaining = f"transform(array_except(sequence(0, size(lines) - 1), {removed}), number -> lines[number])"
    return restore_columns(
        docs,
        joined,
        f"if(spans IS NULL, text, array_join({remaining}, '\\n')) AS text",
        "bigint(if(lines = array(''), 0, size(lines))) AS n_lines",
        f"bigint(if(spans IS NULL, 0, size({removed}))) AS n_removed_lines",
        "coalesce(spans, array()) AS removed_spans",
    )
