"""Line-level cleaning and document-level quality filtering, implemented in pure SQL with no shuffle."""

from pyspark.sql import DataFrame

from rungwise.functions.syntax import is_in, quoted
from rungwise.llm.rows import (
    restore_columns,
    stash_columns,
    clean_text,
    with_columns_evaluated_once,
)

# A line consisting only of one of these labels is treated as a menu item.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about",
    "about us",
    "contact",
    "contact us",
    "log in",
    "login",
    "log out",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "back",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
)

# A short line containing one of these phrases is treated as site boilerplate rather than content.
NOTICE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "click here",
    "follow us on",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
_MAX_NOTICE_LENGTH = 200

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WORD = quoted(r"\S+")
_SYMBOL = quoted("[#*$%&|<>]")
_MENU_SEPARATOR = quoted(r"\||\s[»›>•·]\s")
_SENTENCE_END = quoted(r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？।؟]|[:;]\s*+\z""")


def _first_failed_rule() -> str:
    """Return a SQL expression for the name of the first rule that ``line`` fails, or null if it passes them all."""
    contains_notice = " OR ".join(
        f"contains(lowered, {quoted(phrase)})" for phrase in NOTICE_PHRASES
    )
    normalized_line = r"lower(btrim(line, ' \t\r.…»›>«‹<'))"
    return f"""CASE
        WHEN line NOT RLIKE {_WORD} THEN NULL
        WHEN regexp_count(line, {_MENU_SEPARATOR}) >= greatest(2, length(line) / 30) THEN 'navigation'
        WHEN length(line) <= 30 AND {is_in(normalized_line, MENU_LABELS)} THEN 'navigation'
        WHEN length(line) <= {_MAX_NOTICE_LENGTH} AND exists(array(lower(line)), lowered -> {contains_notice}) THEN 'boilerplate'
        WHEN line NOT RLIKE {_SENTENCE_END} THEN 'punctuation'
        WHEN regexp_count(line, {_SYMBOL}) > greatest(2, length(line) / 10) THEN 'punctuation'
    END"""


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Each text's word trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = "greatest(size(words) - 2, 0)"
    shifted_words = ", ".join(
        f"slice(words, {start}, {n_trigrams})" for start in (1, 2, 3)
    )
    trigrams = f"""CAST(arrays_zip({shifted_words}, slice(sequence(0, size(words)), 1, {n_trigrams}))
        AS ARRAY<STRUCT<a: STRING, b: STRING, c: STRING, start: INT>>)"""
    equals_previous = " AND ".join(
        f"windows[at].{field} = windows[at - 1].{field}" for field in "cba"
    )
    word_positions = ", ".join(
        f"windows[at - {lag}].start + {offset}" for lag in (0, 1) for offset in range(3)
    )
    duplicate_indices = (
        f"filter(sequence(1, size(windows) - 1), at -> {equals_previous})"
    )
    repeated_positions = f"array_distinct(flatten(transform({duplicate_indices}, at -> array({word_positions}))))"
    return with_columns_evaluated_once(
        df,
        windows=f"sort_array({trigrams})",
        n_repeat_words=f"bigint(if(size(windows) < 2, 0, size({repeated_positions})))",
    )


def apply_quality_rules(
    docs: DataFrame,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to every document.

    A line is removed if it fails one of three rules: *navigation* (a menu label, or short items between separators),
    *boilerplate* (a short line containing a site notice) or *punctuation* (no sentence terminator, or more than 10%
    symbols). Blank lines are preserved. The ``n_<rule>_lines`` columns count the lines removed by each rule, and
    ``lost_share`` is the fraction of all line characters that were removed.

    The remaining metrics describe the original text. ``n_words`` counts words delimited by ASCII whitespace, and
    ``word_chars`` is their total length in code points. ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than ``max_repeat_percent`` repeated words.
    A document is kept unless that flag is set or ``lost_share`` exceeds ``max_lost_share``; values exactly at a
    threshold pass. All metrics are 0 for null or empty text. Rows are evaluated independently, including duplicates.
    """
    words_df = with_columns_evaluated_once(
        stash_columns(docs, text=clean_text("text")),
        words=f"regexp_extract_all(text, {_WORD}, 0)",
    )
    word_counts_df = words_df.selectExpr(
        "*",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
    )
    metrics_df = with_columns_evaluated_once(
        _with_repeat_word_count(word_counts_df),
        lines=f"transform(split(text, '\\n'), line -> struct(line, {_first_failed_rule()} AS fault))",
        filled=f"filter(lines.line, line -> line RLIKE {_WORD})",
        lost_share="""aggregate(lines, 0L, (lost, one) -> lost + if(one.fault IS NULL, 0, length(one.line)))
            / greatest(length(text) - size(lines) + 1, 1)""",
    )
    base_failed = f"(n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words)"
    return restore_columns(
        docs,
        metrics_df,
        "n_words",
        "word_chars",
        f"bigint(regexp_count(text, {_SYMBOL})) AS n_symbols",
        "bigint(size(filled) - size(array_distinct(filled))) AS n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"NOT {base_failed} AND lost_share <= {max_lost_share}D AS kept",
        "lost_share",
        *(
            f"bigint(size(filter(lines, one -> one.fault = '{rule}'))) AS n_{rule}_lines"
            for rule in LINE_RULES
        ),
        "array_join(filter(lines, one -> one.fault IS NULL).line, '\\n') AS clean_text",
    )
