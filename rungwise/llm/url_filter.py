"""Allowing and blocking web pages by their URLs, in SQL alone.

A few hand-written rules cover whole sites or folders. A list of any length names single pages: a Bloom filter clears
nearly all other pages where they lie, and only the possible hits are shuffled to an exact join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame

from rungwise.functions.syntax import quoted
from rungwise.llm.bloom import MAX_BLOCKS, BloomFilter
from rungwise.llm.rows import (
    restore_columns,
    stash_columns,
    clean_text,
    with_columns_evaluated_once,
)
from rungwise.operators.joins import null_safe_join
from rungwise.sources.scratch import materialize

_URL_PARTS_PATTERN = quoted(r"://([^/?#]*)([^?#]*)\??([^#]*)")

# Query parameters that track a visitor and do not choose the page.
TRACKING_PARAMETERS = (
    "utm_[a-z]+",
    "ref",
    "referrer",
    "fbclid",
    "gclid",
    "msclkid",
    "sessionid",
    "phpsessid",
)

# A percent escape of a letter, a digit or one of - . _ ~, which means the same as the character (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


@dataclass(frozen=True)
class UrlRule:
    """Fits the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule allows or blocks, and names a host in lower case: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def _match_best_rule(rules: Sequence[UrlRule]) -> str:
    cases = [
        f"WHEN endswith('.' || host, {quoted('.' + rule.host)}) AND startswith(path, {quoted(rule.path)})"
        f" THEN named_struct('name', {quoted(rule.name)}, 'verdict', '{rule.verdict}')"
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return (
        f"CASE {' '.join(cases)} END"
        if cases
        else "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    )


def _remove_pattern(value: str, pattern: str) -> str:
    return f"regexp_replace({value}, {quoted(pattern)}, '')"


def _normalise_percent_encoding(value: str) -> str:
    piece = f"""CASE
        WHEN place = 0 THEN piece
        WHEN piece RLIKE {quoted(_UNRESERVED_ESCAPE_PATTERN)} THEN string(unhex(left(piece, 2))) || substr(piece, 3)
        ELSE '%' || upper(left(piece, 2)) || substr(piece, 3) END"""
    return f"array_join(transform(split({value}, '%'), (piece, place) -> {piece}), '')"


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``canonical_url`` of the column ``url``."""
    parts = with_columns_evaluated_once(
        urls,
        host=f"translate(regexp_extract(url, {_URL_PARTS_PATTERN}, 1), '{ascii_uppercase}', '{ascii_lowercase}')",
        path=f"regexp_extract(url, {_URL_PARTS_PATTERN}, 2)",
    )
    site = _remove_pattern(
        "substring_index(host, '@', -1)", r"^www\.|\.?(:(80|443)?)?\z"
    )
    folders = f"""aggregate(split({_normalise_percent_encoding("path")}, '/'), '', (kept, step) -> CASE
        WHEN step IN ('', '.') THEN kept
        WHEN step = '..' THEN left(kept, length(kept) - length(substring_index(kept, '/', -1)) - 1)
        ELSE kept || '/' || step END)"""
    tracks = quoted(f"(?i)^({'|'.join(TRACKING_PARAMETERS)})(=|$)")
    given = _normalise_percent_encoding(f"regexp_extract(url, {_URL_PARTS_PATTERN}, 3)")
    query = f"array_join(array_sort(filter(split({given}, '&'), pair -> pair != '' AND pair NOT RLIKE {tracks})), '&')"
    page = _remove_pattern(folders, r"/index\.(html?|php)\z")
    return with_columns_evaluated_once(
        parts,
        canonical_url=f"if(host = '', NULL, concat_ws('?', {site} || {page}, nullif({query}, '')))",
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``is_listed`` to rows with a ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case, and the path follows
    it up to ``?`` or ``#``. The longest of the ``rules`` that fit gives the verdict, and of equally long ones one that
    blocks. If none fits, a page is blocked exactly if its canonical URL is that of a ``url`` in ``blocklist``.

    The canonical URL has no scheme, user, ``www.``, default port, dot segment, doubled or final slash, index file,
    needless escape, tracking parameter or fragment, and its other parameters are sorted.

    A URL that is null or lacks ``://`` has an empty host and path and no canonical form: such a page is allowed,
    and such an entry of the list means nothing. Repeats in the list change nothing, and nor does ``max_blocks``.
    """
    entries = _parse_urls(blocklist.selectExpr(f"{clean_text('url')} AS url")).select(
        "canonical_url"
    )
    listed = materialize(entries.dropna().distinct(), "blocklist")
    bloom = BloomFilter.of(listed, "canonical_url", max_blocks=max_blocks)
    probed = bloom.probe(
        _parse_urls(stash_columns(pages, url=clean_text("url"))),
        "canonical_url",
        "may_be_listed",
    )

    exact = listed.selectExpr("canonical_url", "true AS is_listed").hint("shuffle_hash")
    checked = null_safe_join(
        probed.filter("may_be_listed"), exact, ["canonical_url"], "left"
    )
    judged = checked.unionByName(
        probed.filter("NOT may_be_listed"), allowMissingColumns=True
    )
    return restore_columns(
        pages,
        judged.selectExpr("*", f"{_match_best_rule(rules)} AS best"),
        "host",
        "path",
        "best.name AS rule",
        "coalesce(best.verdict, if(is_listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "coalesce(is_listed, false) AS is_listed",
    )
