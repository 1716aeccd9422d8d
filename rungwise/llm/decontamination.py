"""Finding benchmark items in a corpus, also where their numbers, names and units were changed. All of it is SQL.

Texts become *templates*: "Mia walks 3 km" and "Tom walks 12 miles" both read ``<name> walks <number> <unit>``. The
templates' windows are hashed and joined. A Bloom filter of the benchmark's windows stops nearly all windows of the
corpus where they are made, so the join shuffles little more than its hits, whatever the size of the benchmark.

Both sides are reduced before they meet. Items that differ only in their slots' values are one *class*, and documents
with the same hits at the same distances are one *excerpt*. A stock instruction that opens every item is thus joined
with the benchmark once, and not once for each document that quotes it.
"""

from pyspark.sql import DataFrame

from rungwise.functions.syntax import to_columns, over, quoted
from rungwise.llm.bloom import BloomFilter
from rungwise.llm.rows import (
    DOCUMENT_KEY,
    restore_columns,
    stash_columns,
    clean_text,
    with_columns_evaluated_once,
)
from rungwise.operators.joins import null_safe_join
from rungwise.sources.scratch import materialize, materialized

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# Words that have a capital because they open a sentence, and are never names.
SENTENCE_OPENERS = """
    a an the this that these those each every all some both no he she it we you they his her its our your their there
    and but or so if as because although while then now after before at by for from in of on to with
    what which who when where why how is are was were do does did can find given let suppose
""".split()

_TOKEN = quoted(r"[\p{L}\p{M}]++|[0-9](?:[0-9.,]*[0-9])?|[$€£¥%°]")
_CAPITALISED = quoted(r"\A\p{Lu}.*?\p{Ll}")

# In a template a word is its hash, and a slot one of these numbers.
_NUMBER, _UNIT, _NAME = "1L", "2L", "3L"
_IS_SLOT_CONDITION = f"kind IN ({_NUMBER}, {_UNIT}, {_NAME})"

# Windows are made from segments of a text, so that none of the rows on the way holds more tokens than this.
_SEGMENT_TOKENS = 128

_PAIR_KEYS = ("excerpt", "item", "n_items", "n_tokens")


def _matches_word_hash(words: list[str]) -> str:
    return f"code IN ({', '.join(f'xxhash64({quoted(word)})' for word in words)})"


def _build_templates(texts: DataFrame, owner: str, window: int) -> DataFrame:
    """Overlapping segments of all texts: the ``offset`` of each, its tokens as ``written``, and its ``template``.

    A segment with capitalised words comes twice, once with these as names and once with them as plain words, so
    that a copy in other case still matches.
    """
    end = f"least(offset + {_SEGMENT_TOKENS + window - 1}, size(tokens))"
    segment = f"transform(sequence(offset, {end} - 1), at -> tokens[at])"
    offsets = f"sequence(0, size(tokens) - {window}, {_SEGMENT_TOKENS})"
    segments = (
        with_columns_evaluated_once(
            texts, tokens=f"regexp_extract_all(text, {_TOKEN}, 0)"
        )
        .filter(f"size(tokens) >= {window}")
        .selectExpr(
            owner,
            "size(tokens) AS n_tokens",
            f"transform({offsets}, offset -> struct(offset, {segment} AS written)) AS segments",
        )
        .selectExpr(owner, "n_tokens", "inline_outer(segments)")
    )
    read = with_columns_evaluated_once(
        segments,
        hashes=f"transform(written, word -> if(word < ':' AND word >= '0', {_NUMBER}, xxhash64(lower(word))))",
        plain=f"""transform(hashes, code ->
            if({_matches_word_hash(NUMBER_WORDS + UNITS)}, if({_matches_word_hash(UNITS)}, {_UNIT}, {_NUMBER}), code))""",
        # Most words start with a to z, and are spared the pattern.
        named=f"""zip_with(written, plain, (word, code) -> if(
            (word < 'a' OR word > '~') AND word RLIKE {_CAPITALISED}
            AND code NOT IN ({_NUMBER}, {_UNIT}) AND NOT {_matches_word_hash(SENTENCE_OPENERS)}, {_NAME}, code))""",
    )
    readings = (
        "explode(if(named = plain, array(plain), array(plain, named))) AS template"
    )
    return read.selectExpr(owner, "n_tokens", "offset", "written", readings)


def _build_windows(
    texts: DataFrame, owner: str, window: int, wanted: BloomFilter | None = None
) -> DataFrame:
    """The windows of all templates, or those that may be ``wanted``, with their ``kinds``, ``values`` and join ``key``.

    The key is the hash of the ``wording``. A window that is mostly slots, such as a row of numbers, has no wording to
    recognise, and its key is the hash of its values.
    """

    def screened(windows: DataFrame, column: str) -> DataFrame:
        return (
            wanted.probe(windows, column, "may_hit").filter("may_hit").drop("may_hit")
            if wanted
            else windows
        )

    kinds, values = (
        f"slice({array}, start + 1, {window})" for array in ("template", "written")
    )
    codes = ", ".join(f"get(template, start + {step})" for step in range(window))
    hashed = (
        _build_templates(texts, owner, window)
        .selectExpr("*", f"explode(sequence(0, size(template) - {window})) AS start")
        .selectExpr("*", f"xxhash64({codes}) AS wording")
    )
    cut_out = screened(hashed, "wording").selectExpr(
        owner,
        "n_tokens",
        "offset + start AS start",
        "wording",
        f"{kinds} AS kinds",
        f"{values} AS written",
    )
    is_wordless = (
        f"3 * size(filter(kinds, kind -> {_IS_SLOT_CONDITION})) > {2 * window}"
    )
    keyed = with_columns_evaluated_once(
        cut_out,
        values="transform(written, word -> lower(word))",
        key=f"if({is_wordless}, xxhash64(values), wording)",
    )
    return screened(keyed, "key")


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows of the least ``item`` of each class, which stands for ``n_items``.

    The items of a class have the same windows and repeat their values in the same places, so a document holds all of
    them equally or none.
    """
    items = benchmark.selectExpr(
        "struct(item_id, xxhash64(text) AS digest) AS item",
        f"{clean_text('text')} AS text",
    )
    columns = [
        "item",
        "n_tokens",
        "start AS item_start",
        "wording",
        "key",
        "kinds",
        "values AS item_values",
    ]
    with materialized(
        _build_windows(items.distinct(), "item", window)
        .selectExpr(*columns)
        .distinct(),
        "items",
    ) as windows:
        classes = (
            windows.selectExpr("*", "posexplode(item_values) AS (step, value)")
            .groupBy("item", "value")
            .agg(
                *to_columns(
                    "bit_xor(xxhash64(item_start, step, key, wording)) AS places"
                )
            )
            .groupBy("item")
            .agg(*to_columns("bit_xor(xxhash64(places)) AS shape"))
            .groupBy("shape")
            .agg(*to_columns("min(item) AS item", "count(*) AS n_items"))
        )
        return materialize(
            windows.join(classes.drop("shape"), "item"), "benchmark-windows"
        )


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """The windows of each document that may be the benchmark's, counted from the first, and their hash ``excerpt``."""
    hashes = item_windows.selectExpr(
        "explode(array_distinct(array(wording, key))) AS hash"
    )
    texts = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document", f"{clean_text('text')} AS text"
    )
    passed = _build_windows(
        texts, "document", window, BloomFilter.of(hashes, "hash", bits_per_key=64)
    )
    in_document = over(["document"])
    halves = ", ".join(
        f"bit_xor(xxhash64({seed}, start, key, doc_values)) {in_document}"
        for seed in (0, 1)
    )
    hits = (
        passed.selectExpr("document", "start", "key", "values AS doc_values")
        .distinct()
        .selectExpr(
            "document",
            f"start - min(start) {in_document} AS start",
            "key",
            "doc_values",
        )
        .selectExpr("*", f"struct({halves}) AS excerpt")
    )
    return materialize(hits, "benchmark-hits")


def _align_windows(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Per excerpt, item and shift between them, the item's ``matched`` places and how its slots were ``filled``."""
    tokens = null_safe_join(
        hits.drop("document").distinct(), item_windows, ["key"]
    ).selectExpr(
        "*", "start - item_start AS shift", "posexplode(kinds) AS (step, kind)"
    )
    filling = "struct(kind, item_values[step] AS original, doc_values[step] AS value)"
    return tokens.groupBy(*_PAIR_KEYS, "shift").agg(
        *to_columns(
            "collect_set(item_start + step) AS matched",
            f"collect_set({filling}) FILTER (WHERE {_IS_SLOT_CONDITION}) AS filled",
        )
    )


def _consistent(alignments: DataFrame, min_consistency: float) -> DataFrame:
    """The alignments in which a value is mostly replaced in one way, and different names stay different."""
    names = f"filter(filled, slot -> slot.kind = {_NAME})"
    split_values = "size(filled) - size(array_distinct(filled.original))"
    merged_names = f"size({names}) - size(array_distinct({names}.value))"
    return alignments.filter(
        f"size(filled) - ({split_values}) - ({merged_names}) >= {min_consistency} * size(filled)"
    )


def _summarise_leaks(
    alignments: DataFrame, min_tokens: int, min_coverage: float
) -> DataFrame:
    """For each excerpt that holds any, the number of ``leaked`` items and the ``worst`` of them."""
    is_variant = "exists(filled, slot -> slot.value != slot.original) AS is_variant"
    worst = "min(struct(-coverage AS shortfall, item.item_id, is_variant)) AS worst"
    return (
        alignments.selectExpr(*_PAIR_KEYS, is_variant, "matched")
        .selectExpr(*_PAIR_KEYS, "is_variant", "explode(matched) AS place")
        .groupBy(*_PAIR_KEYS)
        .agg(
            *to_columns(
                "size(collect_set(place)) AS matched_tokens",
                "any(is_variant) AS is_variant",
            )
        )
        .selectExpr("*", "matched_tokens / n_tokens AS coverage")
        .filter(f"matched_tokens >= {min_tokens} OR coverage >= {min_coverage}D")
        .groupBy("excerpt")
        .agg(*to_columns("sum(n_items) AS leaked", worst))
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add to every document whether it is ``contaminated``, and the ``n_items`` of ``benchmark`` that it holds.

    Tokens are words, numbers and signs of units; case and punctuation do not matter. Windows of ``window`` tokens that
    match at the same shift form an alignment, which counts if at least ``min_consistency`` of the distinct ways in
    which it fills the item's slots agree with each other. An item has leaked if such alignments match ``min_tokens`` of
    its tokens or the share ``min_coverage`` of them. A variant fills some slot with another value than the item.

    ``item_id``, ``coverage`` and ``is_variant`` describe the item of which a document holds the largest share, the
    least id among equals. They are null, 0 and false for a clean document.

    ``benchmark`` has ``item_id`` and ``text``, and its repeated rows count once. A text or an item that is null, empty
    or shorter than a window matches nothing. Repeated documents get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one token")
    item_windows = _build_item_windows(benchmark, window)
    hits = _find_candidate_windows(docs, item_windows, window)
    leaks = _summarise_leaks(
        _consistent(_align_windows(hits, item_windows), min_consistency),
        min_tokens,
        min_coverage,
    )
    holders = hits.filter("start = 0").select("document", "excerpt").distinct()
    return restore_columns(
        docs,
        stash_columns(docs, document=DOCUMENT_KEY).join(
            null_safe_join(holders, leaks, ["excerpt"]), "document", "left"
        ),
        "leaked IS NOT NULL AS contaminated",
        "coalesce(leaked, 0) AS n_items",
        "worst.item_id",
        "coalesce(-worst.shortfall, 0) AS coverage",
        "coalesce(worst.is_variant, false) AS is_variant",
    )
