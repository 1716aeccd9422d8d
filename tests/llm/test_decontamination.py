import pytest

from rungwise.llm import decontamination, queries
from rungwise.llm.decontamination import flag_contamination
from tests.llm.building import collect_by_id, make_documents, random_text, read_column

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market while {b} cycles {m} {unit} along the river. "
    "How much further than {c} has {d} travelled once {e} reaches the market after {k} {unit}?"
)
ITEM = QUESTION_TEMPLATE.format(
    a="Mia", b="Omar", c="Mia", d="Omar", e="Mia", n=3, m=11, k=3, unit="km"
)
VARIANT = QUESTION_TEMPLATE.format(
    a="Tom",
    b="Léa",
    c="Tom",
    d="Léa",
    e="Tom",
    n="1,200.5",
    m="six",
    k="1,200.5",
    unit="miles",
)
INCONSISTENT_NAMES_VARIANT = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", c="Bob", d="Eve", e="Kim", n=4, m=5, k=6, unit="km"
)
SINGLE_NAME_VARIANT = QUESTION_TEMPLATE.format(
    a="Tom", b="Tom", c="Tom", d="Tom", e="Tom", n=4, m=5, k=6, unit="km"
)
PASSAGE = random_text(1, 40)
NUMBERS = " ".join(map(str, range(100, 120)))

CASES = {
    "verbatim": (f"{random_text(2, 50)} {ITEM} {random_text(3, 50)}", 0, False),
    "other values": (f"{random_text(4, 50)}\n{VARIANT}", 0, True),
    "two variants": (f"{VARIANT} {ITEM}", 0, True),
    "lower case": (ITEM.lower(), 0, False),
    "upper case without punctuation": (
        ITEM.upper().replace(".", "").replace(" ", " \n"),
        0,
        False,
    ),
    "title case": (PASSAGE.title(), 1, False),
    "across segments, at the end of a long text": (
        f"{random_text(5, 128 * 150 - 6)} {PASSAGE}",
        1,
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), 1, False),
    "with a word put in": (PASSAGE.replace(PASSAGE.split()[20], "put in"), 1, False),
    "the same numbers": (NUMBERS, 2, False),
    "inconsistent slots": (INCONSISTENT_NAMES_VARIANT, None, False),
    "names merged": (SINGLE_NAME_VARIANT, None, False),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), None, False),
    "other numbers": (" ".join(map(str, range(200, 220))), None, False),
    "a too short item": ("what is it", None, False),
    "clean": (random_text(6, 500), None, False),
    "null": (None, None, False),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    items = [
        (0, ITEM),
        (1, PASSAGE),
        (1, PASSAGE),
        (7, PASSAGE),
        (2, NUMBERS),
        (3, "what is it"),
        (4, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    flagged = flag_contamination(
        make_documents(spark, [text for text, *_ in CASES.values()]), benchmark
    )
    return dict(
        zip(
            CASES,
            collect_by_id(
                flagged, "contaminated", "item_id", "is_variant", "n_items", "coverage"
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_contamination_flags(verdicts, case):
    _, item_id, is_variant = CASES[case]
    assert verdicts[case][:3] == (item_id is not None, item_id, is_variant)


def test_counts_distinct_items_and_reports_matched_fraction_as_coverage(verdicts):
    assert verdicts["other values"][3:] == (1, 1.0)
    assert verdicts["across segments, at the end of a long text"][3:] == (2, 1.0)
    assert verdicts["thirteen words"][3:] == (2, 13 / 40)
    assert verdicts["null"][3:] == (0, 0.0)


@pytest.fixture
def n_alignments(monkeypatch):
    """Record the number of candidate alignments passed to each consistency check during a test."""
    counts = []
    original_check = decontamination._consistent

    def counting_check(alignments, threshold):
        counts.append(alignments.count())
        return original_check(alignments, threshold)

    monkeypatch.setattr(decontamination, "_consistent", counting_check)
    return counts


def test_boilerplate_shared_by_all_items_and_documents_is_joined_once(
    spark, n_alignments
):
    instruction = random_text(1, 15)
    items = [f"{instruction} {random_text(seed, 25)}" for seed in range(100, 400)]
    boilerplate_texts = [
        f"{random_text(seed, seed % 50)} quote {instruction} unquote"
        for seed in range(1000, 3000)
    ]
    benchmark = make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    flagged = flag_contamination(
        make_documents(spark, [*boilerplate_texts, items[7]]), benchmark
    )
    assert collect_by_id(flagged, "n_items", "item_id", "coverage") == [
        (300, 0, 15 / 40)
    ] * 2000 + [(300, 7, 1.0)]
    assert n_alignments == [2 * 300]


def test_items_with_same_template_are_joined_once_per_slot_pattern(spark, n_alignments):
    items = [ITEM.replace("11", str(number)) for number in range(100, 400)] + [
        INCONSISTENT_NAMES_VARIANT
    ]
    benchmark = make_documents(spark, items).withColumnRenamed("doc_id", "item_id")
    flagged = flag_contamination(
        make_documents(spark, [VARIANT, INCONSISTENT_NAMES_VARIANT]),
        benchmark,
        min_consistency=1,
    )
    assert collect_by_id(flagged, "n_items", "item_id", "is_variant") == [
        (300, 0, True),
        (1, 300, False),
    ]
    assert n_alignments == [2 * 2]


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = read_column(data_dir, "benchmark", "text")
    expected = [
        any(item in text for item in items)
        for text in read_column(data_dir, "documents", "text")
    ]
    assert any(expected)
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, str(data_dir)), "contaminated"
        )
        == expected
    )
