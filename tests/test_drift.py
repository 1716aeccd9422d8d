import json
import re
from collections import defaultdict

from rungwise.plans.quality.drift import feed_schema_drift
from rungwise.sources import feeds
from rungwise.sources.archive import read_deliveries
from tests.building import day, make_delivery, make_documents, noon
from tests.comparing import sorted_rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, item in value.items():
            yield from walk_json(
                item, f"{path}.{'*' if re.fullmatch('[0-9]+', key) else key}"
            )
    elif isinstance(value, list):
        for item in value:
            yield from walk_json(item, f"{path}[]")


def brute_force_drift(deliveries):
    occurrences = defaultdict(list)
    rows = sorted_rows(
        deliveries, "source", "endpoint", "file_path", "ingest_ts", "payload"
    )
    for source, endpoint, file_path, ingest_ts, raw_payload in set(rows):
        try:
            payload = json.loads(raw_payload)
        except (TypeError, ValueError):
            continue
        for path_and_type in walk_json(payload):
            occurrences[source, endpoint, *path_and_type].append(
                (ingest_ts.date(), file_path)
            )
    return sorted(
        (*key, len(hits), len(set(hits)), min(hits)[0], max(hits)[0])
        for key, hits in occurrences.items()
    )


def test_drift_report_matches_brute_force(spark, data_root):
    # Synthetic edge cases and malformed payloads.
    edge_case_payloads = [
        r'{"a": {"gone": 1}, "a": [1, "2", "[3]", "null", null, true, -4e1], "": {}, " A\"\n": [[], [{}]]}',
        '{"12": 1, "13": "x", "1a": 2, "12\\n": 3, "١": 4, "*": 5, "a.b": 1, "a": {"b": 1}}',
        '{"deep": ' * 14 + "[1, 1]" + "}" * 14,
        *[" null ", '"text"', "7", "[]", "[1", None],
    ]
    extra_deliveries = [
        make_delivery(feeds.OFFICIAL_SEASON, payload, noon(offset))
        for offset, payload in enumerate(edge_case_payloads)
    ]
    deliveries = read_deliveries(spark, str(data_root / "sf0.001")).union(
        make_documents(*extra_deliveries * 2)
    )
    assert sorted_rows(feed_schema_drift(deliveries)) == brute_force_drift(deliveries)


def test_flattens_deep_nesting_in_one_pass_without_shuffling_payloads(
    spark, shuffles, capsys
):
    deliveries = make_documents(
        make_delivery(feeds.TEAMS, '{"deep": [' * 10 + "1, 2.5, {}" + "]}" * 10)
    )
    report = feed_schema_drift(deliveries)
    assert shuffles == []
    report.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) Generate", plan)) == 1
    assert not re.search(r"Exchange\nInput.*payload#", plan)
    assert sorted_rows(report) == brute_force_drift(deliveries)


def test_counts_huge_numbers_and_invalid_unicode_keys(spark):
    # Synthetic edge cases.
    deliveries = make_documents(
        make_delivery(
            feeds.TEAMS, r'{"\ud800": 1e999, "\ud83d\ude00": ' + "9" * 900 + "}"
        )
    )
    actual = sorted_rows(
        feed_schema_drift(deliveries), "json_path", "json_type", "first_seen"
    )
    assert set(actual) == {
        ("$", "object", day(0)),
        ("$.?", "number", day(0)),
        ("$.\U0001f600", "number", day(0)),
    }
