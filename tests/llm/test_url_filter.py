"""Tests for point-in-time blocklist filtering of crawl captures. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from halfstar.llm.url_filter import PERIOD_SECONDS, filter_captures, validity_intervals
from halfstar.sources.local import local_table
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.helpers import in_order, with_conflicting_columns


def make_timestamped_df(spark, rows, schema: str):
    df = local_table(spark, rows, schema)
    timestamp_cols = {
        name: F.timestamp_seconds(name) for name in df.columns if name.endswith("_at")
    }
    return with_conflicting_columns(
        df.withColumns(timestamp_cols), "rule", "blocked", "period"
    )


def entries(spark, rows):
    return make_timestamped_df(
        spark, rows, "pattern string, action string, listed_at long, expires_at long"
    )


def get_block_decisions(spark, captures, blocklist) -> list[tuple[bool, str | None]]:
    indexed_rows = [(n, *capture) for n, capture in enumerate(captures)]
    captures_df = make_timestamped_df(
        spark, indexed_rows, "n int, url string, fetched_at long"
    )
    result_df = filter_captures(captures_df, entries(spark, blocklist))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result_df)
    )
    return [
        (row["blocked"], row["rule"] and row["rule"]["pattern"])
        for row in in_order(result_df)
    ]


def test_converts_entries_to_validity_intervals(spark):
    removed_at = 40 * PERIOD_SECONDS
    blocklist = [
        *[("A.example/", "block", 10, None), ("a.example", "allow", 10, None)],
        *[
            ("a.example", "remove", removed_at, None),
            ("a.example", "block", removed_at + 5, None),
        ],
        *[
            ("b.example", "block", 1, 7),
            ("b.example", "block", 1, 5),
            ("c.example", "block", 3, 3),
        ],
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("a.example", None, 20, None),
        ],
        ("a.example", "block", None, None),
    ]
    select_exprs = (
        "pattern",
        "action",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    )
    assert_same_rows(
        validity_intervals(entries(spark, blocklist)).selectExpr(*select_exprs),
        [
            ("a.example", "block", 10, removed_at),
            ("a.example", "block", removed_at + 5, None),
            ("b.example", "block", 1, 7),
        ],
    )


def test_edge_case_urls(spark):
    blocked_patterns = [
        "bad.example",
        "ok.example/ads",
        "192.0.2.1",
        "2.2",
        "[2001:db8::1]",
    ]
    blocklist = [
        *((p, "block", 0, None) for p in blocked_patterns),
        ("x.bad.example", "allow", 0, None),
    ]
    cases = {
        " HTTPS://someone@WWW.Bad.Example.:8080/a?b#c": "bad.example",
        "bad.example": "bad.example",
        "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000: "bad.example",
        "http://y.x.bad.example/": "x.bad.example",
        "http://ok.example//ads/1": "ok.example/ads",
        "http://192.0.2.1/": "192.0.2.1",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        **dict.fromkeys(
            ["http://notbad.example/", "http://bad.example@ok.example/", None, ""]
        ),
        **dict.fromkeys(
            ["http://ok.example/adsl?to=//bad.example", "http://192.0.2.2/", "//"]
        ),
    }
    captures = [*((url, 5) for url in cases), ("bad.example", 5), ("bad.example", None)]
    expected_rules = [*cases.values(), "bad.example", None]
    assert get_block_decisions(spark, captures, blocklist) == [
        (rule in blocked_patterns, rule) for rule in expected_rules
    ]


def test_block_decisions_match_blocklist_replay(spark):
    rng = random.Random(5)
    patterns_by_specificity = [
        "w.a.example/x/y",
        "w.a.example",
        "a.example/x",
        "a.example",
    ]

    def random_timestamp() -> int:
        return rng.randint(-60, 60) * PERIOD_SECONDS // 3

    actions = ["remove", "allow", "block"]
    blocklist = [
        (
            rng.choice(patterns_by_specificity),
            rng.choice(actions),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(120)
    ]
    patterns_by_url = {
        "w.a.example/x/y/z": patterns_by_specificity,
        "a.example/x": patterns_by_specificity[2:],
        "b.x": [],
    }
    captures = [
        (rng.choice(list(patterns_by_url)), random_timestamp()) for _ in range(600)
    ]

    def replay_blocklist(url: str, fetched_at: int) -> tuple[bool, str | None]:
        for pattern in patterns_by_url[url]:
            history = [
                (
                    listed_at,
                    actions.index(action),
                    float("inf") if expires_at is None else expires_at,
                )
                for entry_pattern, action, listed_at, expires_at in blocklist
                if entry_pattern == pattern and listed_at <= fetched_at
            ]
            _, action, expires_at = max(history, default=(0, 0, 0))
            if action and fetched_at < expires_at:
                return actions[action] == "block", pattern
        return False, None

    assert get_block_decisions(spark, captures, blocklist) == [
        replay_blocklist(*capture) for capture in captures
    ]


def test_empty_tables(spark):
    assert get_block_decisions(spark, [], [("a.example", "block", 0, None)]) == []
    assert get_block_decisions(spark, [("http://a.example/", 1)], []) == [(False, None)]
