"""Tests for detecting verbatim and modified benchmark leaks. All questions are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.llm import queries
from halfstar.llm.decontamination import drop_contaminated, find_leaks
from halfstar.sources.local import local_table
from tests.llm.helpers import (
    make_documents_df,
    in_order,
    random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} hands {} {} {} of flour, and then {} asks {} how much is left."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Bo", 12, "kg", "Bo", "Ada")
RIDDLE_QUESTION = (
    "what walks on legs in the morning and flies without any wings at night"
)
SHORT_QUESTION = "name the largest moon of that planet"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (None, RIDDLE_QUESTION),
    (3, SHORT_QUESTION),
]
BENCHMARK_ITEMS += [(4, "the end"), (5, None), (6, "")]
MEDIAN_QUESTION = "Find the median of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39."
RACE_QUESTION = (
    "Tom ran 5 km in 30 minutes and Ann ran 8 km in 45 minutes. Who was faster?"
)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        local_table(spark, items, "item_id long, text string"), "hash"
    )


def assert_leaks(spark, items: list[tuple], cases: list[tuple]) -> None:
    docs_df = make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    assert [
        (row["text"], [(leak["item_id"], leak["changed"]) for leak in row["leaks"]])
        for row in in_order(find_leaks(docs_df, make_benchmark_df(spark, items)))
    ] == cases


def test_finds_and_drops_all_leak_types_with_edge_case_rows(spark):
    rng = random.Random(7)
    cases = [
        (
            f"{random_text(rng, 30)} {ORIGINAL_QUESTION} {random_text(rng, 30)}",
            [(1, 0), (9, 0)],
        ),
        (
            ORIGINAL_QUESTION.upper().replace(" ", "\n").replace(",", ""),
            [(1, 0), (9, 0)],
        ),
        (ORIGINAL_QUESTION.lower(), [(1, 0), (9, 0)]),
        (
            QUESTION_TEMPLATE.format("Cy", "Di", "3,500.5", "pounds", "Di", "Cy"),
            [(1, 4), (9, 4)],
        ),
        (
            QUESTION_TEMPLATE.format("Ada", "Bo", "seven", "kg", "Bo", "Ada"),
            [(1, 1), (9, 1)],
        ),
        (QUESTION_TEMPLATE.format("Cy", "Di", 7, "kg", "Ed", "Flo"), []),
        (QUESTION_TEMPLATE.format("Cy", "Cy", 7, "kg", "Cy", "Cy"), []),
        (f"{random_text(rng, 100_000)} {RIDDLE_QUESTION}", [(None, 0)]),
        (f"{random_text(rng, 5)} {RIDDLE_QUESTION.split(maxsplit=4)[-1]}", [(None, 0)]),
        (f"{random_text(rng, 5)} {RIDDLE_QUESTION.split(maxsplit=5)[-1]}", []),
        (f"please {SHORT_QUESTION}!", [(3, 0)]),
        *[
            (text, [])
            for text in (SHORT_QUESTION[:-7], "the end", "A B 1 2 " * 20, "", None)
        ],
    ]
    cases += cases[:1]
    rows = [(i % 4 or None, text) for i, (text, _) in enumerate(cases)]
    docs_df = make_documents_df(spark, rows, "leaks", "contaminated", "doc")
    actual = in_order(find_leaks(docs_df, make_benchmark_df(spark)))
    assert [
        [(leak["item_id"], leak["changed"]) for leak in row["leaks"]] for row in actual
    ] == [leaks for _, leaks in cases]
    assert [row["contaminated"] for row in actual] == [
        bool(leaks) for _, leaks in cases
    ]
    assert (actual[0]["leaks"][0]["start"], actual[0]["leaks"][0]["end"]) == (30, 46)

    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert [(row["n"], row["leaks"]) for row in in_order(clean_df)] == [
        (n, "own") for n, (_, leaks) in enumerate(cases) if not leaks
    ]


def test_detects_items_made_mostly_of_names_and_numbers(spark):
    primes = "2 3 5 7 11 13 17 19 23 29 31 37"
    template = (
        "put all of these in order from the least to the greatest: 9 4 7 1 8 2 6 {}"
    )
    names = "Was Ada Byron in New York?"
    sums = "17 + 25 = 42, 19 + 4 = 23"
    items = list(
        enumerate(
            [MEDIAN_QUESTION, RACE_QUESTION, primes, template.format(3), names, sums]
        )
    )
    cases = [
        (f"so {MEDIAN_QUESTION} good luck", [(0, 0)]),
        (MEDIAN_QUESTION.upper(), [(0, 0)]),
        (MEDIAN_QUESTION.removeprefix("Find the median of"), [(0, 0)]),
        ("Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10.", [(0, 10)]),
        ("Find the median of 1, 1, 1, 1, 1, 1, 1, 1, 1, 1.", []),
        ("Find the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12.", []),
        (RACE_QUESTION, [(1, 0)]),
        (RACE_QUESTION.replace("Ann", "Eve"), [(1, 1)]),
        (RACE_QUESTION.replace("Ann", "Eve").removesuffix("Who was faster?"), [(1, 1)]),
        (f"they are {primes} and so on", [(2, 0)]),
        (template.format(5), [(3, 1)]),
        ("Was Alan Smith in San Diego?", [(4, 4)]),
        ("The Golden Gate in San Francisco", []),
        (f"check that {sums}", [(5, 0)]),
    ]
    assert_leaks(spark, items, cases)


def test_counts_changed_values_per_item_in_template_family(spark, large_scale):
    def make_question(amount: int) -> str:
        return QUESTION_TEMPLATE.format("Ada", "Bo", amount, "kg", "Bo", "Ada")

    items = [
        (None, make_question(1)),
        (None, make_question(2)),
        (3, make_question(3)),
        (7, make_question(7)),
    ]
    items += [(10, f"{RIDDLE_QUESTION} in spring"), (11, f"{RIDDLE_QUESTION} at sea")]
    cases = [
        (make_question(7), [(None, 1), (None, 1), (3, 1), (7, 0)]),
        (make_question(2), [(None, 0), (None, 1), (3, 1), (7, 1)]),
        (make_question(8), [(None, 1), (None, 1), (3, 1), (7, 1)]),
        (RIDDLE_QUESTION, [(10, 0), (11, 0)]),
    ]
    assert_leaks(spark, items, cases)


def test_report_identifies_verbatim_item_in_template_family(spark, tmp_path):
    verbatim, variant = (
        QUESTION_TEMPLATE.format("Cy", "Di", amount, "kg", "Di", "Cy")
        for amount in (7, 8)
    )
    items = {"item_id": [3, 7], "text": [ORIGINAL_QUESTION, verbatim]}
    docs = {
        "doc_id": [0, 1, 2, 3],
        "text": [verbatim, variant, f"{verbatim} {variant}", RIDDLE_QUESTION],
    }
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    assert sorted(
        map(tuple, queries.benchmark_leaks(spark, str(tmp_path)).collect())
    ) == [
        (0, True, [3, 7], False, [7]),
        (1, True, [3, 7], True, []),
        (2, True, [3, 7], True, [7]),
        (3, False, [], False, []),
    ]


def test_detects_short_and_cjk_items_and_logs_skipped_count(spark, caplog):
    english = "Who wrote Pride and Prejudice?"
    chinese = "小明有12个苹果，给了小红5个，他还剩下多少个苹果？"
    japanese = "日本でいちばん高い山の名前は何ですか"
    items = list(
        enumerate(
            [english, chinese, japanese, "Define photosynthesis.", "the end", None]
        )
    )
    cases = [
        (english, [(0, 0)]),
        ("and so: WHO wrote\npride and prejudice, they asked", [(0, 0)]),
        ("Who wrote War and Peace?", []),
        (f"请回答{chinese}谢谢", [(1, 0)]),
        (chinese.replace("12", "30"), [(1, 1)]),
        (f"では{japanese}と聞いた", [(2, 0)]),
        ("日本の山はとても美しいと思います", []),
        ("please define photosynthesis", [(3, 0)]),
        ("the end", []),
    ]
    assert_leaks(spark, items, cases)
    assert "2 benchmark items are empty or too short to look for" in caplog.messages


def test_empty_tables(spark):
    assert (
        in_order(find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)))
        == []
    )
    result_df = find_leaks(
        make_documents_df(spark, [(1, RIDDLE_QUESTION)]), make_benchmark_df(spark, [])
    )
    assert not result_df.first().contaminated


def test_report_flags_documents_sharing_a_10_gram_with_benchmark(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    items, docs = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in docs
    }
    report = queries.benchmark_leaks(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in report} == expected
    assert any(expected.values())
