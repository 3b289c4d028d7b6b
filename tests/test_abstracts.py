import random
from datetime import date

from colophon.operators.abstracts import get_current_abstracts, extract_abstracts
from tests.builders import (
    INDEX_LINES_SCHEMA,
    make_df,
    collect_sorted_rows,
    make_work_line,
)


def collect_abstracts(spark, *lines: str) -> list[tuple]:
    rows = [
        (line_id, date(2024, 7, 1), "a", line) for line_id, line in enumerate(lines)
    ]
    return collect_sorted_rows(
        get_current_abstracts(
            extract_abstracts(make_df(spark, INDEX_LINES_SCHEMA, rows))
        )
    )


def test_orders_words_by_position_then_code_point(spark):
    inverted_index = {
        "ten": [10, None, 10],
        "😀": [2],
        "￮": [2],
        "a": [900, 2],
        "A": [2],
        'say "x"': [0],
        "no": None,
        "nor": [],
    }
    line = make_work_line(
        abstract_inverted_index=inverted_index, title="T", language="en", type="letter"
    )
    escaped_line = line.replace("ten", r"t\u0065n")
    assert collect_abstracts(spark, escaped_line) == [
        ("W1", "T", "en", 'say "x" A a ￮ 😀 ten a', 7)
    ]


def test_does_not_fall_back_to_older_abstract(spark):
    empty_indexes = [None, {}, {"word": []}, {"word": [None]}]
    older_lines = (
        make_work_line(f"W{i}", abstract_inverted_index={"old": [0]})
        for i in range(len(empty_indexes))
    )
    newer_lines = (
        make_work_line(f"W{i}", abstract_inverted_index=index)
        for i, index in enumerate(empty_indexes)
    )
    assert (
        collect_abstracts(
            spark,
            *older_lines,
            *newer_lines,
            make_work_line(None, abstract_inverted_index={"nameless": [0]}),
            "{",
        )
        == []
    )


def test_reconstructs_long_abstract_without_truncation(spark):
    words = random.Random(0).choices(
        [f"w{i}" for i in range(5_000)] + ["the"] * 5_000, k=200_000
    )
    inverted_index = {}
    for position, word in reversed(list(enumerate(words))):
        inverted_index.setdefault(word, []).append(position)
    assert collect_abstracts(
        spark, make_work_line(abstract_inverted_index=inverted_index)
    ) == [("W1", None, None, " ".join(words), 200_000)]
