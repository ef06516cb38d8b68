"""Repeated words in texts against a search that compares every pair of places."""

import random

import numpy as np
import pytest

from foldwise.llm.repetitions import collapse_repetitions, find_runs, repetition_report


def every_run(items, min_periods, min_words):
    found = []
    for period in range(1, len(items) // min_periods + 1):
        at = 0
        while at + period < len(items):
            stop = at
            while stop + period < len(items) and items[stop] == items[stop + period]:
                stop += 1
            length = stop - at + period
            part = items[at:at + length]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if stop > at and length >= max(min_words, min_periods * period) and not shorter:
                found.append((at, length, period))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_periods,min_words", [(4, 6), (2, 2), (3, 6), (2, 9)])
def test_runs_equal_a_search_of_all_places(min_periods, min_words):
    rng = random.Random(min_words)
    for _ in range(1500):
        items = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randint(0, 40), rng.randint(1, 7)
            for i in range(start + period, min(len(items), start + rng.randint(1, 30))):
                items[i] = items[i - period]
        assert find_runs(np.array(items, np.int64), min_periods, min_words) == every_run(items, min_periods, min_words)


def test_documents_keep_the_first_period_of_each_run(spark):
    # Invented texts.
    long_text = " ".join(f"w{i % 9000}" for i in range(45_000))
    rows = [
        (1, "a b c  a b c\na b c a b c a d", "x"), (2, None, "x"), (3, "", "x"), (4, " \t ", "x"), (None, "go " * 7, "x"),
        (5, "one two two two", "x"), (5, "one two two two", "x"), (6, long_text, "x"), (7, "a a " * 6, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_repetitions(docs).collect()))
    assert got == [
        (0, [(0, 7, 1)], "go"), (1, [(0, 13, 3)], "a b c d"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [], "one two two two"), (5, [], "one two two two"),
        (6, [(0, 45_000, 9000)], " ".join(f"w{i}" for i in range(9000))), (7, [(0, 6, 1)], "a a"),
    ]
    report = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 0, 13, 3, 4333)
    assert report[2].start is None and report[2].runs_sha256 == report[3].collapsed_sha256
    assert collapse_repetitions(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_repetitions(docs, min_periods=1)


def test_report_takes_the_run_with_most_periods(spark):
    text = "a b " * 4 + "x " * 9 + "y " * 9 + "a b c " * 4
    row = repetition_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (4, 8, 9, 1)
