"""Stretches of a text that repeat a few words over and over, as stuck generators and broken crawls write.

A run is a stretch of words with a smallest period that no neighbouring word continues. Runs come
from the suffix automaton of the words: its links form a tree in which the path from the root to a
text end holds all strings that end there. Visiting the ends in order, each visit gives the whole path
its own colour, so a segment of one colour holds the strings that last occurred at one earlier end. If
that end lies no further back than the segment's longest string, the words between are a square (one
string twice in a row), and the squares of one period at successive ends are a run.

These are the path accesses of a link-cut tree. As the tree is complete before the first visit, its
segments lie in stacks along heavy paths instead of splay trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
# Words handed back to Spark at a time.
_WORDS_PER_BATCH = 2_000_000
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_links(items: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a sequence: each state's longest string and link, and the state of
    every prefix."""
    longest, link, steps, ends = [0], [-1], [{}], []
    last = 0
    for n, item in enumerate(items, 1):
        new = len(longest)
        longest.append(n)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and item not in steps[at]:
            steps[at][item] = new
            at = link[at]
        if at >= 0:
            found = steps[at][item]
            if longest[found] == longest[at] + 1:
                link[new] = found
            else:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[found])
                steps.append(steps[found].copy())
                link[found] = link[new] = copy
                while at >= 0 and steps[at].get(item) == found:
                    steps[at][item] = copy
                    at = link[at]
        ends.append(new)
        last = new
    return longest, link, ends


def heavy_heads(longest: list[int], link: list[int]) -> list[int]:
    """The first state of each state's heavy path in the tree of links."""
    order = np.argsort(np.array(longest), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    heads = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            heads[state] = heads[link[state]]
    return heads


def squares(items: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of every square whose half is no repetition itself, by rising end. A pair may
    come twice in a row."""
    longest, link, ends = suffix_links(items)
    heads = heavy_heads(longest, link)
    # Per heavy path: (longest string of a segment, its last end), the segment next to the root at the end.
    segments: list[list] = [[] for _ in heads]
    for end, state in enumerate(ends):
        while state > 0:
            head, reach, done = heads[state], longest[state], 0
            own = segments[head]
            while own and done < reach:
                length, before = own[-1]
                done = min(length, reach)
                if done >= end - before:
                    yield end, end - before
                if length > reach:
                    break
                own.pop()
            own.append((reach, end))
            state = link[head]


def least_words(period: int, min_periods: int, min_words: int) -> int:
    """Words that a run has beyond its first period, at least."""
    return max(min_words, min_periods * period) - period


def repeating_parts(items: np.ndarray, min_periods: int, min_words: int) -> list[tuple[int, int]]:
    """Parts of the sequence, as (start, stop), outside of which no run lies.

    Beyond the first period q of a run, each group of up to three words has occurred at most q
    words before. For all periods up to a power of two, a part is a long enough stretch of such
    groups, with that many words before it."""
    width = min(3, *(least_words(q, min_periods, min_words) for q in range(1, min_words + 1)))
    n = len(items) - width + 1
    if n < 2:
        return []
    groups = items[:n]
    for k in range(1, width):
        groups = (groups << 21) + items[k:n + k]  # overflow could only make different groups equal
    order = np.argsort(groups, kind="stable")
    again = np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
    if not len(again):
        return []
    gap = np.full(n, len(items))
    gap[order[again + 1]] = order[again + 1] - order[again]
    parts, low, high = [], 0, 1
    while low * min_periods <= len(items):
        least = min(least_words(q, min_periods, min_words) for q in range(low + 1, min(high, low + min_words) + 1))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gap <= high, [False]])))
        for start, stop in edges.reshape(-1, 2)[np.diff(edges)[::2] > least - width].tolist():
            parts.append((max(0, start - high), stop + width - 1))
        low, high = high, 2 * high
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(parts):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def find_runs(items: np.ndarray, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least so many periods and words, in order."""
    runs = []
    for start, stop in repeating_parts(items, min_periods, min_words):
        open_runs: dict[int, list[int]] = {}  # period: first and last end of its squares
        closed = []
        for end, period in squares(items[start:stop].tolist()):
            ends = open_runs.get(period)
            if ends and ends[1] >= end - 1:
                ends[1] = end
            else:
                if ends:
                    closed.append((period, *ends))
                open_runs[period] = [end, end]
        closed += [(period, *ends) for period, ends in open_runs.items()]
        for period, first, last in closed:
            length = last - first + 2 * period
            if length >= max(min_words, min_periods * period):
                runs.append((start + first - 2 * period + 1, length, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(text: str | None, min_periods: int, min_words: int) -> tuple[list[dict], bytes, int]:
    words = (text or "").encode().split()
    number: dict[bytes, int] = {}
    items = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    runs = find_runs(items, min_periods, min_words) if len(number) < len(words) else []
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        n_words = len(words)
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
        return [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words), n_words
    return [], b" ".join(words), len(words)


def collapse_repetitions(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_periods: int = MIN_PERIODS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per document: doc_id, runs (start, length and period in words, by start and period)
    and collapsed, the words without what any run adds to its first period, joined by single spaces.

    Words are separated by ASCII white space. A null or empty text has no runs and an empty collapsed
    text; repeated rows and null ids are kept, an empty table gives an empty result, and other columns
    are not read. Every document is handled by itself, in one pass without a shuffle."""
    if min_periods < 2 or min_words < 2:
        raise ValueError("a run has at least two periods and two words")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, found = 0, 0, []
            for row, value in enumerate(batch.column(1), 1):
                runs, kept, n_words = _collapsed(value.as_py(), min_periods, min_words)
                found.append((runs, kept))
                size += n_words
                if size >= _WORDS_PER_BATCH or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(found)), pa.array([r for r, _ in found], pa.list_(_RUN)),
                         pa.array([k for _, k in found], pa.binary()).cast(pa.string())],
                        names=["doc_id", "runs", "collapsed"],
                    )
                    first, size, found = row, 0, []

    return source.mapInArrow(
        run, f"doc_id {source.schema['doc_id'].dataType.simpleString()},"
        " runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def _more_periods(a: Column, b: Column) -> Column:
    """Whether run ``a`` has more periods than run ``b``, without rounding."""
    return a["length"] * b["period"] > b["length"] * a["period"]


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the run with the most periods (the first of equals) and
    checksums of all runs and of the collapsed text."""
    found = collapse_repetitions(docs)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(_more_periods(r, best), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("best")[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
