"""Removal of every byte that stands in a string of 200 bytes occurring elsewhere too.

Sorting all suffixes of a corpus finds all repeats, but two equal strings of 200 bytes also agree on
the place of their smallest hashed 64-byte gram, so it is enough to sort the suffixes that begin at
such anchors, and of these the ones whose gram occurs twice. Each task sorts its suffixes and sends
them front-coded: the length shared with the one before, and the rest. The receiving task merges
these runs with a loser tree that knows how many bytes each suffix shares with the last one it put
out, so no known prefix is compared again. The shared lengths of neighbours then tell which strings
around the anchors are equal.

Anchors with the same bytes around them, as in copies or in long runs of one character, are counted
first and sent as one; what is found for it holds for all their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrow import binary_column, flat_bytes
from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM  # the furthest an anchor lies behind the start of its string
# Starts whose anchors are found at a time, and suffixes merged in one task.
_STEP = 1 << 20
SUFFIXES_PER_TASK = 150_000
_PLACE_BITS = 28


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, gram hash, first start, last start) of each anchor in texts that lie end to end and
    stop at ``ends``: the anchor belongs to all strings that start from first to last."""
    random = np.random.default_rng(11)
    of_byte = random.integers(0, 1 << 64, 256, np.uint64)
    factors = random.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for at in range(0, max(0, len(text) - LENGTH + 1), _STEP):
        gram = of_byte[text[at:at + _STEP + LENGTH - 1]]
        width = 1
        for factor in factors[:GRAM.bit_length() - 1]:
            gram = gram[:-width] * factor + gram[width:]
            gram ^= gram >> np.uint64(31)
            width *= 2
        order = gram * factors[-1]
        least = order >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(order), dtype=np.uint64)
        width = 1
        while width * 2 <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
        place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        start = np.arange(len(place))
        own_end = ends[np.searchsorted(ends, start + at, side="right")]
        start = start[start + at + LENGTH <= own_end]
        place = place[start]
        if len(start):
            new = np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(start)) - 1
            out.append((place[first] + at, gram[place[first]].view(np.int64), start[first] + at, start[last] + at))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 4


def shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree on ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """(run, index, length shared with the string put out before) over sorted runs of strings, each
    given with the length it shares with its predecessor in the run.

    In the loser tree every string carries the length it shares with the last winner. Of two strings
    the one that shares more is smaller; only for equal lengths are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    head = [r[0][1] if r else None for r in runs] + [None] * (size - len(runs))
    known, index, losers = [0] * size, [0] * size, [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length is then that with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = shared(x, y, known[a])
        less = x[n:n + 1] < y[n:n + 1] or (x[n:n + 1] == y[n:n + 1] and a < b)
        known[b if less else a] = n
        return (a, b) if less else (b, a)

    winners = list(range(size))
    while len(winners) > 1:
        half = len(winners) // 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in pairs]
        winners = [winner for winner, _ in pairs]
    top = winners[0]
    while head[top] is not None:
        yield top, index[top], known[top]
        index[top] += 1
        run = runs[top]
        if index[top] < len(run):
            known[top], rest = run[index[top]]
            head[top] = head[top][:known[top]] + rest
        else:
            head[top] = None
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_starts(common: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For suffixes in sorted order, which strings around their anchors occur twice: a matrix with a
    column for each distance of the start before the anchor.

    ``common``: bytes shared with the suffix before; ``before``: the bytes in front of each anchor,
    nearest first; ``low`` to ``high``: the distances that belong to the anchor.
    """
    n = len(common)
    found = np.zeros((n, REACH + 1), bool)
    rows = np.ascontiguousarray(before).view(f"V{before.shape[1]}").ravel()
    by_left = np.argsort(rows.view(f"S{before.shape[1]}"), kind="stable") if n else np.zeros(0, np.int64)
    differ = before[by_left[1:]] != before[by_left[:-1]]
    left = np.append(0, np.where(differ.any(1), differ.argmax(1), before.shape[1]))
    for distance in range(REACH + 1):
        own = np.flatnonzero((low <= distance) & (distance <= high))
        if len(own) < 2:
            continue
        right_class = np.cumsum(common < LENGTH - distance)
        left_class = np.empty(n, np.int64)
        left_class[by_left] = np.cumsum(left < distance)
        both = right_class[own] * (n + 1) + left_class[own]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        found[own[order], distance] = np.append(same, False) | np.append(False, same)
    return found


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """gram, key, place, first and last (byte positions in the text) of every anchor, and context, a
    hash of all strings that belong to it and of its place in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, starts = flat_bytes(batch.column(1))
            place, gram, first, last = anchors(flat, starts[1:])
            doc = np.searchsorted(starts, place, side="right") - 1
            keys = batch.column(0).to_numpy()[doc]
            data, digest = memoryview(flat.tobytes()), xxhash.xxh3_64_intdigest
            context = np.array([
                digest(data[a:b + LENGTH], p - a) for p, a, b in zip(place.tolist(), first.tolist(), last.tolist(), strict=True)
            ], np.uint64).view(np.int64)
            places = [(x - starts[doc]).astype(np.int32) for x in (place, first, last)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (gram, keys, *places, context)],
                names=["gram", "key", "place", "first", "last", "context"],
            )

    return texts.mapInArrow(run, "gram long, key long, place int, first int, last int, context long")


_RUN = "part int, shared binary, lengths binary, suffixes binary, before binary, contexts binary, ranges binary"


def _sorted_runs(texts: DataFrame, n_parts: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at ``anchors`` (gram, place, first, last, context,
    copied), one for each part and batch of texts; a gram always goes to the same part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal rows have one key, and their contexts are sent once
        for batch in batches:
            rows: dict[int, list[tuple]] = {}
            for key, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                data = text.as_py().encode()
                columns = [c.to_numpy(zero_copy_only=False).tolist() for c in own.values.flatten()]
                for gram, p, a, b, context, copied in zip(*columns, strict=True):
                    rows.setdefault(gram % n_parts, []).append(
                        (data[p:b + LENGTH], data[a:p][::-1], (gram, context), copied, p - b, p - a)
                    )
            for part, own in rows.items():
                own.sort(key=lambda r: r[0])
                common = [0, *(shared(a[0], b[0], 0) for a, b in zip(own, own[1:]))]
                tails = [r[0][n:] for r, n in zip(own, common, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                        np.array(common, np.uint8).tobytes(), np.array([len(t) for t in tails], np.uint8).tobytes(),
                        b"".join(tails), b"".join(r[1].ljust(REACH, b"\0") for r in own),
                        np.array([r[2] for r in own], np.int64).tobytes(),
                        np.array([r[3:] for r in own], np.int32).tobytes(),
                    ))],
                    names=[c.split()[0] for c in _RUN.split(", ")],
                )

    return texts.mapInArrow(run, _RUN)


def _repeats(runs: DataFrame, n_parts: int) -> DataFrame:
    """gram, context, near, far: distances before the anchor at which all strings of the context are
    repeated, from near up to far, one task for each part."""

    def merged(held: list[dict]) -> pa.RecordBatch:
        strings = []
        for r in held:
            ends = np.cumsum(np.frombuffer(r["lengths"], np.uint8), dtype=np.int64).tolist()
            tails = [r["suffixes"][a:b] for a, b in zip([0, *ends], ends)]
            strings.append(list(zip(r["shared"], tails, strict=True)))
        first = np.cumsum([0, *map(len, strings)])
        order = np.array([(first[run] + i, n) for run, i, n in merge_runs(strings)], np.int64).reshape(-1, 2)
        contexts, ranges, before = (
            np.concatenate([np.frombuffer(r[c], t) for r in held]).reshape(-1, n)[order[:, 0]]
            for c, t, n in (("contexts", np.int64, 2), ("ranges", np.int32, 3), ("before", np.uint8, REACH))
        )
        copied, low, high = ranges.T
        found = repeated_starts(order[:, 1], before, low, high)
        distance = np.arange(REACH + 1)
        found |= (copied[:, None] > 0) & (low[:, None] <= distance) & (distance <= high[:, None])
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, near = np.nonzero(edges == 1)
        _, far = np.nonzero(edges == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*contexts[row].T.copy(), near.astype(np.int32), (far - 1).astype(np.int32))],
            names=["gram", "context", "near", "far"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["part"] != row["part"]:
                    yield merged(held)
                    held = []
                held.append(row)
        if held:
            yield merged(held)

    return runs.repartitionById(n_parts, "part").sortWithinPartitions("part").mapInArrow(run, "gram long, context long, near int, far int")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, spans (start and end of each removed stretch, in bytes) and kept (the bytes
    that remain, which may cut a character) for every row of ``docs``.

    A string repeats if it starts anywhere else, in the same text too; overlaps count, all strings are
    judged on the input, and none crosses texts. Null texts are empty, and texts below 200 bytes stay
    whole. Rows that are equal in id and text repeat each other.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("key"), content.alias("text"))
    found = stored(_anchor_rows(rows.select("key", "text")), "anchors")
    twice = found.groupBy("gram").count().where("count > 1").select("gram")
    own = stored(found.join(twice, "gram", "left_semi"), "repeated_anchors")
    contexts = stored(
        own.groupBy("gram", "context").agg(
            *(F.first(c).alias(c) for c in ("key", "place", "first", "last")), (F.count("*") > 1).cast("int").alias("copied")
        ),
        "contexts",
    )
    n_parts = max(1, -(-contexts.count() // SUFFIXES_PER_TASK))
    anchor = F.struct("gram", "place", "first", "last", "context", "copied")
    of_text = contexts.groupBy("key").agg(F.collect_list(anchor).alias("anchors"))
    runs = _sorted_runs(rows.join(of_text, "key").select("key", "text", "anchors"), n_parts)
    stretch = F.struct((F.col("place") - F.col("far")).alias("start"), (F.col("place") - F.col("near") + LENGTH).alias("end"))
    stretches = own.join(stored(_repeats(runs, n_parts), "repeats"), ["gram", "context"]).groupBy("key").agg(
        F.collect_set(stretch).alias("repeats")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, starts = flat_bytes(batch.column(1))
            change = np.zeros(len(flat) + 1, np.int32)
            repeats = batch.column(2)
            doc = np.repeat(np.arange(batch.num_rows), np.nan_to_num(repeats.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            begin, end = (c.to_numpy() + starts[doc] for c in repeats.flatten().flatten())
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].view(np.int8), [0]])))
                spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
            kept = np.append(0, np.cumsum(~gone))[starts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 binary_column(flat[~gone], kept)],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(stretches, "key", "left").select("doc_id", "text", "repeats").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated text, and the checksum of what remains."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
