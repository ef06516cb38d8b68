"""Repeated text, near copies, benchmark passages and boilerplate lines against brute force.

All texts are made up for these tests from a few random words.
"""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from foldwise.llm import boilerplate, contamination, near_copies, repeated_text


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(80)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = say(90)
    plain = [say(rng.randint(0, 150)) for _ in range(40)]
    joined = [f"{say(9)} {passage[rng.randint(0, 60):]} {say(5)}" for _ in range(8)]
    changed = [plain[0] + " X", plain[1].replace(" ", "  "), plain[2].upper(), plain[3], plain[3]]
    return [None, "", " ", "word", "In. " * 400, *plain, *joined, *changed, say(20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 5}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, source string, key string")


def test_repeated_strings_are_removed_wherever_they_start(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    places = defaultdict(list)
    for i, (_, t) in enumerate(rows):
        for j in range(len(t) - 199):
            places[t[j:j + 200]].append((i, j))
    gone = [np.zeros(len(t), bool) for _, t in rows]
    for same in places.values():
        for i, j in same if len(same) > 1 else ():
            gone[i][j:j + 200] = True
    want = sorted((key, len(t), bytes(np.frombuffer(t, np.uint8)[~g])) for (key, t), g in zip(rows, gone, strict=True))
    got = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_more_copies_send_no_more_suffixes(spark, texts, monkeypatch):
    sent, sorted_runs = [], repeated_text._sorted_runs

    def counted(rows, n_parts):
        sent.append(sum(len(r.anchors) for r in rows.select("anchors").collect()))
        return sorted_runs(rows, n_parts)

    monkeypatch.setattr(repeated_text, "_sorted_runs", counted)
    for n in (2, 40):
        rows = [(i, texts[-2] + "a" * 100 * n) for i in range(n)]
        got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [bytes(r.kept) for r in got] == [b""] * n
    assert 0 < sent[1] <= sent[0] + 300


def test_merged_runs_are_sorted_with_their_shared_lengths():
    rng = random.Random(1)
    for _ in range(50):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 9))) for _ in range(5)]
        coded = []
        for run in runs:
            common = [0, *(repeated_text.shared(a, b, 0) for a, b in zip(run, run[1:]))][:len(run)]
            coded.append([(n, x[n:]) for n, x in zip(common, run, strict=True)])
        out = [(runs[r][i], n) for r, i, n in repeated_text.merge_runs(coded)]
        assert [x for x, _ in out] == sorted(x for run in runs for x in run)
        assert all(n == repeated_text.shared(a, b, 0) for (a, _), (b, n) in zip(out, out[1:]))


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_link_all_fingerprints_within_the_radius(docs, texts):
    prints = [plain_simhash(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(component))
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_with_or_without_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (7, b), (5, b), (3, c), (3, c), (None, d), (3, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(None, a), (5, b), (3, c), (3, d)]


def test_some_mask_avoids_any_bits_within_the_radius():
    masks, rng = near_copies.covering_masks(4), random.Random(2)
    assert len(masks) == 31
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not bits & m for m in masks)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100)], "a long, b long")
    roots = {r.node: r.root for r in near_copies.connected(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_passages_equal_a_search_of_every_window(spark, docs, texts):
    words = contamination.words_of
    items = [(1, texts[9]), (2, " ".join(texts[46].split()[2:30])), (3, "word"), (4, ""), (5, None), (None, "word"), (1, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w and item else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    for r in contamination.find_passages(docs, benchmark).collect():
        w, hit, found = words(r.text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        p = r.passages
        assert (p.n_words, p.n_hit, p.item_ids) == (len(w), len(hit), sorted(found))
        assert {x for s in p.spans for x in range(s.start, s.end)} == hit
        assert r.key == "clash"
    assert {r.passages.n_hit for r in contamination.find_passages(docs, benchmark.limit(0)).collect()} == {0}


def test_lines_on_many_sites_go_everywhere(spark):
    rows = [(i, f"own {i}\n Share  this \n\nfew", f"s{i % 12}", 1) for i in range(40)]
    rows += [(50, None, "s1", 1), (51, "", None, 1), (52, "Share this", None, 1), (0, "other\nShare this", "s3", 1)]
    rows = [(i, t.replace("few", "") if t and i % 12 > 8 else t, s, n) for i, t, s, n in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, drop int")
    got = boilerplate.drop_widespread_lines(docs).collect()
    want = [(i, t and "\n".join(x for x in t.split("\n") if " ".join(x.split()) != "Share this")) for i, t, _, _ in rows]
    key = lambda x: (x[0], x[1] or "")
    assert sorted(((r.doc_id, r.text) for r in got), key=key) == sorted(want, key=key)
    assert sum(r.lines_removed for r in got) == 42
    assert boilerplate.drop_widespread_lines(docs.limit(0)).count() == 0


def test_copied_documents_keep_their_lines(spark):
    copied = "A report on rivers\nwith a second line\nand a third one"
    long = "\n".join(f"line {i} of a longer report" for i in range(12))
    rows = [(i, copied.replace(" ", "  ") if i % 2 else copied, f"s{i}") for i in range(30)]
    rows += [(100 + i, f"{long}\nchanged{i}", f"s{i}") for i in range(30)]
    # s0 copies every page of the other sites.
    pages = [f"Page {i} has words of its own\nShare this" for i in range(60)]
    rows += [(200 + i, t, f"s{i}") for i, t in enumerate(pages)] + [(300 + i, t, "s0") for i, t in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.drop_widespread_lines(docs).collect()}
    assert got == {i: t.removesuffix("\nShare this") for i, t, _ in rows}
