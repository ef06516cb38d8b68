"""Vector search against exact search, the text models on labels held out, and reply threads.

All texts, insults and messages are made up for these tests.
"""

import random

import numpy as np
from pyspark.sql import functions as F

from foldwise.llm import cotraining, onebit_search, quotations, severity


def test_search_finds_nearly_all_exact_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 24)) * rng.uniform(0.5, 2, (900, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2020, [0.0] * 24, 0), (2040, [float("nan")] * 24, 0), (2060, [None] * 24, 0), (2080, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd, rows[20]], "vec_id long, embedding array<double>, rank int")
    got = onebit_search.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 900, 20)) and {len(x) for x in found.values()} == {10}
    hits = 0
    for q, own in found.items():
        order = np.argsort(-(vectors @ vectors[q]), kind="stable")
        hits += len(set(own) & set(order[order != q][:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    few = table.where("vec_id < 4")
    assert onebit_search.nearest(few, few.where("vec_id = 0")).count() == 3
    assert onebit_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(i, [1.0, 1 - i / 100, 0.5]) for i in range(40)]
    equal, scaled = [rows[1]] * 60, [(1, [1.0 + i / 100, 1.0, 0.5]) for i in range(60)]
    for repeated in (equal, scaled):
        table = spark.createDataFrame([*rows, *repeated], "vec_id long, embedding array<double>").coalesce(1)
        got = onebit_search.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
        assert [r.vec_id for r in got] == list(range(1, 21))
    ids = np.array([1] * 60 + list(range(2, 40)))
    vectors = np.array([rows[i][1] for i in ids])
    _, found, _ = onebit_search.search_block(np.array([0]), np.array([rows[0][1]]), ids, vectors, 20)
    assert found.tolist() == list(range(1, 21))


def test_severity_ranks_held_out_texts(spark):
    rng = random.Random(6)
    plain = [f"plain{i}" for i in range(60)]
    rows = []
    for i in range(400):
        grade = rng.choice([0, 0, 1, 2])
        rows.append((i, " ".join(rng.sample(plain, 20) + ["nasty"] * grade), grade))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, grade int")
    model = severity.fit_severity(docs.where("doc_id < 300"))
    assert 0 < len(model.weights) < 60 and model.thresholds == sorted(model.thresholds)
    scored = {r.doc_id: r for r in model.score(docs).collect()}
    test = [scored[i] for i in range(300, 400)]
    assert len(scored) == 402
    assert np.mean([(r.severity > 0) == (r.grade > 0) for r in test]) > 0.9
    means = [np.mean([r.expected_severity for r in test if r.grade == g]) for g in (0, 1, 2)]
    assert means == sorted(means) and means[2] > means[0] + 1
    constant = severity.fit_severity(docs.where("grade = 1")).score(docs).select("severity").distinct().collect()
    assert [r.severity for r in constant] == [1]


def test_quality_is_learned_from_few_labels(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        good = rng.random() < 0.6
        words = [f"w{rng.randint(0, 90)}" for _ in range(30)]
        text = " ".join(words) + "." if good else " ".join(w + "%%" for w in words[:3] * 10)
        rows.append((i, text, "site", "en", int(good)))
    rows.append((600, None, None, None, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    model = cotraining.fit_quality(docs.drop("quality"), docs.where("doc_id < 120").select("doc_id", "quality"))
    scored = model.score(docs).collect()
    assert len(scored) == 601
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in scored if 120 <= r.doc_id < 600]) > 0.95
    unlabelled = cotraining.fit_quality(docs, docs.limit(0))
    assert {r.quality_score for r in unlabelled.score(docs).collect()} == {1.0}
    nothing = cotraining.fit_quality(docs.limit(0), docs.select("doc_id", "quality"))
    assert nothing.score(docs.limit(0)).count() == 0


def test_views_teach_each_other_beyond_the_labels(spark, monkeypatch):
    """Labelled texts of one site only; what marks bad texts elsewhere is learned from the other view."""
    monkeypatch.setattr(cotraining, "MAX_TAUGHT", 200)
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        good = i % 2
        known = i < 300 or i % 3 == 0
        own = ("fine" if good else "spammy") if known else ("neat" if good else "junky")
        text = " ".join([own] * 2 + [f"w{rng.randint(0, 50)}" for _ in range(12)])
        rows.append((i, text, f"site{good}", "en", good))
    rows.append((5000, "long " * 200_000, "site1", "en", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality_score string, quality int")
    model = cotraining.fit_quality(docs, docs.where("doc_id < 300").select("doc_id", "quality"), categories=("source",))
    elsewhere = docs.withColumn("source", F.lit("unseen")).where("doc_id BETWEEN 300 AND 1199 AND doc_id % 3 > 0")
    scored = model.score(elsewhere, categories=("source",)).collect()
    assert len(scored) == 600
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "First question\nin two lines"),
        (1, 1, "> first  question\n> in two lines\nAn answer"),
        (1, 2, ">> First question\n> An answer\nThanks"),
        (1, 3, "> First question\nAnother answer"),
        (1, 4, "> never said\nNew topic"),
        (2, 0, None), (2, 1, ""), (None, 0, "> An answer\nlost"), (1, 2, "> An answer\nThanks"),
    ]
    mail = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    got = quotations.link_replies(mail).where("conv_id = 1").collect()
    assert [(r.turn, r.reply_to, r.thread, r.depth, r.text) for r in got] == [
        (0, None, 0, 0, "First question\nin two lines"),
        (1, 0, 0, 1, "An answer"),
        (3, 0, 0, 1, "Another answer"),
        (2, 1, 0, 2, "Thanks"), (2, 1, 0, 2, "Thanks"),
        (4, None, 4, 0, "New topic"),
    ]
    rest = {(r.conv_id, r.turn): r for r in quotations.link_replies(mail).collect()}
    assert rest[2, 0].text is None and rest[2, 1].text == "" and rest[None, 0].text == "lost"
    assert quotations.link_replies(mail.limit(0)).count() == 0
