"""Each stage of the corpus pipeline on the result of the one before it.

All texts, labels and benchmark items are made up for this test.
"""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SHARED_LINE = "Share this page with all your friends"


def _corpus():
    rng = random.Random(12)

    def prose(n):
        return " ".join(f"word{rng.randint(0, 3000)}" for _ in range(n)) + "."

    texts = {i: f"{prose(60)}\n{SHARED_LINE}" for i in range(150)}
    junk = {i: " ".join(f"{w}%%" for w in prose(3).split() * 12) for i in range(200, 260)}
    item = prose(20)
    others = {300: texts[0], 301: f"{prose(30)} {item} {prose(30)}"}
    docs = [(i, t, "en", f"site{i % 15}", len(t)) for i, t in (texts | junk | others).items()]
    labels = [(i, int(i < 200), 0) for i in [*range(100), *range(200, 240)]]
    return docs, labels, [("item", item)]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The kept rows after every stage, by the stage's name."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, labels, benchmark = _corpus()
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id string, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"documents": kept.collect()}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/after {name}"
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        results[name] = kept.collect()
    return results


def _ids(rows):
    return sorted(r.doc_id for r in rows)


def test_only_junk_fails_the_quality_stage(stages):
    assert _ids(stages["quality"]) == [*range(150), 300, 301]


def test_shared_lines_go_and_the_rest_stays(stages):
    before = {r.doc_id: r.text for r in stages["quality"]}
    after = stages["boilerplate lines"]
    assert _ids(after) == sorted(before)
    for r in after:
        assert r.text == before[r.doc_id].removesuffix(f"\n{SHARED_LINE}") and r.n_chars == len(r.text)


def test_one_of_each_group_of_copies_stays(stages):
    assert _ids(stages["near copies"]) == [*range(150), 301]


def test_only_benchmark_passages_are_contaminated(stages):
    assert _ids(stages["benchmark passages"]) == list(range(150))


def test_all_tokens_are_packed(stages):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in stages["benchmark passages"]}
    packed = dict.fromkeys(expected, 0)
    for r in stages["packing"]:
        packed[r.doc_id] += r.length
    assert packed == expected
