"""Languages of made-up words, each with its own letters, on texts held out from learning."""

import random

import numpy as np
import pytest

from foldwise.llm.languages import codewords, document_languages, fit_languages, gram_slots


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    syllables = {"aa": "ka mi to ru sen".split(), "bb": "sch ein ver keit ka".split(), "cc": "qu\u00e9 ci\u00f3n mi os la".split(),
                 "dd": "oux elle \u00e8re to la".split(), "ee": "wha thy ing sen os".split(), "ff": "szcz ow ek ny to".split()}
    text = lambda own, n: " ".join("".join(rng.choices(own, k=3)) for _ in range(n))
    return [(i, text(syllables[lang], rng.choice([4, 30, 200])), lang) for i, lang in enumerate(rng.choices(list(syllables), k=600))]


def test_held_out_texts_get_their_language(spark, rows):
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    model = fit_languages(docs.where("doc_id >= 200"))
    found = {r.doc_id: r for r in model.predict(docs).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:200]]) > 0.98
    one, other = (next(t for _, t, lang in rows if lang == name and len(t) > 1000) for name in ("aa", "bb"))
    odd = [(1, None), (1, ""), (2, "12 %% \u00b2"), (3, one), (3, one), (4, one[:500] + " " + other[:500]), (None, one * 300)]
    got = model.predict(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert [r.lang_pred for r in got[:5]] == ["und"] * 3 + ["aa"] * 2 and got[-1].lang_pred == "aa"
    assert [r.score for r in got[:3]] == [0, 0, 0] and all(0 <= r.score <= 1 for r in got)
    assert [r.ambiguous for r in got] == [False] * 5 + [True, False]


def test_nothing_or_one_language_to_learn(spark, rows):
    docs = spark.createDataFrame([*rows[:5], (7, "unknown", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in fit_languages(docs.limit(0)).predict(docs).collect()} == {"und"}
    one = fit_languages(docs.where(docs.lang == rows[0][2]))
    assert {r.lang_pred for r in one.predict(docs).collect()} == {rows[0][2]}
    assert one.predict(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 3, 4, 5, 9, 40])
def test_codewords_differ_and_split_the_languages(n):
    codes = codewords(n)
    assert len({tuple(row) for row in codes}) == n and (abs(codes.sum(0)) < n).all()
    apart = (codes[:, None] != codes[None]).sum(2) + 1000 * np.eye(n)
    assert apart.min() >= codes.shape[1] // 4


def test_long_texts_have_the_same_n_grams_as_short_steps(monkeypatch):
    text = "some words \u00e9 " * 40
    whole = np.sort(np.concatenate(list(gram_slots(text))))
    monkeypatch.setattr("foldwise.llm.languages._STEP", 17)
    assert (np.sort(np.concatenate(list(gram_slots(text)))) == whole).all()


def test_documents_of_a_table(spark, mid_dir):
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in document_languages(spark, mid_dir).collect() if r.held_out]
    assert found and np.mean([r.lang_pred == docs[r.doc_id] for r in found]) > 0.97
