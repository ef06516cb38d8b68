"""The language of a text by error-correcting output codes.

Every language has a codeword, and a binary classifier over hashed byte n-grams predicts each bit of it.
A text gets the language whose codeword is nearest to the predicted bits, where a wrong bit costs more
the surer its classifier is and the better it knows the language. As codewords differ in several bits,
one bad classifier does not change the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.tables import stored
from foldwise.sources.tables import read_table

UNDETERMINED = "und"
# N-grams of 1 to 4 bytes share this many weights.
SLOTS = 1 << 16
LONGEST_GRAM = 4
# A text of so many n-grams is trusted half as much as a long one.
FEW_GRAMS = 100
# Log-odds of a bit in the average text of the languages that have it.
SURE = 10.0
# The runner-up's score, as a share of the best one, from which an answer counts as ambiguous.
AMBIGUOUS = 0.25
_STEP = 1 << 18
# Languages whose counts one task holds at a time.
_LANGUAGES_PER_TASK = 64


def letters(text: str | Column) -> Column:
    """Lower-case words of letters with single spaces around them; empty for a text without letters."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "), F.lit(" "))).otherwise("")


def gram_slots(text: str) -> Iterator[np.ndarray]:
    """The weight slots of all n-grams of a text, a bounded number at a time."""
    data = np.frombuffer(text.encode() + bytes(LONGEST_GRAM - 1), np.uint8).astype(np.uint32)
    for start in range(0, len(data) - LONGEST_GRAM + 1, _STEP):
        part = data[start:start + _STEP + LONGEST_GRAM - 1]
        n, gram = len(part) - LONGEST_GRAM + 1, np.zeros(1, np.uint32)
        for size in range(LONGEST_GRAM):
            gram = gram | part[size:size + n] << np.uint32(8 * size)
            yield ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` languages. The columns are different splits in two: first
    the binary digits of a language's number, so that no two rows are equal, then seeded random ones,
    all there are for few languages and ten times the digits for many."""
    digits = max(1, (n - 1).bit_length())
    splits = {tuple((np.arange(n) >> d & 1).tolist()): None for d in range(digits)}
    rng = np.random.default_rng(n)
    while len(splits) < min(2 ** (n - 1) - 1, 10 * digits):
        split = rng.integers(0, 2, n)
        split = tuple((split ^ split[0]).tolist())  # a split and its opposite are the same
        if any(split):
            splits[split] = None
    return np.array(list(splits)).T * 2 - 1


def _gram_counts(labelled: DataFrame) -> dict[str, np.ndarray]:
    """How often each slot occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for lang, n in counts.items():
                slots = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(slots), np.int64))), pa.array(slots), pa.array(n[slots])],
                    names=["lang", "slot", "n"],
                )
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if lang not in counts:
                    if len(counts) == _LANGUAGES_PER_TASK:
                        yield from found()
                    counts[lang] = np.zeros(SLOTS, np.int64)
                for slots in gram_slots(text.as_py()):
                    counts[lang] += np.bincount(slots, minlength=SLOTS)
        yield from found()

    rows = labelled.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = stored(rows, "language_grams").toPandas()
    return {lang: np.bincount(own["slot"], own["n"], SLOTS) for lang, own in sorted(table.groupby("lang"))}


@dataclass
class LanguageModel:
    """``weights`` has a row per slot and a column per bit. A bit's log-odds rise by ``slope`` with the
    mean weight of a text's n-grams above ``middle``; ``trust`` is how often each bit is right for
    each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    slope: np.ndarray
    trust: np.ndarray

    def decode(self, evidence: np.ndarray, n_grams: int) -> tuple[str, float, bool]:
        """Language, its share of all languages' scores, and whether another one comes close."""
        odds = (evidence - self.middle) * self.slope * (n_grams / (n_grams + FEW_GRAMS))
        loss = (self.trust * np.logaddexp(0, -self.codes * odds)).mean(1)
        share = np.exp(loss.min() - loss)
        order = np.argsort(loss, kind="stable")
        close = len(order) > 1 and bool(share[order[1]] >= AMBIGUOUS)
        return self.languages[order[0]], float(1 / share.sum()), close

    def predict(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: doc_id, lang_pred, score (0 to 1) and ambiguous. A text that is null or
        has no letter is undetermined with score 0, as is every text if no language was learned."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in batches:
                rows = [
                    model.decode(*mean_weight(t.as_py(), model.weights)) if len(t.as_py()) and model.languages
                    else (UNDETERMINED, 0.0, False) for t in batch.column(1)
                ]
                lang, score, close = map(list, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lang), pa.array(score), pa.array(close)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

        source = docs.select(F.col(doc_id).alias("doc_id"), letters(text).alias("letters"))
        kind = source.schema["doc_id"].dataType.simpleString()
        return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def mean_weight(text: str, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """The mean weight of a text's n-grams for each bit, and their number."""
    total, n = np.zeros(weights.shape[1]), 0
    for slots in gram_slots(text):
        total += weights.take(slots, axis=0).sum(0, dtype=np.float64)
        n += len(slots)
    return total / n, n


def _bit_moments(labelled: DataFrame, weights: np.ndarray) -> DataFrame:
    """Number, mean and deviation of the evidence for every bit in the texts of each language."""
    shared = labelled.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mean_weight(t.as_py(), shared.value)[0].tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["lang", "evidence"])

    bits = [F.struct(F.avg(F.get("evidence", F.lit(b))).alias("mean"), F.stddev_pop(F.get("evidence", F.lit(b))).alias("sd"))
            for b in range(weights.shape[1])]
    return labelled.mapInArrow(run, "lang string, evidence array<double>").groupBy("lang").agg(F.array(*bits).alias("bits"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from all texts that have a language and a letter. The languages are taken to be some
    hundred at most: the driver holds one count vector for each. Repeated rows count repeatedly."""
    labelled = docs.select(F.col(lang).cast("string").alias("lang"), letters(text).alias("letters"))
    labelled = labelled.where("lang IS NOT NULL AND letters != ''")
    counts = _gram_counts(labelled)
    languages = list(counts)
    if len(languages) < 2:
        one = np.ones((len(languages), 1))
        return LanguageModel(languages, one, np.zeros((SLOTS, 1), np.float32), np.zeros(1), np.zeros(1), one)
    shares = np.array([(n + 0.5) / (n.sum() + 0.5 * SLOTS) for n in counts.values()])
    codes = codewords(len(languages))
    weights = np.stack([np.log(shares[own > 0].mean(0) / shares[own < 0].mean(0)) for own in codes.T], 1).astype(np.float32)
    moments = {r.lang: np.array([tuple(b) for b in r.bits]) for r in _bit_moments(labelled, weights).collect()}
    mean, sd = np.stack([moments[name] for name in languages], 2).transpose(1, 2, 0)
    up, down = (np.array([m[own == side].mean() for own, m in zip(codes.T, mean.T, strict=True)]) for side in (1, -1))
    middle, slope = (up + down) / 2, 2 * SURE / (up - down)
    trust = np.array([[(1 + math.erf(z / math.sqrt(2))) / 2 for z in row] for row in codes * (mean - middle) / np.sqrt(sd**2 + 1e-4)])
    return LanguageModel(languages, codes, weights, middle, slope, trust)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known; the
    other fifth is held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return model.predict(docs).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
