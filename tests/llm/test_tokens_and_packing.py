"""Word-wise token ids, power-of-two pieces and Huffman token files, against direct encoding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import packing, token_files
from foldwise.llm.tokens import BYTE_BPE, WORD_BPE, WordEncoder, tokenizer_json

# Invented texts: odd white space, special-token strings, a long text, repeats, nothing at all.
TEXTS = [None, "", " ", "a", "Don't stop,  12 34.\n\nNext\tline \n", "<|endoftext|> x<|endoftext|>", "é́ ΣΣ",
         "same text", "same text", "word " * 9000, "\x1cb !\x1c!"]
SPECS = [(BYTE_BPE, True), (WORD_BPE, False)]


def direct(encoder: WordEncoder, text: str | None) -> list[int]:
    return encoder._tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name,keeps_space", SPECS)
def test_word_ids_equal_whole_text_ids(name, keeps_space):
    encoder = WordEncoder(tokenizer_json(None, name), keeps_space)

    @settings(max_examples=150, deadline=None)
    @given(st.text(alphabet=st.sampled_from("aBcé'1,.|́ \n\t\r\x1c "), max_size=30))
    def check(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct(encoder, text)

    check()
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct(encoder, text)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "other", 7) for i, t in enumerate(TEXTS)] + [(3, "same id, other text", "other", 7)]
    # Extra columns carry the names of result columns.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_pieces_are_powers_of_two_and_cover_each_document(spark, docs):
    spec = tokenizer_json(None, BYTE_BPE)
    encoder = WordEncoder(spec, True)
    want = sorted((r.doc_id, direct(encoder, r.text) + [1]) for r in docs.collect())
    pieces = packing.pack(docs, spec).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.offset == 0 and p.length <= 2048 and p.length & (p.length - 1) == 0 for p in pieces)
    parts = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.doc_tokens, p.start)):
        assert len(p.ids) == 4 * p.length
        parts[p.doc_id, p.doc_tokens].append(p)
    got = []
    for (doc_id, n), own in parts.items():
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert len(ids) == n
        got.append((doc_id, ids))
    assert sorted(got) == want
    by_length = sorted(pieces, key=lambda p: p.sequence_id)
    assert [p.length for p in by_length] == sorted(p.length for p in pieces)
    assert packing.pack(docs.limit(0), spec).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, spec, max_tokens=1000)


def test_token_files_round_trip_in_id_order(spark, docs, tmp_path):
    spec = tokenizer_json(None, WORD_BPE)
    encoder = WordEncoder(spec, False)
    path = str(tmp_path / "files")
    rows = docs.union(spark.createDataFrame([(None, "no id", "", 0)], docs.schema))
    token_files.write_token_files(rows, path, spec, docs_per_part=4)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *sorted(r.doc_id for r in docs.collect())]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    want = sorted(zlib.crc32(np.array([*direct(encoder, r.text), 2], "<u4").tobytes()) for r in rows.collect())
    assert sorted(zlib.crc32(r.ids) for r in got) == want
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs.limit(0), empty, spec)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_code_lengths_are_optimal_and_limited():
    assert token_files.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    lengths = token_files.code_lengths(np.array(fibonacci))
    assert lengths.max() == 16 and (0.5 ** lengths).sum() == 1
    rng = random.Random(5)
    counts = np.array([rng.randint(1, 10**6) for _ in range(300)])
    lengths = token_files.code_lengths(counts)
    codes = token_files.canonical_codes(lengths)
    words = sorted(format(c, f"0{n}b") for c, n in zip(codes.tolist(), lengths.tolist(), strict=True))
    assert not any(b.startswith(a) for a, b in zip(words, words[1:]))
