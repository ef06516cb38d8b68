"""Aligned tokens against both tokenizers run on whole texts, and counts of all links taken one by one."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm.token_alignment import Aligner, PerfectHash, Tokenizers, aligned_documents, count_links, encode_texts
from foldwise.llm.tokens import BYTE_BPE, tokenizer_json

# Invented texts: odd white space, special-token strings, letters that no token spells, a long text.
TEXTS = [
    None, "", " ", "a", "\n", "Unbelievable goings-on at 12.34 pm, don't they?\nNew line here", "two  spaces\tand tabs \n x ",
    "<|endoftext|> x </s> <0x0A> <unk>", "é́ ΣΣ 日本語 🙂", "a ▁ b", "same text", "same text", "tokenizer words " * 20_000,
    " leading", "trailing ", "a\n\nb", "nul\x00l \x85  x",
]


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizers.read()


def direct(tokenizers, text):
    """Groups of (a ids, b ids) from encoding the whole text with the vocabulary's other file, whose
    tokens write every byte as a letter."""
    library = Tokenizer.from_str(tokenizer_json(None, BYTE_BPE))
    library.encode_special_tokens = True
    spaced = " " + (text or "")
    a = library.encode(spaced, add_special_tokens=False).ids
    pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces_model)
    b = pieces.encode(text or "")
    spelled = b"".join(bytes.fromhex(p[3:5]) if pieces.is_byte(i) else p.replace("\u2581", " ").encode()
                       for i, p in zip(b, map(pieces.id_to_piece, b), strict=True))
    if not text or spelled != spaced.encode():
        return []
    groups, own, at_a, at_b = [], ([], []), 0, 0
    sizes = [[len(x) for x in known] for known in tokenizers.token_bytes]
    b = b[::-1]
    for i in a:
        own[0].append(i)
        at_a += sizes[0][i]
        while at_b < at_a:
            own[1].append(b.pop())
            at_b += sizes[1][own[1][-1]]
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return groups


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_groups_equal_those_of_both_libraries(tokenizers):
    aligner = Aligner(tokenizers.token_bytes)

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet=st.sampled_from("aBcé'1,.|\u0301\u2581 \n\t\r\x1c "), max_size=25))
    def check(text):
        groups, packed = "", tokenizers.encode(text)
        if packed:
            a, b = (np.frombuffer(p, "<u2") for p in packed)
            groups = aligner.text(a, b, *aligner.groups(a, b))
        assert groups == as_text(direct(tokenizers, text))

    check()


def test_documents_look_up_counts_of_all_texts(spark, tokenizers):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(40)
    tokens = encode_texts(docs, tokenizers)
    found = count_links(tokens, tokenizers)
    want = {i: direct(tokenizers, t) for i, t in enumerate(TEXTS)}
    counts = Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    assert {(r.a, r.b): r.links for r in found.table(spark).collect()} == counts
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = found.align(tokens).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        groups = want[r.doc_id]
        own = [(counts[a[-1], b[-1]], b[-1]) for a, b in groups]
        assert r.groups == as_text(groups)
        assert (r.n_a, r.n_b) == tuple(sum(len(g[i]) for g in groups) for i in (0, 1))
        assert r.n_groups == r.n_links == len(groups)
        assert (r.n_best, r.count_sum) == (sum(n == most[b] for n, b in own), sum(n for n, _ in own))
    none = encode_texts(docs.limit(0), tokenizers)
    empty = count_links(none, tokenizers)
    assert empty.table(spark).count() == 0 and empty.align(none).count() == 0
    assert {r.count_sum for r in empty.align(tokens).collect()} == {0}


def test_perfect_hash_places_all_keys_and_no_others():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 47, 50_000))
    places = PerfectHash(keys)
    assert sorted(places.places(keys)) == list(range(len(keys)))
    others = np.setdiff1d(rng.integers(0, 1 << 47, 50_000), keys)
    assert (places.places(others) == -1).all()
    assert len(PerfectHash(keys[:0]).places(keys)) == len(keys)


def test_query_hashes_groups(spark, small_dir):
    row = aligned_documents(spark, small_dir).where("n_links > 0").first()
    assert len(row.groups_sha256) == 64 and "groups" not in row.asDict()
