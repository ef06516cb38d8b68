"""Token-id files in canonical length-limited Huffman code.

A file set is a folder with two Parquet tables. ``codebook`` has the code length of every token
that occurs, from counts over the whole collection; canonical codes follow from the lengths.
``blocks`` has the coded documents in ascending order of their id: each row is a block that can
be decoded alone, with the bit offset of every CHECKPOINT-th token, from which all stretches of
a block are decoded side by side with one table look-up a token.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrow import binary_column, flat_bytes
from foldwise.llm.tokens import WORD_BPE, tokenizer_json, worker_encoder
from foldwise.session import work_path
from foldwise.sources.tables import read_table

END_ID = 2
# The longest code in bits; a decoding table has 2 ** MAX_BITS entries.
MAX_BITS = 16
# Tokens between two bit offsets of a document.
CHECKPOINT = 128
# Tokens after which a block is closed; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18
# Documents coded at a time and rows sorted into one part of the files.
_TOKENS_PER_STEP = 1 << 19
DOCS_PER_PART = 20_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix-code length of each symbol, none over ``max_bits`` (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    packages = np.zeros(0, np.int64)
    from_leaf = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        by_weight = np.argsort(items, kind="stable")
        from_leaf.append(by_weight < n)
        pairs = items[by_weight][: len(items) // 2 * 2]
        packages = pairs.reshape(-1, 2).sum(1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(from_leaf):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: codes rise with length, then with the symbol's position."""
    codes = np.zeros(len(lengths), np.int64)
    code = last = 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)).tolist():
        code <<= int(lengths[i]) - last
        last = int(lengths[i])
        codes[i] = code
        code += 1
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray, at: np.ndarray, n_bytes: int) -> np.ndarray:
    """Bytes with each code's bits, most significant first, at its bit position ``at`` (rising)."""
    out = np.zeros(n_bytes + 3, np.uint8)
    if len(codes):
        # A code of up to 16 bits that starts inside a byte ends within three bytes.
        shifted = codes << (24 - lengths - (at & 7))
        byte = at >> 3
        first = np.flatnonzero(np.append(True, byte[1:] != byte[:-1]))
        joined, byte = np.bitwise_or.reduceat(shifted, first), byte[first]
        for k, shift in enumerate((16, 8, 0)):
            out[byte + k] |= (joined >> shift & 255).astype(np.uint8)
    return out[:n_bytes]


def decoding_table(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol and its code length for every value of the next MAX_BITS bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    spans = 1 << (MAX_BITS - lengths[order])
    fill = (1 << MAX_BITS) - int(spans.sum())
    table = np.append(np.repeat(symbols[order], spans), np.zeros(fill, symbols.dtype))
    return table.astype(np.uint32), np.append(np.repeat(lengths[order], spans), np.ones(fill, np.int64))


def decode(payload: np.ndarray, at: np.ndarray, counts: np.ndarray, table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The tokens of stretches that begin at bit ``at`` and hold ``counts`` tokens, end to end."""
    data = np.append(payload, np.zeros(4, np.uint8)).astype(np.uint32)
    order = np.argsort(-counts, kind="stable")
    at, sizes = at[order].astype(np.int64), counts[order]
    out = np.zeros((len(counts), int(counts.max(initial=0))), np.uint32)
    for i in range(out.shape[1]):
        live = int(np.searchsorted(-sizes, -i, side="left"))
        at = at[:live]
        byte = at >> 3
        window = data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]
        peek = window >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[:live, i] = table[peek]
        at = at + bits[peek]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return out[back][np.arange(out.shape[1]) < counts[:, None]]


def _stretches(doc_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token counts of the stretches between checkpoints, and how many each document has."""
    per_doc = -(-doc_tokens // CHECKPOINT)
    counts = np.full(int(per_doc.sum()), CHECKPOINT, np.int64)
    counts[np.cumsum(per_doc) - 1] = doc_tokens - (per_doc - 1) * CHECKPOINT
    return counts, per_doc


def _tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_type: str) -> DataFrame:
    """doc_id, n_tokens and the packed 16-bit token ids of every document."""
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, False)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [
                    np.frombuffer(encoder.encode(t.as_py()), "<u4").astype("<u2").tobytes() + end
                    for t in part.column(1)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    return docs.mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids binary")


def _token_counts(tokens: DataFrame) -> DataFrame:
    """token, n over the whole collection; each task sends at most one row per token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(flat_bytes(batch.column(0))[0].view("<u2"), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])

    return tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    docs_per_part: int = DOCS_PER_PART,
) -> None:
    """Encodes every whole text and writes the file set to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone. Rows with equal
    ids stay separate and neighbours; null ids come first. ``tokenizer`` is the text of a
    word-end BPE tokenizer file with ids below 65,536. Token ids are staged in
    ``path/ids``, so the tokenizer runs once, and only coded bits are shuffled.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    staged = f"{path}/ids"
    _tokenised(source, tokenizer, end_id, id_type).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)

    counts = _token_counts(tokens).orderBy("token").collect()  # at most one row per vocabulary entry
    symbols = np.array([r.token for r in counts], np.int64)
    lengths = code_lengths(np.array([r.n for r in counts], np.int64))
    spark.createDataFrame(
        [(int(s), int(n)) for s, n in zip(symbols, lengths, strict=True)], "token int, bits int"
    ).coalesce(1).write.parquet(f"{path}/codebook")
    code_of, bits_of = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    code_of[symbols], bits_of[symbols] = canonical_codes(lengths), lengths

    # Parts are ranges of ids with about equally many documents; their token totals give each
    # part its first position.
    n_parts = max(1, -(-tokens.count() // docs_per_part))
    shares = [i / n_parts for i in range(1, n_parts)]
    bounds = np.unique(tokens.approxQuantile("doc_id", shares, 0.1 / n_parts)) if shares else np.zeros(0)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.float64)))

    tokens = tokens.withColumn("part", part_of(F.coalesce("doc_id", F.lit(float("-inf")))))
    first_token, position = {}, 0
    for p, n in tokens.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect():
        first_token[p], position = position, position + n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            n_tokens = whole.column(2).to_numpy()
            steps = np.flatnonzero(np.diff(np.cumsum(n_tokens) // _TOKENS_PER_STEP)) + 1
            for a, b in zip([0, *steps.tolist()], [*steps.tolist(), whole.num_rows], strict=True):
                batch = whole.slice(a, b - a)
                ids = flat_bytes(batch.column(3))[0].view("<u2")
                n = batch.column(2).to_numpy()
                bits, ends = bits_of[ids], np.cumsum(n)
                total = np.append(0, np.cumsum(bits))
                doc_bits = total[ends] - total[ends - n]
                starts = np.append(0, np.cumsum(-(-doc_bits // 8)))  # documents begin at whole bytes
                in_doc = total[:-1] - np.repeat(total[ends - n], n)
                payload = pack_bits(code_of[ids], bits, in_doc + np.repeat(8 * starts[:-1], n), int(starts[-1]))
                counts, per_doc = _stretches(n)
                marks = in_doc[np.cumsum(counts) - counts].astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(2), binary_column(payload, starts),
                     binary_column(marks, np.append(0, np.cumsum(per_doc)))],
                    names=["part", "doc_id", "n_tokens", "payload", "checkpoints"],
                )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, part_now, position = [], 0, None, 0

        def block() -> pa.RecordBatch:
            ids, sizes, payloads, marks = zip(*rows, strict=True)
            begin = np.cumsum([0, *map(len, payloads)])[:-1] * 8
            at = np.concatenate([np.frombuffer(m, "<u4").astype(np.int64) + b for m, b in zip(marks, begin, strict=True)])
            return pa.RecordBatch.from_arrays(
                [pa.array([part_now], pa.int32()), pa.array([position - held], pa.int64()), pa.array([list(ids)]),
                 pa.array([list(sizes)], pa.list_(pa.int64())), pa.array([at.tolist()], pa.list_(pa.int64())),
                 pa.array([b"".join(payloads)], pa.binary())],
                names=["part", "start", "doc_ids", "doc_tokens", "checkpoints", "payload"],
            )

        for batch in batches:
            for p, key, n, payload, marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and (p != part_now or held >= BLOCK_TOKENS):
                    yield block()
                    rows, held = [], 0
                if p != part_now:
                    part_now, position = p, first_token[p]
                rows.append((key, n, payload, marks))
                held, position = held + n, position + n
        if rows:
            yield block()

    (
        tokens.select("part", "doc_id", "n_tokens", "ids")
        .mapInArrow(encode, f"part int, doc_id {id_type}, n_tokens long, payload binary, checkpoints binary")
        .repartitionById(n_parts, "part")
        .sortWithinPartitions("part", "doc_id", "n_tokens", "payload")
        .mapInArrow(
            blocks,
            f"part int, start long, doc_ids array<{id_type}>, doc_tokens array<long>,"
            " checkpoints array<long>, payload binary",
        )
        .write.option("compression", "none")
        .option("parquet.block.size", str(1 << 24))  # a reader holds a whole row group
        .parquet(f"{path}/blocks")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start (tokens of all documents before it),
    n_tokens and ids (packed little-endian unsigned 32-bit). Blocks are decoded independently."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("token").collect()
    symbols, lengths = (np.array([r[i] for r in book], np.int64) for i in (0, 1))
    files = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = decoding_table(symbols, lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, sizes = row.column(1).flatten(), row.column(2).flatten().to_numpy()
                counts, _ = _stretches(sizes)
                payload, _ = flat_bytes(row.column(4))
                tokens = decode(payload, row.column(3).flatten().to_numpy(), counts, table, bits)
                starts = np.append(0, np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(starts[:-1] + row.column(0)[0].as_py()), pa.array(sizes), binary_column(tokens, starts)],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.select("start", "doc_ids", "doc_tokens", "checkpoints", "payload").mapInArrow(
        run, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def reread_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what reading the files back gives, with
    the checksum of each document's ids."""
    path = work_path(spark, "token_files", uuid.uuid4().hex)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_json(tokenizer_dir, WORD_BPE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
