"""Training sequences without document crossings: power-of-two decomposition of token ids.

A document of n tokens gives n // max_tokens full sequences, and its rest is cut into the powers
of two of its binary form, longest first. Every piece is a sequence of its own, so no sequence
crosses documents and none needs padding; batches are made of sequences of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrow import binary_column
from foldwise.llm.tokens import BYTE_BPE, tokenizer_json, worker_encoder
from foldwise.sources.tables import read_table

MAX_TOKENS = 2048
END_ID = 1
# Ids held before a batch of pieces is handed to Spark; bounds a worker's memory.
_IDS_PER_BATCH = 2_000_000


def piece_lengths(n_tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Lengths of a document's pieces in order: full sequences, then falling powers of two."""
    rest = n_tokens % max_tokens
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [max_tokens] * (n_tokens // max_tokens) + powers


def _pieces(ids: list, encoded: list[bytes], max_tokens: int, id_type: pa.DataType) -> pa.RecordBatch:
    counts = [len(e) // 4 for e in encoded]
    lengths = [piece_lengths(n, max_tokens) for n in counts]
    per_doc = np.array([len(x) for x in lengths], np.int64)
    flat = np.concatenate([np.array(x, np.int64) for x in lengths])
    ends = np.cumsum(flat)
    first = np.repeat(np.cumsum(counts) - counts, per_doc)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, id_type).take(pa.array(np.repeat(np.arange(len(ids)), per_doc))),
            pa.array(ends - flat - first),
            pa.array(flat),
            pa.array(np.repeat(np.array(counts, np.int64), per_doc)),
            binary_column(np.frombuffer(b"".join(encoded), "<u4"), np.append(0, ends)),
        ],
        names=["doc_id", "start", "length", "doc_tokens", "ids"],
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: doc_id, start (tokens of the document before it), length, doc_tokens,
    ids (packed little-endian unsigned 32-bit), sequence_id and offset (always 0).

    ``tokenizer`` is the text of a byte-level BPE tokenizer file; ``max_tokens`` is a power of
    two. Every document ends with ``end_id``, so a null or empty text is one piece of length 1.
    Rows with equal ids are packed separately. Other columns of ``docs`` are not read.
    Sequence ids of one length are all below those of the next longer one, so a range of ids is a
    bucket of equal sequences. The job is a single pass without a shuffle; a lost task gives the
    same ids again.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, True)
        for batch in batches:
            id_type = batch.column(0).type
            ids, encoded, size = [], [], 0
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(key)
                encoded.append(encoder.encode(value.as_py()) + end)
                size += len(encoded[-1]) // 4
                if size >= _IDS_PER_BATCH:
                    yield _pieces(ids, encoded, max_tokens, id_type)
                    ids, encoded, size = [], [], 0
            if ids:
                yield _pieces(ids, encoded, max_tokens, id_type)

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = (
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, start long, length long,"
        " doc_tokens long, ids binary"
    )
    bucket = F.shiftleft(F.bit_count(F.col("length") - 1).cast("long"), 58)
    return source.mapInArrow(encode, schema).select(
        "*",
        (bucket + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with the checksum of its token ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_json(tokenizer_dir, BYTE_BPE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
