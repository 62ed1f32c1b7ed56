"""Training shards: token sequences of fixed length, written in shuffled order.

The texts are encoded, ended by an end token and laid end to end; each task cuts its
part into sequences.  A keyed Feistel network permutes the sequence numbers, walking
on while a result is out of range, so every sequence gets its own slot from 0 up.
A shard is a range of slots in one binary file.  All records have the same length, so the
place of any slot is known and a reader can go on from wherever it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tokens import Encoder, read_vocabulary
from reviewlens.llm.words import mix
from reviewlens.workspace import fresh_dir

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
ROUNDS = 6
# Sequences that a task hands over at a time.
BLOCK = 256
# Two bytes after each record: Spark's text writer needs a line end, and two keep the ids aligned.
RECORD_END = "\n\n"


def permute(i: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of the numbers ``i`` under a keyed permutation of 0 to n - 1."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % 2**64))
    out = np.asarray(i).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _sequences(batches, vocabulary: bytes, length: int):
    """(ids, doc_ids, number of real tokens) of each sequence of one task; the last is filled up with end tokens."""
    encoder, size = Encoder(vocabulary), 2 * length
    end = encoder.end.to_bytes(2, "little")
    held, docs = b"", []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not text:
                continue
            held += encoder.encode(text) + end
            docs.append(doc)
            for at in range(0, len(held) - size + 1, size):
                yield held[at:at + size], docs, length
                docs = [doc]
            held = held[len(held) - len(held) % size:]
            if not held:
                docs = []
    if held:
        yield held + end * ((size - len(held)) // 2), docs, len(held) // 2


def write_shards(docs: DataFrame, path: str, vocabulary: str, key: int = 0, sequence_tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Writes ``path``/shard=k/ and returns the index (slot, shard, record, doc_ids, tokens).

    ``docs`` has the columns doc_id and text.  Its sequences are encoded and numbered once and kept in
    a table in shared storage, so a lost executor costs a read of that table.  They stay compressed there
    and on their way to the shards.
    Null and empty texts have no tokens.  ``doc_ids`` lists the documents that a
    sequence holds parts of, in order, null ids included; repeated rows occur as often as they are given.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        sequences = _sequences(batches, shared.value, sequence_tokens)
        while block := list(islice(sequences, BLOCK)):
            ids, doc_ids, tokens = zip(*block)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(block), pa.int32()), pa.array(range(n, n + len(block)), pa.int64()),
                 pa.array(doc_ids, pa.list_(pa.int64())), pa.array(tokens, pa.int32()), pa.array(ids, pa.binary())],
                ["part", "n", "doc_ids", "tokens", "ids"])
            n += len(block)

    stored = fresh_dir(spark, "sequences")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(encode, "part int, n long, doc_ids array<long>, tokens int, ids binary")
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", 9).parquet(stored))
    sequences = spark.read.parquet(stored)

    parts = sequences.groupBy("part").count().orderBy("part").collect()
    total = sum(p["count"] for p in parts)
    first = dict(zip([p.part for p in parts], np.cumsum([0] + [p["count"] for p in parts]).tolist()))

    def slots(batch: pa.RecordBatch) -> pa.Array:
        start = np.array([first[p] for p in batch.column(0).to_pylist()], np.int64)
        return pa.array(permute(start + np.asarray(batch.column(1)), total, key))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([slots(batch), *batch.columns[2:]], ["slot", "doc_ids", "tokens"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            packed = [codec.compress(ids.as_buffer(), asbytes=True) for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([slots(batch), pa.array(packed, pa.binary())], ["slot", "ids"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            ids = [codec.decompress(packed.as_buffer(), 2 * sequence_tokens, asbytes=True) for packed in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)],
                                             ["slot", "ids", "shard"])

    shard = F.floor(F.col("slot") / shard_sequences).cast("long")
    (sequences.select("part", "n", "ids").mapInArrow(pack, "slot long, ids binary").withColumn("shard", shard)
     .repartitionById(max(1, -(-total // shard_sequences)), F.col("shard").cast("int")).mapInArrow(unpack, "slot long, ids binary, shard long")
     .sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string"))
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(path))
    return (sequences.select("part", "n", "doc_ids", "tokens").mapInArrow(place, "slot long, doc_ids array<long>, tokens int")
            .select("slot", shard.alias("shard"), (F.col("slot") % shard_sequences).alias("record"), "doc_ids", "tokens"))


def read_shard(data: bytes, sequence_tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequences of one shard file, a row each; ``data`` may be a memory map."""
    return np.frombuffer(data, "<u2").reshape(-1, sequence_tokens + len(RECORD_END) // 2)[:, :sequence_tokens]
