"""Token id files: tokenized documents in order, Simple-8b coded, readable by part.

``write_token_files`` encodes a corpus and writes it in ascending order of its
key.  Each Parquet part file is one shard; a row holds one document: its key,
the number of ids before it in the shard, its own number of ids, the coded
words and the word offset of every block of 512 ids.  ``read_token_files``
decodes a folder of such files and adds each document's position in the whole
stream of ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.simple8b import BLOCK, pack, unpack
from eventide.llm.token_ids import FREQUENT_PIECES, TextEncoder, encode_slices, kept, load_tokenizer
from eventide.session import checkpoint_root, ship_package
from eventide.sources.tables import read_table


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), values)


def _coded(batch: pa.RecordBatch, encoder: TextEncoder, end_id: int, shard: int, before: int) -> Iterator[pa.RecordBatch]:
    done = 0
    for ids, offsets in encode_slices(encoder, batch.column(1)):
        n = len(offsets) - 1
        ids = np.insert(ids, offsets[1:], end_id).astype(np.uint64)
        offsets = offsets + np.arange(n + 1)
        words, in_block, blocks = pack(ids, offsets)
        first = np.concatenate(([0], np.cumsum(blocks)))
        word_at = np.concatenate(([0], np.cumsum(in_block)))
        within = word_at[:-1] - np.repeat(word_at[first[:-1]], blocks)
        payload = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((word_at[first] * 8).astype(np.int32)),
                                                         pa.py_buffer(words.astype("<u8"))])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).slice(done, n), pa.array(np.full(n, shard, np.int32)), pa.array(before + offsets[:-1]),
             pa.array(np.diff(offsets)), payload, _lists(blocks, pa.array(within.astype(np.int32)))],
            names=["key", "shard", "offset", "n_tokens", "words", "block_offsets"])
        done += n
        before += int(offsets[-1])


def write_token_files(docs: DataFrame, path: str, spec: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 2) -> None:
    """Encode ``text``, end each document with ``end_id`` and write shards in ascending ``key`` order.

    Null keys come first; rows with equal keys are all kept, ordered by their
    text.  A null text is an empty document: the end id alone.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard, before = kept(TextEncoder, spec), TaskContext.get().partitionId(), 0
        for batch in batches:
            for out in _coded(batch, encoder, end_id, shard, before):
                if out.num_rows:
                    before = out.column(2)[-1].as_py() + out.column(3)[-1].as_py()
                yield out
        encoder.forget(FREQUENT_PIECES)

    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(coded, f"key {key_type}, shard int, offset long, n_tokens long, words binary, block_offsets array<int>")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Decoded documents: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers, the form
    in which training loaders map them into memory.  With ``checksums`` only
    their CRC-32 is returned, as ``ids_crc32``: the ids never leave the worker
    that decodes them.
    """
    ship_package(spark)

    @F.arrow_udf("long" if checksums else "binary")
    def decoded(words: pa.Array, offsets: pa.Array, counts: pa.Array) -> pa.Array:
        n, out = counts.to_numpy(zero_copy_only=False), []
        for a in range(0, len(words), 256):
            b = min(a + 256, len(words))
            payload = [x.as_buffer() for x in words[a:b]]
            flat = np.frombuffer(b"".join(payload), "<u8")
            sizes = np.array([x.size // 8 for x in payload])
            starts, lists = np.cumsum(sizes) - sizes, offsets[a:b]
            blocks = np.array([len(x) for x in lists])
            at = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(starts, blocks)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            held = np.minimum(BLOCK, np.repeat(n[a:b], blocks) - nth * BLOCK)
            raw = unpack(flat, np.diff(np.append(at, len(flat))), held).astype("<u4").tobytes()
            ends = np.cumsum(n[a:b]) * 4
            own = (raw[e - 4 * k:e] for e, k in zip(ends.tolist(), n[a:b].tolist()))
            out += map(zlib.crc32, own) if checksums else own
        return pa.array(out, pa.int64() if checksums else pa.binary())

    rows = spark.read.parquet(path)
    # One row per shard: small enough for one ordered window and for every executor.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard").select(
        "key", (F.col("base") + F.col("offset")).alias("start"), "n_tokens",
        decoded("words", "block_offsets", "n_tokens").alias("ids_crc32" if checksums else "ids"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token files below the checkpoint folder and report what they hold.

    Per document: position and number of its ids and the CRC-32 of their bytes,
    all taken from the files.
    """
    path = f"{checkpoint_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, base_dir, "documents"), path, load_tokenizer())
    return read_token_files(spark, path, checksums=True).withColumnRenamed("key", "doc_id")
