"""Token ids of documents in binary files whose blocks are stored byte plane by byte plane.

A file holds, one after another:

    header   six little-endian 64-bit integers: MAGIC, number of the writing task, number
             of the file in it, bytes of the document table, blocks, ids
    table    doc_id and n_tokens of each document, as an Arrow stream
    index    for each block the bytes of its four planes, as little-endian 32-bit integers
    planes   of each block of BLOCK_IDS ids first all lowest bytes, then all second bytes
             and so on, each plane compressed with zstandard; zeros fill the last block

Files follow each other by task and number, and their documents by doc_id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

MAGIC = int.from_bytes(b"idplanes", "little")
HEADER = np.dtype("<i8")
BLOCK_IDS = 1 << 16
PLANES = 4
# A file is closed once it has so many ids; only a longer document makes a larger one.
FILE_IDS = 1 << 22
# Words that a task remembers at most, and how many new ones it encodes at once.
KNOWN_WORDS, NEW_WORDS = 1_000_000, 2000


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    This gives the ids of whole texts for tokenizers that drop white space and never join
    what it separates, which covers all that split texts into words first.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        texts = [word.decode("utf-8", "replace") for word in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        cuts = np.searchsorted([start for start, _ in found.offsets], starts) * PLANES
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((word, ids[a:b]) for word, a, b in zip(words, cuts.tolist(), cuts[1:].tolist()))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian 32-bit integers."""
        words = [text.split() for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        for i in range(0, len(new), NEW_WORDS):
            self.learn(new[i : i + NEW_WORDS])
        return [b"".join(map(self.known.__getitem__, of_text)) for of_text in words]


@lru_cache(1)
def encoder(tokenizer: str) -> WordEncoder:
    """The encoder that a worker's tasks share, with the words it knows."""
    return WordEncoder(tokenizer)


def packed(task: int, number: int, doc_ids: list, texts: list[bytes]) -> bytes:
    """The content of a file with these documents, given their ids as bytes."""
    table = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array([len(t) // PLANES for t in texts], pa.int64())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    table = sink.getvalue().to_pybytes()
    ids = np.frombuffer(b"".join(texts), np.uint8)
    size = BLOCK_IDS * PLANES
    blocks = np.append(ids, np.zeros(-len(ids) % size, np.uint8)).reshape(-1, BLOCK_IDS, PLANES)
    compress = zstandard.ZstdCompressor().compress
    planes = [compress(plane.tobytes()) for block in blocks for plane in block.T]
    header = np.array([MAGIC, task, number, len(table), len(blocks), len(ids) // PLANES], HEADER)
    return b"".join([header.tobytes(), table, np.array([len(p) for p in planes], "<u4").tobytes(), *planes])


def unpacked(content: bytes) -> tuple[int, int, pa.Table, np.ndarray]:
    """The writing task's and the file's number, the table of documents, and all ids."""
    magic, task, number, table_bytes, blocks, ids = np.frombuffer(content, HEADER, 6).tolist()
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    start = 6 * HEADER.itemsize
    table = pa.ipc.open_stream(content[start : start + table_bytes]).read_all()
    start += table_bytes
    sizes = np.frombuffer(content, "<u4", blocks * PLANES, start)
    ends = start + sizes.nbytes + np.cumsum(sizes, dtype=np.int64)
    expand = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(expand(content[end - size : end]), np.uint8) for end, size in zip(ends.tolist(), sizes.tolist())]
    whole = np.stack(planes).reshape(blocks, PLANES, BLOCK_IDS).transpose(0, 2, 1) if planes else np.empty(0, np.uint8)
    return task, number, table, np.ascontiguousarray(whole).reshape(-1).view("<u4")[:ids]


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of all documents, each followed by ``end_id``, and write them by ascending doc_id.

    tokenizer: the content of a JSON file of the tokenizers library, see WordEncoder.  NULL
    texts count as empty, rows without a doc_id come first, rows that share one stand next
    to each other, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = encoder(model.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        file = lambda: pa.RecordBatch.from_arrays([pa.array([packed(task, number, doc_ids, texts)])], ["content"])
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // PLANES
                if size >= FILE_IDS:
                    yield file()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield file()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(each, "content binary")
    # One row to a file: Spark's text writer stores bytes as they are, and a line feed after them.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of all files of a folder: ``task``, ``file``, ``doc_id``, ``start`` and ``ids``.

    start is how many ids of the file stand before the document's; ids are little-endian
    32-bit integers.  An empty folder gives no rows.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                task, number, table, ids = unpacked(content.as_py())
                ends = np.cumsum(table["n_tokens"].to_numpy())
                starts = ends - table["n_tokens"].to_numpy()
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends) * PLANES), pa.py_buffer(ids)])
                for i in range(0, len(ends), 1000):
                    rows = table.slice(i, 1000)["doc_id"].combine_chunks()
                    same = lambda value: pa.array(np.full(len(rows), value, np.int64))
                    yield pa.RecordBatch.from_arrays([same(task), same(number), rows, pa.array(starts[i : i + 1000]), texts.slice(i, 1000).cast(pa.binary())], ["task", "file", "doc_id", "start", "ids"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(each, "task long, file long, doc_id long, start long, ids binary")


def with_starts(docs: DataFrame) -> DataFrame:
    """Let ``start`` count the ids of all files before the document, not only its own file's.

    docs: ``task``, ``file``, ``start`` and ``n_tokens`` of all documents, best stored.
    """
    files = docs.groupBy("task", "file").agg(F.sum("n_tokens").alias("n"))
    tasks = files.groupBy("task").agg(F.sum("n").alias("n"))
    before = lambda of: F.coalesce(F.sum("n").over(of.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each writing task is all that a single window sees.
    of_tasks = tasks.select("task", before(Window.partitionBy(F.lit(0)).orderBy("task")).alias("tasks_before"))
    of_files = files.select("task", "file", before(Window.partitionBy("task").orderBy("file")).alias("files_before")).join(of_tasks, "task")
    return docs.join(of_files, ["task", "file"]).withColumn("start", F.col("start") + F.col("files_before") + F.col("tasks_before")).drop("task", "file", "files_before", "tasks_before")
