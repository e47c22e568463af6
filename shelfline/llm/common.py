"""Helpers shared by the text operators: storing intermediate tables and key filters."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfline.session import shared_dir

# One word: a run of anything but ASCII white space.
WORD = r"[^ \t-\r]+"

# bitmap_construct_agg packs this many positions into each of its bitmaps.
BITS_PER_BUCKET = 32768
# Texts are worked on in portions of about so many bytes, which bounds the memory of a task.
PORTION_BYTES = 1 << 19
BATCH_BYTES = 1 << 20
# A key filter has at least so many bits for each key, until it reaches its largest size.
BITS_PER_KEY = 32


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like stored, for large tables: as Parquet, which takes a fraction of a checkpoint's space.

    The files stay in the shared folder until its owner expires them.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 where it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def limit_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python in batches of at most BATCH_BYTES.

    Spark's own limit is 10,000 rows, which are hundreds of megabytes where texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_portions(batches: Iterator[pa.RecordBatch], most_bytes: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in portions of about so many bytes of their column ``text``, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start)


def without(df: DataFrame, *names: str) -> DataFrame:
    """The table without its columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


class KeyFilter:
    """A bitmap that says which 64-bit keys may be in a set.

    It never misses a key of the set.  It may let others pass, the more the fuller it
    is, so an exact join has to follow.  Its size follows the number of keys, up to
    ``2**bits / 8`` bytes (32 MB as set here), which makes it safe to send to every task.
    Call ``free`` once what uses it is written.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 28, bits_per_key: int = BITS_PER_KEY):
        place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
        rows = (
            keys.where(F.col(column).isNotNull())
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        )
        packed = np.zeros((1 << bits) // 8, np.uint8)
        step = BITS_PER_BUCKET // 8
        for row in rows.toLocalIterator():
            start = (row["bucket"] - 1) * step
            packed[start : start + step] = np.frombuffer(row["bits"], np.uint8)
        # A key's place is its lowest bits, so one half laid over the other has the same keys.
        needed = sum(int(np.bitwise_count(packed[i : i + step]).sum()) for i in range(0, len(packed), step)) * bits_per_key
        size = len(packed)
        while size > step and needed <= size * 4:
            size //= 2
            packed[:size] |= packed[size : 2 * size]
        packed = packed[:size].copy()
        self.mask = len(packed) * 8 - 1
        self.packed = keys.sparkSession.sparkContext.broadcast(packed)

    def free(self) -> None:
        """Remove the bitmap from all machines; nothing may use the filter afterwards."""
        self.packed.destroy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each key (uint64), whether it may be in the set."""
        place = keys & np.uint64(self.mask)
        found = self.packed.value[(place >> np.uint64(3)).astype(np.int64)]
        return (found >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """The rows whose key may be in the set, without a shuffle."""

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.holds(batch.column(column).to_numpy().view(np.uint64))))

        return rows.mapInArrow(each, rows.schema)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


# Words are hashed as polynomials over their bytes, modulo 2**64, for all words at once.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# A value for each byte; A-Z have those of a-z.
BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
WHITE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


class Runs:
    """Hashes of any runs of a sequence of 64-bit values; equal runs have equal hashes."""

    _powers = {}

    def __init__(self, values: np.ndarray):
        self.power = self.powers(BASE, len(values) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(values * self.powers(BASE_INVERSE, len(values))))

    @classmethod
    def powers(cls, base: int, size: int) -> np.ndarray:
        known = cls._powers.get(base)
        if known is None or len(known) < size:
            known = cls._powers[base] = np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)))
        return known[:size]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.power[np.maximum(end - 1, 0)]


class Words:
    """The words of some texts in one sequence: ``start`` and ``end`` (byte offsets) and ``key`` of each.

    The texts stand one after another in ``data``, each followed by a line feed.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        white = WHITE[self.data]
        turns = np.flatnonzero(np.diff(white, prepend=True))
        self.start, self.end = turns[::2], turns[1::2]
        # Hashing takes many bytes of memory for each of the text, so it goes part by part.
        parts = np.searchsorted(self.start, np.arange(0, len(self.data), PORTION_BYTES)).tolist()
        key = np.zeros(len(self.start), np.uint64)
        for a, b in pairwise([*parts, len(self.start)]):
            if a < b:
                first, last = self.start[a], self.end[b - 1]
                key[a:b] = Runs(BYTE_VALUES[self.data[first:last]])(self.start[a:b] - first, self.end[a:b] - first)
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.key = key ^ (key >> np.uint64(32))
        self.text_end = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)

    def before(self, offset: np.ndarray) -> np.ndarray:
        """How many words start before each byte offset."""
        return np.searchsorted(self.start, offset)
