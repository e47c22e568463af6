"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from shelfline.llm.common import stored
from shelfline.llm.components import components

# Bits set in each byte value, lowest bit first, repeated for the eight bytes of a hash.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACE = np.arange(8, dtype=np.int64) * 256

# Tables of no more ids than this are sent to every task.
MOST_BROADCAST = 100_000


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed integer.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle; one
    without words (or NULL) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    is_set = (by_byte @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(is_set, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document, from its whole text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(each, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``max_bits`` (0, 1 or 2) bits.

    Every fingerprint is sent to itself and to the 64 values one bit away.  Two
    fingerprints within two bits meet at a value between them.  Those that meet at one
    value differ from it in one bit each, so a 64-bit mask of these bits holds the whole
    group, and the group is gathered by OR-ing masks before and after the shuffle.
    Its members are linked to one of them rather than pairwise.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    one_bit = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    met = (
        prints.select("fingerprint")
        .select("fingerprint", F.explode(F.array(F.lit(0).cast("long"), *one_bit)).alias("bit"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("value"))
        .agg(F.bit_or("bit").alias("bits"), F.max(F.col("bit") == 0).alias("itself"))
        .where(F.bit_count("bits") + F.col("itself").cast("int") >= 2)
    )
    members = F.filter(F.array(*one_bit), lambda bit: F.col("bits").bitwiseAND(bit) != 0)
    centre = F.when(F.col("itself"), F.col("value")).otherwise(F.col("value").bitwiseXOR(F.element_at("members", 1)))
    links = (
        met.withColumn("members", members)
        .select(centre.alias("a"), "value", F.explode("members").alias("bit"))
        .select("a", F.col("value").bitwiseXOR(F.col("bit")).alias("b"))
    )
    return links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id
    of the group (the document's own where nothing is near it).  Documents without
    words share fingerprint zero and are linked like any other.  A row without a doc_id
    keeps its fingerprint and takes the component of the documents it equals, or NULL.
    Repeated rows stay repeated; an empty table gives an empty result.  Columns other
    than doc_id and text are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("first IS NOT NULL"))
    name = lambda end: firsts.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_first"))
    links = near_links(firsts, max_bits).join(name("a"), "a").join(name("b"), "b")
    groups = components(links.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    # Only documents that have a copy or a neighbour need to be told their group.
    shared = stored(
        firsts.join(groups, F.col("first") == F.col("node"), "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "first").alias("group"))
    )
    return prints.join(shared, "fingerprint", "left").select("doc_id", "fingerprint", F.coalesce("group", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps its smallest doc_id.

    Rows that share a doc_id belong to one group and stay or go together, except that of
    repeated rows, equal in doc_id and text, only one stays.  Rows without a doc_id stay
    once for each text.
    """
    found = stored(near_duplicates(docs, shingle_words, max_bits))
    extra = found.where("component_id <> doc_id").select("doc_id").distinct()
    left = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    again = F.broadcast(repeated) if repeated.count() <= MOST_BROADCAST else repeated
    is_repeated = left["doc_id"].eqNullSafe(again["doc_id"])
    return left.join(again, is_repeated, "left_anti").unionByName(left.join(again, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
