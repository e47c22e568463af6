"""Document fingerprints from spot signatures: content words that follow common words."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shelfline.llm.common import stored
from shelfline.llm.neighbours import with_successors

# Very common words of English, German, French and Spanish.  They occur all over a text
# but rarely in menus and adverts around it.
ANCHORS = frozenset(
    word.encode()
    for word in (
        "a an and are as at be by for from in is it of on or that the this to was with "
        "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
        "au ce dans de des du en est et la le les pour que qui sur un une "
        "al como con de del el en es la las lo los para por que se su un una y"
    ).split()
)
# A-Z count as a-z; these marks are left out.
LOWER = bytes(range(256)).lower()
MARKS = b".,;:!?()[]{}\"'#$%&*|<>=~^_"
DIGITS = 8
# Signatures that start with the same digits are counted together when their rarity is measured.
RARITY_DIGITS = 5
# Keeps pairs at exactly the least similarity from being lost to rounding.
ROUNDING = 1e-9
EMPTY = np.empty(0, np.int64)
# Lists and tables hold few common words: after so many words without one, a chain starts anyway.
LONGEST_GAP = 4


def signatures(text: bytes, chain: int = 2, anchors: frozenset[bytes] = ANCHORS) -> frozenset[str]:
    """Hashes of all chains of ``chain`` content words that follow an anchor.

    Every ``LONGEST_GAP`` words without an anchor count as one.  A text in which no chain
    is complete has one signature, of all its words; a text without words has none.
    """
    words = text.translate(LOWER, MARKS).split()
    content: list[bytes] = []
    spots = []
    due = LONGEST_GAP
    for word in words:
        if word in anchors:
            spots.append((word, len(content)))
            due = len(content) + LONGEST_GAP
        else:
            if len(content) == due:
                spots.append((b"", due))
                due += LONGEST_GAP
            content.append(word)
    last = len(content) - chain
    found = {b" ".join((anchor, *content[at : at + chain])) for anchor, at in spots if at <= last}
    if not found and words:
        found = {b" ".join(words)}
    return frozenset(map(xxhash.xxh32_hexdigest, found))


def fingerprint(found: frozenset[str]) -> str:
    """The signatures as one string: eight hex digits each, in order."""
    return "".join(sorted(found))


def parse(print_: str) -> frozenset[str]:
    return frozenset(print_[i : i + DIGITS] for i in range(0, len(print_), DIGITS))


def likeness(a: frozenset[str], b: frozenset[str], least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 where their sizes alone keep it below ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(a & b)
    return shared / (small + large - shared)


def fingerprints(docs: DataFrame, chain: int = 2) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document, from its whole text (NULL counts as empty)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(signatures(text.as_py() or b"", chain)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(each, "doc_id long, fingerprint string")


def similar(prints: DataFrame, is_query: Column, least: float = 0.8) -> DataFrame:
    """Find every document whose signatures are like a query document's.

    prints: ``doc_id`` and ``fingerprint``; ``is_query`` says which rows are looked up
    among all.  Documents with equal fingerprints are compared once, under the smallest
    of their doc_ids.  Returns ``query``, ``doc_id`` and ``likeness`` (Jaccard, ``least``
    or more) for all pairs of different fingerprints.  Rows without a doc_id and
    documents without words are like no other.

    Fingerprints are partitioned by size, so that similar ones lie in the same or the
    next partition.  There, two can only be similar if they share one of their rarest
    signatures, early enough for the rest to suffice; these pairs are compared in full.
    Rarity is read from a table of fixed size, counted over all fingerprints.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    known = prints.where("doc_id IS NOT NULL AND fingerprint <> ''")
    sets = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.max(F.coalesce(is_query, F.lit(False))).alias("asked")))
    counts = np.zeros(16**RARITY_DIGITS, np.int64)
    starts = F.regexp_extract_all("fingerprint", F.lit(f"(.{{{RARITY_DIGITS}}}).{{{DIGITS - RARITY_DIGITS}}}"), F.lit(1))
    for start, count in sets.select(F.explode(starts).alias("start")).groupBy("start").count().toLocalIterator():
        counts[int(start, 16)] = count
    common = prints.sparkSession.sparkContext.broadcast(counts)

    def by_rarity(print_: str) -> np.ndarray:
        found = np.frombuffer(bytes.fromhex(print_), ">u4").astype(np.int64)
        return found[np.lexsort((found, common.value[found >> 4 * (DIGITS - RARITY_DIGITS)]))]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = [by_rarity(print_) for print_ in batch.column(0).to_pylist()]
            sizes = np.array([len(found) for found in ranked], np.int64)
            ranked = [found[: size - math.ceil(least * size - ROUNDING) + 1] for found, size in zip(ranked, sizes.tolist())]
            row = np.repeat(np.arange(len(ranked)), [len(found) for found in ranked])
            columns = [batch.column(1).take(pa.array(row)), batch.column(2).take(pa.array(row)), sizes[row], np.concatenate([EMPTY, *ranked]), np.concatenate([EMPTY, *[np.arange(len(found)) for found in ranked]])]
            yield pa.RecordBatch.from_arrays([*columns[:2], *map(pa.array, columns[2:])], ["id", "asked", "size", "signature", "at"])

    band = F.floor(F.log("size") / (math.log(1 / least) * (1 + ROUNDING)))
    rows = stored(sets.mapInArrow(rarest, "id long, asked boolean, size long, signature long, at long").withColumn("band", band))
    asked = rows.where("asked").select("signature", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("band"), F.struct("id", "size", "at").alias("q"))
    most_shared = F.least(F.col("q.size") - F.col("q.at"), F.col("size") - F.col("at"))
    pairs = (
        asked.join(rows, ["signature", "band"])
        .where((F.col("q.id") != F.col("id")) & (most_shared >= (F.col("q.size") + F.col("size")) * (least / (1 + least)) - ROUNDING))
        .select(F.col("q.id").alias("query"), F.col("id").alias("doc_id"))
        .distinct()
    )
    whole = F.regexp_extract_all("fingerprint", F.lit(f".{{{DIGITS}}}"), F.lit(0))
    named = lambda key, name: sets.select(F.col("id").alias(key), whole.alias(name))
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(named("query", "a"), "query")
        .join(named("doc_id", "b"), "doc_id")
        .select("query", "doc_id", (shared / (F.size("a") + F.size("b") - shared)).alias("likeness"))
        .where(F.col("likeness") >= least)
    )


def compare_with_edits(docs: DataFrame, chain: int = 2) -> DataFrame:
    """Measure how fingerprints react to edits: compare each document with an edited copy.

    The last quarter of a text is replaced by the start of the next document's (in order
    of doc_id; the first follows the last).  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and the next document's
    (``near_next``).  NULL texts count as empty.  Rows without a doc_id have no place in
    the order and are left out; rows that share one follow each other.  A single row is
    its own next document.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shape = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in shape.split(", ")]

    def compared(last: tuple, following: tuple) -> tuple:
        doc_id, text, own = last
        cut = len(text) // 4
        edited = (text[: len(text) - cut] + following[1][:cut]).encode()
        changed = signatures(edited, chain)
        return doc_id, len(text), hashlib.sha256(edited).hexdigest(), fingerprint(own), fingerprint(changed), likeness(own, changed), likeness(own, following[2])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = part = None
        for batch in batches:
            made = []
            for doc_id, text, at, borrowed in zip(*(batch.column(c) for c in ("doc_id", "text", "part", "borrowed"))):
                text = text.as_py()
                row = (doc_id.as_py(), text, signatures(text.encode(), chain))
                if last is not None and at.as_py() == part:
                    made.append(compared(last, row))
                last, part = None if borrowed.as_py() else row, at.as_py()
            columns = zip(*made) if made else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names)

    return with_successors(rows, "doc_id", parts).select("doc_id", "text", "part", "borrowed").mapInArrow(each, shape)


TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
