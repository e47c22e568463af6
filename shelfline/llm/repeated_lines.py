"""Removing lines that occur earlier in a corpus, word for word or with one word in ten changed."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from shelfline.llm.common import KeyFilter, Runs, Words, limit_batches, stored, text_portions, written

# Lines of fewer words must be equal to count as repeated.
EDITABLE_WORDS = 10
# Lines cut into pieces of this many words have more pieces than edits, so one stays whole.
PIECE = 5
WHOLE = -1
# Told apart from lines' keys by these.
PREFIX, SUFFIX, FIRST = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA5A3564E27F8862B, 0xC2B2AE3D27D4EB4F))
# A place in a text is the line's number, plus the text's checksum from this bit on.
LINE_BITS = 32


def places_of(text: bytes) -> int:
    """Where the places of a text start; rows with the same doc_id but other texts have others."""
    return zlib.crc32(text) >> 1 << LINE_BITS


class Lines:
    """All lines with words of some texts, and keys of any run of words in them."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts)
        line_ends = np.flatnonzero(words.data == ord("\n"))
        ends = words.before(line_ends)
        sizes = np.diff(ends, prepend=0)
        full = sizes > 0
        self.end, self.size = ends[full], sizes[full]
        self.start = self.end - self.size
        doc = np.searchsorted(words.text_end, line_ends, side="right")
        first = np.searchsorted(doc, np.arange(len(texts)))
        places = np.array([places_of(text) for text in texts], np.int64)
        self.doc, self.at = doc[full], (np.arange(len(doc)) - first[doc] + places[doc])[full]
        self.run = Runs(words.key)
        self.key = self.run(self.start, self.end)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Per editable line three keys of its halves, and the lines' numbers.

        Of two lines that differ in one word, at least one half is the same.  Where one
        line is a word longer, its halves are cut as the shorter line's are.
        """
        line = np.flatnonzero(self.size >= EDITABLE_WORDS)
        a, b, n = self.start[line], self.end[line], self.size[line]
        third = np.where(n % 2 == 0, self.run(a, a + n // 2 - 1) ^ PREFIX, self.run(b - (n - 1) // 2, b) ^ SUFFIX)
        return np.stack([self.run(a, a + n // 2) ^ PREFIX, self.run(b - (n + 1) // 2, b) ^ SUFFIX, third], 1), line

    def firsts(self, ids: np.ndarray) -> np.ndarray:
        """Keys of (line, document)."""
        return (self.key ^ (ids[self.doc].view(np.uint64) * FIRST)) * PREFIX

    def cuts(self, line: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word, and the one after the last, in which each line can differ from those it shares halves with.

        ``shared`` says for each line which of its three halves are shared.  Where only
        starts are, the other word stands in the second half, and the other way round.
        """
        n = self.size[line]
        start, end = shared[:, 0] | (shared[:, 2] & (n % 2 == 0)), shared[:, 1] | (shared[:, 2] & (n % 2 == 1))
        return np.where(end, 0, n // 2 - 1), np.where(start, n, n // 2 + 1)

    def shortened(self, line: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each of the lines without one of its words from ``first`` to before ``last``; and the words' numbers."""
        n = last - first
        cut = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
        a, b = np.repeat(self.start[line], n), np.repeat(self.end[line], n)
        word = a + cut
        return self.run(a, word) * self.run.power[b - 1 - word] + self.run(word + 1, b) * (word + 1 < b), cut


def scan(docs: DataFrame, shape: str, made) -> DataFrame:
    """Apply ``made(lines, ids)``, which returns columns of numbers, to all texts in portions."""
    names = [field.split()[0] for field in shape.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in text_portions(batches):
            columns = made(Lines(portion.column("text").to_pylist()), portion.column("doc_id").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.uint64).view(np.int64)) for c in columns], names)

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(each, shape)


def worth_comparing(docs: DataFrame) -> KeyFilter:
    """Filter for lines that occur several times, halves of several lines, and first occurrences."""

    def keys(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        halves, owner = lines.halves()
        return (
            np.concatenate([lines.key, halves.ravel()]),
            np.concatenate([ids[lines.doc].view(np.uint64), np.repeat(lines.key[owner], 3)]),
            np.concatenate([np.ones(len(lines.key)), np.zeros(halves.size)]),
        )

    met = scan(docs, "key long, of long, is_line long", keys).groupBy("key", "is_line").agg(F.min("of").alias("least"), F.max("of").alias("most"), F.count("*").alias("n"))
    several = F.when(F.when(F.col("is_line") == 1, F.col("n") > 1).otherwise(F.col("least") < F.col("most")), F.col("key"))
    # The same arithmetic as Lines.firsts, done on rows of the aggregate in batches.
    firsts = met.select("key", "is_line", "least", several.alias("several")).mapInArrow(_with_first_keys, "key long")
    return KeyFilter(firsts, "key")


def _with_first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, least = (batch.column(c).to_numpy().view(np.uint64) for c in ("key", "least"))
        line = batch.column("is_line").to_numpy() == 1
        first = (key[line] ^ (least[line] * FIRST)) * PREFIX
        several = batch.column("several").drop_null().to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([first.view(np.int64), several]))], ["key"])


def place_keys(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of places: a document and a line's number in it."""
    key = (ids.view(np.uint64) * FIRST + at.astype(np.uint64)) * SUFFIX
    return key ^ (key >> np.uint64(32))


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``place`` and ``line`` of the lines at these places, and perhaps of a few more, taken out of the texts in one scan."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(place_keys(*(c.to_numpy() for c in batch.columns)).view(np.int64))], ["key"])

    asked = KeyFilter(places.select("place.doc_id", "place.at").mapInArrow(keys, "key long"), "key")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in text_portions(batches):
            for doc_id, text in zip(portion.column("doc_id").to_numpy(), portion.column("text").to_pylist()):
                at = np.arange(text.count(b"\n") + 1) + places_of(text)
                at = at[asked.holds(place_keys(np.full(len(at), doc_id), at))]
                if len(at):
                    lines = text.split(b"\n")
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc_id)), pa.array(at), pa.array([lines[i] for i in at & ((1 << LINE_BITS) - 1)], pa.binary())], ["doc_id", "at", "line"])

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = written(rows.mapInArrow(each, "doc_id long, at long, line binary").select(F.struct("doc_id", "at").alias("place"), "line"))
    asked.free()
    return found


def edits_within(a: list[bytes], b: list[bytes], most: int) -> bool:
    """Whether at most so many words changed, added or left out turn one line into the other."""
    # How far into a each diagonal (place in b less place in a) gets with the edits so far.
    reached: dict[int, int] = {}
    for edits in range(most + 1):
        further = {}
        for d in range(-edits, edits + 1):
            i = max(reached.get(d, -2) + 1, reached.get(d + 1, -2) + 1, reached.get(d - 1, -2)) if edits else 0
            i = min(i, len(a), len(b) - d)
            if i < 0 or i + d < 0:
                continue
            while i < len(a) and i + d < len(b) and a[i] == b[i + d]:
                i += 1
            further[d] = i
        if further.get(len(b) - len(a), -1) >= len(a):
            return True
        reached = further
    return False


def lines_to_compare(docs: DataFrame, wanted: KeyFilter, known: DataFrame) -> DataFrame:
    """Places, ``earlier`` and ``later``, of lines of 20 words or more that may differ in one word in ten.

    Of two such lines, one piece of the one stands unchanged in the other, moved by no
    more words than there are edits.  Any choice of one piece more than there can be edits
    will do, so a line's rarest ones are taken: lines that only share a common phrase
    don't meet.  The later line's pieces are looked for in earlier lines.  ``known`` has the
    places of lines that are superfluous anyway; they only meet later ones.
    """

    def windows(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Line, place in it and key of every run of PIECE words in lines that are the first of their kind."""
        line = np.flatnonzero((lines.size >= 2 * EDITABLE_WORDS) & wanted.holds(lines.firsts(ids)))
        n = lines.size[line] - PIECE + 1
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        line = np.repeat(line, n)
        first = lines.start[line] + start
        return line, start, lines.run(first, first + PIECE)

    def pieces(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        _, start, key = windows(lines, ids)
        return (key[start % PIECE == 0],)

    cut = KeyFilter(scan(docs, "key long", pieces), "key")

    def met(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        _, start, key = windows(lines, ids)
        return (key[(start % PIECE == 0) | cut.holds(key)],)

    # Most pieces occur nowhere else, so places are only sent out for those that do.
    counts = written(scan(docs, "key long", met).groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    cut.free()
    repeated = KeyFilter(counts, "key")

    def sent(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        line, start, key = windows(lines, ids)
        use = np.flatnonzero(repeated.holds(key))
        line = line[use]
        return key[use], ids[lines.doc[line]], lines.at[line], lines.size[line], start[use]

    is_piece = F.col("start") % PIECE == 0
    # Pieces that occur nowhere else have been left behind, and count as the line's rarest.
    unique = F.floor(F.col("size") / PIECE) - F.count(F.when(is_piece, 1)).over(Window.partitionBy("doc_id", "at"))
    rarest = F.row_number().over(Window.partitionBy("doc_id", "at").orderBy(~is_piece, "n", "start"))
    rows = (
        scan(docs, "key long, doc_id long, at long, size long, start long", sent)
        .join(counts, "key")
        .join(known.withColumn("known", F.lit(True)), ["doc_id", "at"], "left")
        .withColumn("chosen", is_piece & (rarest + unique <= F.floor(F.col("size") / EDITABLE_WORDS) + 1))
        .select("key", "size", "start", "chosen", F.struct("doc_id", "at").alias("place"), F.col("known").isNotNull().alias("known"))
    )
    rows = written(rows)
    repeated.free()
    one, other = rows.where("chosen AND NOT known").alias("a"), rows.alias("b")
    most = F.floor(F.least("a.size", "b.size") / EDITABLE_WORDS)
    close = (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (F.abs(F.col("a.start") - F.col("b.start")) <= most)
    pairs = one.join(other, (F.col("a.key") == F.col("b.key")) & (F.col("b.place") < F.col("a.place")) & close)
    return written(pairs.select(F.col("b.place").alias("earlier"), F.col("a.place").alias("later")).distinct())


def reworded_lines(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``at`` of the later lines of these pairs that are within one edit for every ten words.

    Each later line is compared with the earliest one first.  Of many versions of a line
    most end there, and only the others are compared with all that they meet.
    """
    lines = lines_at(docs, pairs.select(F.explode(F.array("earlier", "later")).alias("place")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words are cut out pair by pair, as lists of them take many times a line's size.
            both = ([(line.as_py() or b"").lower().split() for line in pair] for pair in zip(batch.column("a"), batch.column("b")))
            near = [edits_within(a, b, min(len(a), len(b)) // EDITABLE_WORDS) for a, b in both]
            yield batch.select(["doc_id", "at"]).filter(pa.array(near, pa.bool_()))

    first, second = (lines.select(F.col("place").alias(place), F.col("line").alias(name)) for place, name in (("earlier", "a"), ("later", "b")))

    def near(pairs: DataFrame) -> DataFrame:
        both = pairs.join(first, "earlier").join(second, "later").select("later.doc_id", "later.at", "a", "b")
        return both.mapInArrow(compare, "doc_id long, at long")

    found = written(near(pairs.groupBy("later").agg(F.min("earlier").alias("earlier"))))
    return found.unionByName(near(pairs.join(found.select(F.struct("doc_id", "at").alias("later")), "later", "left_anti")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (from 0) and ``text_crc32`` of every line that an earlier line makes superfluous.

    Lines stand in order of doc_id, then place.  Other texts with the same doc_id are told
    apart, and ordered, by their checksum (half the CRC-32); equal ones count as one text.  A line is superfluous if an earlier one
    has the same words, or the same but for one word changed, added or left out for every
    full ten words of the shorter line.  A-Z count as a-z, white space does not matter,
    and lines without words never count.

    Lines with several edits are found by lines_to_compare.  For all others, every line is
    sent out whole and without each of the words that may differ.  Two lines are within one word of each
    other exactly if they meet with the same word's place left out of both, or with one of
    them whole.  Lines that share no half with another can't be, so they
    aren't sent: a key filter built from all lines tells which.
    """
    limit_batches(docs.sparkSession)
    wanted = worth_comparing(docs)

    def sent(lines: Lines, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((lines.at, lines.key, lines.doc))
        again = np.zeros(len(order), bool)
        same = (lines.key[order[1:]] == lines.key[order[:-1]]) & (lines.doc[order[1:]] == lines.doc[order[:-1]])
        again[order[1:][same]] = True
        whole = wanted.holds(lines.key) | again
        whole[order[:-1][same]] = True
        halves, owner = lines.halves()
        shared = wanted.holds(halves)
        use = shared.any(axis=1) & ~again[owner] & wanted.holds(lines.firsts(ids)[owner])
        near = owner[use]
        whole[near] = True
        whole = np.flatnonzero(whole)
        first, last = lines.cuts(near, shared[use])
        line = np.concatenate([whole, np.repeat(near, last - first)])
        shorter, cut = lines.shortened(near, first, last)
        return np.append(lines.key[whole], shorter), np.append(np.full(len(whole), WHOLE), cut), ids[lines.doc[line]], lines.at[line]

    rows = written(scan(docs, "key long, cut long, doc_id long, at long", sent))
    # Most keys occur once and are left behind before rows are shuffled whole.
    several = KeyFilter(rows.groupBy("key").count().where("count > 1"), "key")
    rows = several.keep(rows, "key")
    place = F.struct("doc_id", "at")
    of_key = Window.partitionBy("key")
    limits = (
        rows.groupBy("key", "cut")
        .agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
        .withColumn("any", F.min("earliest").over(of_key))
        .withColumn("whole", F.min(F.when(F.col("cut") == WHOLE, F.col("earliest"))).over(of_key))
        .withColumn("n", F.sum("n").over(of_key))
        .where("n > 1")
        .select("key", "cut", F.when(F.col("cut") == WHOLE, F.col("any")).otherwise(F.least("earliest", "whole")).alias("limit"))
    )
    found = written(rows.join(stored(limits), ["key", "cut"]).where(place > F.col("limit")).select("doc_id", "at").distinct())
    several.free()
    reworded = written(reworded_lines(docs, lines_to_compare(docs, wanted, found)))
    wanted.free()
    number, crc32 = F.col("at").bitwiseAND(F.lit((1 << LINE_BITS) - 1)), F.shiftright("at", LINE_BITS)
    return found.unionByName(reworded).distinct().select("doc_id", number.alias("at"), crc32.alias("text_crc32"))


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, taken: pd.Series) -> pd.Series:
    """Each text without the lines of these numbers."""

    def left(text: str | None, taken: np.ndarray | None) -> str | None:
        if text is None or taken is None:
            return text
        gone = set(taken.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([left(*row) for row in zip(text, taken)], dtype=object)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeated_lines finds.

    A document that keeps no line with words is left out; one that had none to begin with
    stays as it is, and so do rows without a doc_id.  Rows that share a doc_id only lose
    lines of their own text; rows repeated as a whole keep the same lines.  All columns
    are kept.
    """
    taken = repeated_lines(docs).groupBy(F.col("doc_id").alias("id"), "text_crc32").agg(F.collect_list(F.col("at").cast("int")).alias("taken"))
    left = without_lines("text", "taken")
    columns = [F.col("text").alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]).alias("doc"), F.col("doc_id").alias("id"), "text")
        .withColumn("text_crc32", F.shiftright(F.crc32("text"), 1))
        .join(taken, ["id", "text_crc32"], "left")
        .withColumn("text", F.when(F.col("taken").isNull(), F.col("text")).otherwise(left))
        .where(F.col("taken").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
        .select(*columns)
    )
