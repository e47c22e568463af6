"""Scoring texts with a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfline.llm.common import KeyFilter, Words, find, written

# Words have even keys, and runs of two or three words odd ones.  The end of a text is a
# word too, and also stands before its start.
END_KEY, ONE = np.uint64(0), np.uint64(1)
TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class Settings:
    """Limits of the tree; only common_share depends on the corpus, and it changes no result.

    least         contexts, and words after them, count from this many occurrences on
    divergence    bits that a context must save over its shorter one to be retained
    smoothing     weight, in tokens, of the shorter context's distribution
    common_share  entries at least this common, as a share of all tokens, are looked up without a join
    """

    least: int = 2
    divergence: float = 20.0
    smoothing: float = 50.0
    common_share: float = 1e-6


@dataclass
class Tree:
    """The fitted model.

    ``entries`` has a row per word and per run of words that the tree knows: ``key``, ``n``
    (occurrences in training) and ``extra``.  A text's log10 probability is its unigram one
    plus ``extra`` of all its words, pairs and triples.
    """

    entries: DataFrame
    tokens: int
    distinct: int


def texts(docs: DataFrame, *others: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *others)


def joined(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of runs of words, from those of the run without its last and without its first word."""
    key = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + last
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32)) | ONE


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """A few texts at a time: per token the keys of it and of the pair and triple it ends, and where texts start.

    Each text is followed by an end.  Its first token ends no triple, which ONE stands for.
    """
    for batch in batches:
        for portion in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            words = Words(portion.column("text").to_pylist())
            ends = words.before(words.text_end)
            word = np.insert(words.key & ~ONE, ends, END_KEY)
            starts = np.append(0, ends[:-1] + np.arange(1, len(ends)))
            pair = joined(np.append(END_KEY, word[:-1]), word)
            triple = joined(np.append(ONE, pair[:-1]), pair)
            triple[starts] = ONE
            yield portion, np.stack([word, pair, triple], 1), starts


def is_word(key: str) -> Column:
    return F.col(key).bitwiseAND(F.lit(1)) == 0


def token_counts(docs: DataFrame, least: int) -> DataFrame:
    """``key`` and ``n`` of every distinct token, and of every pair that occurs often enough."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _ in portions(batches):
            found, n = np.unique(keys[:, :2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    counted = texts(docs).mapInArrow(each, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(is_word("key") | (F.col("n") >= least))


def continuations(docs: DataFrame, pairs: KeyFilter, least: int) -> DataFrame:
    """Pairs and triples that occur often enough: ``context``, ``last`` (the run without its first word), ``key``, ``n``.

    A triple can't occur more often than the two pairs in it, so most rare ones stay behind.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _ in portions(batches):
            word, pair, triple = keys.T
            often = pairs.holds(pair)
            two = np.flatnonzero(often)
            three = np.flatnonzero(often & np.append(False, often[:-1]) & (triple != ONE))
            key, at, n = np.unique(np.append(pair[two], triple[three]), return_index=True, return_counts=True)
            context = np.append(np.append(END_KEY, word[:-1])[two], pair[three - 1])[at]
            last = np.append(word[two], pair[three])[at]
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in (context, last, key)), pa.array(n)], ["context", "last", "key", "n"])

    rows = texts(docs).mapInArrow(each, "context long, last long, key long, n long")
    return rows.groupBy("key").agg(F.max("context").alias("context"), F.max("last").alias("last"), F.sum("n").alias("n")).where(F.col("n") >= least)


def grow(runs: DataFrame, shorter: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Retain the contexts of these runs that predict better than their shorter ones.

    ``shorter`` has ``key``, ``n`` and ``p`` of all runs one word shorter, where p is the
    probability of the last word.  Returns the same of these runs, and the tree's entries.
    """
    runs = runs.join(shorter.select(F.col("key").alias("last"), F.col("p").alias("before")), "last")
    totals = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"))
    # What a context leaves to its shorter one: smoothing, and words too rare after it.
    rest = F.col("total") - F.col("counted") + F.lit(settings.smoothing)
    contexts = runs.groupBy("context").agg(F.sum("n").alias("counted")).join(totals, "context").select("context", "total", rest.alias("rest"))
    size = F.col("total") + F.lit(settings.smoothing)
    gain = (F.col("n") / F.col("before") + F.col("rest")) / size
    saved = F.sum(F.col("n") * F.log2(gain))
    retained = runs.join(contexts, "context").groupBy("context").agg(saved.alias("saved"), F.max("total").alias("total"), F.max("rest").alias("rest"))
    retained = written(retained.where(F.col("saved") >= settings.divergence).drop("saved"))
    grown = written(
        runs.join(retained, "context", "left").select(
            "key",
            "n",
            F.coalesce(F.col("before") * gain, "before").alias("p"),
            F.log10(gain * size / F.col("rest")).alias("extra"),
        )
    )
    entries = retained.select(F.col("context").alias("key"), F.col("total").alias("n"), F.log10(F.col("rest") / size).alias("extra"))
    return grown.select("key", "n", "p"), entries.unionByName(grown.where("extra IS NOT NULL").select("key", "n", "extra"))


def fit(training: DataFrame, settings: Settings = Settings()) -> Tree:
    """Learn the tree from all training texts.

    Every word is a symbol, and every context of one or two words is tried.  Counts,
    contexts and the tree itself are stored tables that grow with the corpus.
    """
    counts = written(token_counts(training, settings.least))
    words = counts.where(is_word("key"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = KeyFilter(counts.where(~is_word("key")), "key")
    runs = written(continuations(training, often, settings.least))
    often.free()
    unigrams = words.withColumn("p", (F.col("n") + 1) / F.lit(float(tokens + distinct + 1)))
    pairs, after_one = grow(runs.where(is_word("context")), unigrams, settings)
    _, after_two = grow(runs.where(~is_word("context")), pairs, settings)
    # Each word of a text is the context of one token, so a context's entry is that of its words.
    entries = words.withColumn("extra", F.lit(0.0)).unionByName(after_one).unionByName(after_two)
    return Tree(written(entries.groupBy("key").agg(F.max("n").alias("n"), F.sum("extra").alias("extra"))), tokens, distinct)


def score_texts(docs: DataFrame, held_out: Column, settings: Settings = Settings()) -> DataFrame:
    """Score every text with a tree learnt from those that are not held out.

    Returns per row of docs ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    unigram log10 probability) and ``score`` (the tree's).  Words are compared without
    regard to the case of A-Z.  A NULL text counts as empty: one end token.  Rows are
    scored one by one, so rows that share a doc_id, or have none, each get their own
    result.  With nothing to learn from, every token has the same probability.

    The most common entries, whose number is bounded, are looked up in the scan; all
    others with a join.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    tree = fit(docs.where(~F.col("held_out")), settings)
    is_common = F.col("n") >= F.lit(tree.tokens * settings.common_share)
    common = tree.entries.where(is_common).toPandas()
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = docs.sparkSession.sparkContext.broadcast((keys[order], common["n"].to_numpy(np.int64)[order], common["extra"].to_numpy(np.float64)[order]))
    others = tree.entries.where(~is_common)
    wanted = KeyFilter(others, "key")
    nothing = np.log10(tree.tokens + tree.distinct + 1)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, n, extra = model.value
        # One more place at the end, for keys that are not common.
        known = np.append((common_keys & ONE) == 0, False)
        base, extra = np.where(known, np.log10(np.append(n, 0) + 1), 0.0), np.append(extra, 0.0)
        for batch, keys, starts in portions(batches):
            distinct, back = np.unique(keys, return_inverse=True)
            at, found = find(common_keys, distinct)
            at = np.where(found, at, len(common_keys))
            asked = (~found & wanted.holds(distinct))[back].reshape(keys.shape)
            each_text = lambda values: np.add.reduceat(values[at][back].reshape(keys.shape).sum(axis=1), starts)
            n_tokens = np.diff(starts, append=len(keys))
            unigram = each_text(base) - n_tokens * nothing
            lists = np.append(0, np.cumsum(np.add.reduceat(asked.sum(axis=1), starts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(n_tokens),
                    pa.array(each_text(known.astype(np.int64))),
                    pa.array(unigram),
                    pa.array(unigram + each_text(extra)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys[asked].view(np.int64))),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"],
            )

    shape = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, others array<long>"
    return add_others(texts(docs, "held_out").mapInArrow(each, shape), others, tree.tokens)


def add_others(scored: DataFrame, entries: DataFrame, tokens: int) -> DataFrame:
    """Add the entries that are not common: look them up with a join on the key.

    A row per document goes along with its keys, under a key of its own, to carry what
    is known already; common entries never take part, so no key of the join is hot.
    """
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    carried = F.struct("doc_id", "held_out", "n_tokens", "n_known", "base_score", "score")
    keys = scored.select("row", carried.alias("known"), F.posexplode(F.concat(F.array("row"), "others")).alias("place", "key"))
    keys = keys.select("row", "key", F.when(F.col("place") == 0, F.col("known")).alias("known"))
    found = F.col("known").isNull() & F.col("n").isNotNull()
    word = found & is_word("key")
    base = F.sum(F.when(word, F.log10(F.col("n") + 1)).otherwise(0.0))
    extra = F.sum(F.when(found, F.col("extra")).otherwise(0.0))
    return (
        keys.join(entries, "key", "left")
        .groupBy("row")
        .agg(
            F.max("known.doc_id").alias("doc_id"),
            F.max("known.held_out").alias("held_out"),
            F.max("known.n_tokens").alias("n_tokens"),
            (F.max("known.n_known") + F.sum(word.cast("int"))).cast("long").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.max("known.base_score") + base).alias("base_score"),
            (F.max("known.score") + base + extra).alias("score"),
        )
        .drop("row")
    )
