"""Finding benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shelfline.llm.common import KeyFilter, Runs, Words, find, stored

WINDOW = 10
# Items of fewer words are found word for word only.
SHORTEST_TEMPLATE = 5
# Texts are read with placeholders for numbers and units, for names as well, and word for word.
PLAIN, NAMES, EXACT = READINGS = range(3)
TEXTS_AT_ONCE = 500
# Punctuation and symbols are left out before words are compared.
MARKS = b".,;:!?()[]{}\"'#$%&*|<>=~^_"
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
UNIT_WORDS = """
    mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros usd eur mph kmh degrees percent
""".split()
NUMBER = re.compile(r"[+-]?\d[\d/-]*(st|nd|rd|th)?")
TYPES = {"number": "<number>", "unit": "<unit>", "name": "<name>"}


def canonical(word: bytes, reading: int) -> str:
    """A word as it stands in a template: in lower case, or the placeholder of its type."""
    text = word.decode("utf-8", "replace")
    lower = text.lower()
    if reading == EXACT:
        return lower
    if lower in NUMBER_WORDS or NUMBER.fullmatch(lower):
        return TYPES["number"]
    if lower in UNIT_WORDS:
        return TYPES["unit"]
    if reading == NAMES and text.isalpha() and text.istitle():
        return TYPES["name"]
    return lower


def keys_of(words: list[str]) -> np.ndarray:
    """Keys of canonical words; the lowest bit marks placeholders."""
    typed = np.isin(words, list(TYPES.values()))
    return Words([w.encode() for w in words]).key & ~ONE | typed.astype(np.uint64)


ONE = np.uint64(1)
FIXED = sorted(zip((Words([w.encode() for w in NUMBER_WORDS + UNIT_WORDS]).key & ~ONE).tolist(), keys_of([canonical(w.encode(), PLAIN) for w in NUMBER_WORDS + UNIT_WORDS]).tolist()))
FIXED_WORDS, FIXED_KEYS = np.array(FIXED, np.uint64).T
NAME_KEY = keys_of([TYPES["name"]])[0]
LETTERS = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_LETTER = (LETTERS >= ord("a")) & (LETTERS <= ord("z"))
IS_CAPITAL = IS_LETTER & (np.arange(256) <= ord("Z"))


class Templates:
    """Canonical keys of all words of some texts, in three readings.

    Capitalised words are words in the first, so that a passage is found in any case, and
    names in the second.  The third has no placeholders.  Words of plain letters are handled all at once; the others go
    through ``canonical`` once each and are remembered, up to a bounded number.
    """

    def __init__(self, most: int = 500_000):
        self.known: dict[int, tuple[int, int, int]] = {}
        self.most = most

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        count = lambda marked: np.diff(np.append(0, np.cumsum(marked))[np.stack([words.start, words.end])], axis=0)[0]
        capitals, letters = count(IS_CAPITAL[words.data]), count(IS_LETTER[words.data])
        title = (capitals == 1) & IS_CAPITAL[words.data[words.start]]
        exact = words.key & ~ONE
        at, fixed = find(FIXED_WORDS, exact)
        plain = np.where(fixed, FIXED_KEYS[at], exact)
        names = np.where(title & ~fixed, NAME_KEY, plain)
        hard = np.flatnonzero(letters < words.end - words.start)
        own = words.key[hard] ^ (capitals[hard] * 2 + title[hard]).astype(np.uint64)
        distinct, place, back = np.unique(own, return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self.known.clear()
        new = [i for i, key in enumerate(distinct.tolist()) if key not in self.known]
        if new:
            texts = [words.data[words.start[i] : words.end[i]].tobytes() for i in hard[place[new]]]
            made = [keys_of([canonical(t, reading) for t in texts]).tolist() for reading in READINGS]
            self.known.update(zip(distinct[new].tolist(), zip(*made)))
        if len(hard):
            plain[hard], names[hard], exact[hard] = np.array([self.known[key] for key in distinct.tolist()], np.uint64)[back].T
        return plain, names, exact


def find_windows(table: DataFrame, id_column: str, sizes: list[int], shortest: int, own_size: int | None = None, wanted: KeyFilter | None = None) -> DataFrame:
    """Template windows of the texts of a table.

    A window with placeholders counts if at least half of it is words.  With ``wanted``, only windows whose
    key may be in it are returned.  With ``own_size``, each text has windows of that size
    only, or one of all its words if it has fewer.  Windows of fewer than ``shortest``
    words have no placeholders.
    """
    shape = "id long, at long, size int, key long, template string, slots array<string>"
    columns = [field.split()[0] for field in shape.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.string())]

    def found(ids: list[int], words: Words, templates: Templates) -> Iterator[tuple]:
        ends = words.before(words.text_end)
        lengths = np.diff(ends, prepend=0)
        text = np.repeat(np.arange(len(ids)), lengths)
        for reading, keys in enumerate(templates.read(words)):
            run, typed = Runs(keys), np.append(0, np.cumsum(keys & ONE))
            for size in sizes if reading == EXACT else [s for s in sizes if s >= shortest]:
                start = np.arange(max(len(keys) - size + 1, 0))
                use = (text[start] == text[start + size - 1]) & ((typed[start + size] - typed[start]) * 2 <= size)
                if own_size:
                    use &= np.minimum(lengths, own_size)[text[start]] == size
                key = run(start, start + size) ^ np.uint64(len(READINGS) * size + reading)
                for i in np.flatnonzero(use & wanted.holds(key) if wanted else use).tolist():
                    own = [words.data[words.start[j] : words.end[j]].tobytes() for j in range(i, i + size)]
                    template = [canonical(w, reading) for w in own]
                    slots = [w.decode("utf-8", "replace").lower() for w, t in zip(own, template) if t in TYPES.values()]
                    yield ids[text[i]], i - int(ends[text[i]] - lengths[text[i]]), size, int(key[i].view(np.int64)), " ".join(template), slots

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            for portion in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                words = Words([(t or b"").translate(None, MARKS) for t in portion.column(1).to_pylist()])
                rows = list(found(portion.column(0).to_pylist(), words, templates))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], columns)

    return table.select(F.col(id_column).cast("long"), F.col("text").cast("binary")).mapInArrow(each, shape)


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find which documents contain which benchmark items, and how much of them.

    Texts are compared in windows of ``window`` words in which numbers, units and names
    are placeholders (items with fewer words: the whole item).  Windows match if their
    words are equal and, over all windows of one copy, each value of the item is replaced
    by one value; a copy with a verbatim window always counts.  Windows that are mostly
    numbers and units, and items under five words, say too little as templates and match
    word for word only.  Returns ``doc_id``, ``item_id``, ``windows`` (distinct windows of
    the item found) and ``share`` of the item's windows, one row per matching pair.

    Rows without an id, NULL and empty texts match nothing; repeated rows count once.

    Only windows that pass a key filter leave the scan of the documents.
    """
    shortest = min(SHORTEST_TEMPLATE, window)
    items = stored(find_windows(benchmark.where("item_id IS NOT NULL"), "item_id", list(range(1, window + 1)), shortest, own_size=window).distinct())
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    # What passes by chance is spelled out word by word, so hardly anything should.
    wanted = KeyFilter(items, "key", bits_per_key=1 << 13)
    found = find_windows(docs.where("doc_id IS NOT NULL"), "doc_id", sizes, shortest, wanted=wanted)
    own = items.select("key", "template", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    # Windows that stand equally far apart in both texts belong to one copy of the item.
    values = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    one_value_each = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item_slots"])))
    totals = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("all_windows"))
    return (
        found.withColumnRenamed("id", "doc_id")
        .join(own, ["key", "template"])
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(values.alias("values"), F.max(F.col("item_slots") == F.col("slots")).alias("verbatim"), F.collect_set("item_at").alias("places"))
        .where(F.col("verbatim") | one_value_each)
        .groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("windows"))
        .join(totals, "item_id")
        .select("doc_id", "item_id", "windows", (F.col("windows") / F.col("all_windows")).alias("share"))
    )


def clean(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that contain no part of a benchmark item; rows without a doc_id stay.

    Items under five words stand in many ordinary sentences, so a document only goes for
    them where one is a whole line of it.
    """

    def plain(text: Column | str) -> Column:
        words = F.translate(F.lower(text), MARKS.decode(), "")
        return F.trim(F.regexp_replace(words, r"[ \t-\r]+", " "))

    items = benchmark.withColumn("_plain", plain("text"))
    is_short = F.regexp_count("_plain", F.lit(" ")) + 1 < SHORTEST_TEMPLATE
    leaked = contaminated(docs, items.where(~is_short), window).select("doc_id")
    short = stored(items.where(is_short & (F.col("_plain") != "")).select("_plain").distinct())
    if not short.isEmpty():
        lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        leaked = leaked.unionByName(lines.select("doc_id", plain("line").alias("_plain")).join(short, "_plain", "left_semi").select("doc_id"))
    return docs.join(leaked.distinct(), "doc_id", "left_anti").select(docs.columns)
