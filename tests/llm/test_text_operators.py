"""Text operators against plain Python versions, on small made-up rows and the sample tables.

All texts, archives, tool calls and secrets here are made up for the tests.
"""

import collections
import gzip
import hashlib
import itertools
import json
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfline.llm import archives, common, components, decontamination, jobs, mixing, quality, repeated_lines, secrets, simhash, spot_signatures, suffix_tree, tool_calls

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, fingerprint int, node string, score string, position string, taken_lines string"


def made_docs():
    """Nulls in every column, empty and long texts, repeated rows, and near copies."""
    draw = random.Random(3)
    words = ["the", "of", "and", "to", "river", "stone", "Market", "14", "km", "été", "Über", "run", "walk", "quiet", "lamp", "orange"]
    text = lambda n: " ".join(draw.choice(words) + str(draw.randrange(40)) * (draw.random() < 0.5) for _ in range(n))
    long = text(4000)
    line = text(30)
    texts = [None, "", " \n\t ", "one", line, line, line.replace("river", "lake", 1), text(60) + "\n" + line, long, long + " end", *(text(draw.randrange(20, 90)) for _ in range(25))]
    rows = [(i, t, "en" if i % 3 else None, ["b", "a", None, "ä"][i % 4], None, "x", 1, "n", "s", "p", "t") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[0], (None, text(30), *[None] * 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def by_hand_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(docs, spark):
    extra = spark.createDataFrame([(100 + i, "a b c d e f g h " * 30 + "x" * i, *[None] * 9) for i in range(12)], COLUMNS)
    rows = docs.where("doc_id IS NOT NULL").unionByName(extra)
    prints = {r.doc_id: by_hand_print(r.text) for r in rows.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(rows).collect()
    assert len(found) == rows.count()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_near_links_reach_all_close_fingerprints(spark, max_bits):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        prints |= {p ^ 1 << draw.randrange(64), p ^ 1 << draw.randrange(64) ^ 1 << 63, p ^ 7}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), max_bits)
    groups = {r.node: r.root for r in components.components(links).collect()}
    root = lambda p: groups.get(p[0], p[0])
    parent = {p: p for p in signed}
    for _ in range(6):
        for a, b in itertools.combinations(signed, 2):
            if ((a[0] ^ b[0]) % 2**64).bit_count() <= max_bits:
                parent[a] = parent[b] = min(parent[a], parent[b])
    assert {p: root(p) for p in signed} == {p: parent[p][0] for p in signed}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 60)]
    found = components.components(spark.createDataFrame(chain + star + [(5, 5), (None, 3)], "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(201)} | {(1000 + i, 1000) for i in range(60)}


def test_mix_meets_targets_and_stops_at_three_times_a_source(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "en", "abc"[0 if i < 30 else 1 if i < 300 else 2], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    planned = mixing.plan_mix(docs, schedules=jobs.CURRICULUM).collect()
    size = collections.Counter()
    for r in planned:
        size[r.source] += r.size
    # By hand: a and b want more than three times their size, and c takes the rest.
    expected = {"a": 3 * size["a"], "b": 3 * size["b"]}
    expected["c"] = sum(size.values()) - sum(expected.values())
    taken = collections.Counter()
    for r in planned:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == size[r.source]
        assert r.taken == len(r.positions) * r.size <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 7
    again = {r.doc_id: r.positions for r in mixing.plan_mix(docs.repartition(7), schedules=jobs.CURRICULUM).collect()}
    assert again == {r.doc_id: r.positions for r in planned}


def test_schedule_places_three_quarters_of_a_source_in_its_strong_half(spark):
    rows = [(i, "w w w", "en", "only", 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stream = mixing.mix(docs, schedules=jobs.CURRICULUM)
    positions = [r.position for r in stream.select("position").collect()]
    assert positions == sorted(positions) and len(positions) == 2000
    assert sum(p < 0.5 for p in positions) == pytest.approx(1500, abs=2)


def superfluous(rows):
    """Line places that have an equal line before them, or one within one edit for every ten words."""
    lines = [(i, at, line.encode().lower().split()) for i, text in sorted(rows) for at, line in enumerate(text.split("\n"))]
    lines = [(i, at, w) for i, at, w in lines if w]

    def near(a, b):
        most = min(len(a), len(b)) // 10
        if a == b or abs(len(a) - len(b)) > most:
            return a == b
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            if min(row) > most:
                return False
        return row[-1] <= most

    return {(i, at) for k, (i, at, w) in enumerate(lines) if any(near(w, v) for _, _, v in lines[:k])}


def test_long_lines_may_differ_in_one_word_of_ten(spark):
    draw, texts = random.Random(5), []
    for size in (20, 29, 30, 49, 93):
        base = [f"w{draw.randrange(500)}" for _ in range(size)]
        texts.append(" ".join(base))
        for edits in (2, size // 10, size // 10, size // 10 + 1):
            line = list(base)
            for at in sorted(draw.sample(range(size), edits), reverse=True):
                line[at : at + 1] = draw.choice([["x"], [], [line[at], "y"]])
            texts.append(" ".join(line))
    expected = superfluous(enumerate(texts))
    assert 10 < len(expected) < 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r["at"]) for r in repeated_lines.repeated_lines(docs).collect()} == expected


def test_lines_go_without_only_those_words_that_may_differ():
    lines = repeated_lines.Lines([b"\n".join(b" ".join(b"w%d" % i for i in range(n)) for n in (10, 11, 11))])
    # Shared: the start, the end, and (third half of a line with 11 words) the end as well as the start.
    shared = np.array([[True, False, False], [False, True, False], [True, False, True]])
    first, last = lines.cuts(np.arange(3), shared)
    assert [list(x) for x in zip(first, last)] == [[4, 10], [0, 6], [0, 11]]
    keys, cut = lines.shortened(np.arange(3), first, last)
    assert len(keys) == 6 + 6 + 11 and list(cut[:7]) == [4, 5, 6, 7, 8, 9, 0]


def test_texts_with_the_same_id_keep_their_own_lines(spark):
    rows = [(1, "alpha one"), (2, "alpha one\nbeta two"), (2, "delta four\nalpha one"), (2, "delta four\nalpha one"), (3, "epsilon five\ndelta four")]
    left = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in left) == [(1, "alpha one"), (2, "beta two"), (2, "delta four"), (2, "delta four"), (3, "epsilon five")]


def test_lines_that_only_share_a_phrase_do_not_meet(spark):
    phrase = "all of these begin alike".split()
    made = [" ".join([*phrase, "too", *(f"w{i}x{k}" for k in range(15))]) for i in range(300)]
    # Two edits in another half each: only the pieces between them tell.
    words = made[7].split()
    made.append(" ".join([*words[:8], "x", *words[9:13], "y", *words[14:]]))
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(made)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, at long")
    pairs = repeated_lines.lines_to_compare(docs, repeated_lines.worth_comparing(docs), none)
    assert [(r.earlier.doc_id, r.later.doc_id) for r in pairs.collect()] == [(7, 300)]


def test_key_filters_grow_with_their_keys(spark):
    sizes = []
    for n in (100, 200_000):
        keys = spark.range(n).select(F.xxhash64("id").alias("key"))
        found = common.KeyFilter(keys, "key")
        others = spark.range(n, 2 * n).select(F.xxhash64("id").alias("key"))
        assert found.keep(keys, "key").count() == n and found.keep(others, "key").count() < n / 10
        sizes.append(found.mask)
        found.free()
    assert sizes[0] < 8 * 5000 < sizes[1] < 8 * 2_000_000


def test_repeated_lines_match_comparison_of_all_lines(docs, spark):
    base = [f"w{i}" for i in range(11)]
    edits = [base[:k] + ["x"] + base[k + 1 :] for k in (0, 5, 10)] + [base[:k] + base[k + 1 :] for k in (0, 10)] + [base[:6] + ["y"] + base[6:], base[:2] + ["p", "q"] + base[4:], ["w0"] * 12, ["w0"] * 13]
    made = [(200 + i, "short line\n" + " ".join(e) + "\n\nshort line", *[None] * 9) for i, e in enumerate([base, *edits])]
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(spark.createDataFrame(made, COLUMNS))
    expected = superfluous([(r.doc_id, r.text) for r in rows.collect() if r.text is not None])
    assert {(r.doc_id, r["at"]) for r in repeated_lines.repeated_lines(rows).collect()} == expected
    left = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(rows).collect()}
    for r in rows.collect():
        kept = [line for at, line in enumerate((r.text or "").split("\n")) if (r.doc_id, at) not in expected]
        touched = any(i == r.doc_id for i, _ in expected)
        if touched and not "".join(kept).strip():
            assert r.doc_id not in left
        else:
            assert left[r.doc_id] == (r.text if r.text is None else "\n".join(kept))


def test_suffix_tree_base_counts_and_gain(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    held = F.col("doc_id") % 5 == 1
    rows = suffix_tree.score_texts(docs, held).collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = collections.Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 1, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def by_hand_tree(texts, settings):
    """Probability of a token after up to two others, the retained contexts, and all known tokens."""
    counts, after = collections.Counter(), collections.defaultdict(collections.Counter)
    for text in texts:
        own = [None, *text.split(), None]
        counts.update(own[1:])
        for i, token in enumerate(own[1:], 1):
            after[own[i - 1],][token] += 1
            if i > 1:
                after[own[i - 2], own[i - 1]][token] += 1
    size = sum(counts.values()) + len(counts) + 1
    retained = set()

    def inside(token, context):
        n = after[context][token]
        left = sum(m for m in after[context].values() if m < settings.least) + settings.smoothing
        return (n * (n >= settings.least) + left * p(token, context[1:])) / (after[context].total() + settings.smoothing)

    def p(token, context):
        if not context:
            return (counts[token] + 1) / size
        return inside(token, context) if context in retained else p(token, context[1:])

    for context in sorted(after, key=len):
        often = {t: n for t, n in after[context].items() if n >= settings.least}
        if after[context].total() >= settings.least and often and sum(n * math.log2(inside(t, context) / p(t, context[1:])) for t, n in often.items()) >= settings.divergence:
            retained.add(context)
    return p, retained, counts


def test_suffix_tree_learns_contexts_of_rare_words_and_probabilities_add_up(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["a", "b", "c", "d"], [8, 4, 2, 1], k=200)) + " kilo lima mike" * (i % 40 == 0) + [" oscar papa romeo", " sierra papa tango"][i % 2] * (i % 5 == 0) for i in range(300)]
    settings = suffix_tree.Settings()
    p, retained, counts = by_hand_tree(texts, settings)
    assert ("kilo",) in retained and any(len(context) == 2 for context in retained)
    for context in retained:
        assert sum(p(t, context) for t in [*counts, "unseen"]) == pytest.approx(1)
    asked = ["", "kilo lima mike", "a unseen b", "lima mike kilo lima", "sierra papa romeo", *texts[:3]]
    docs = spark.createDataFrame(list(enumerate([*texts, *asked])), "doc_id long, text string")
    for settings in (settings, suffix_tree.Settings(common_share=1.0)):
        found = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 300, settings).collect()}
        for i, text in enumerate(asked, 300):
            own = [None, *text.split(), None]
            assert found[i] == pytest.approx(sum(math.log10(p(t, tuple(own[max(k - 1, 0) : k + 1]))) for k, t in enumerate(own[1:])))


def test_reworded_benchmark_items_are_found_only_with_consistent_values(spark):
    item = "Natalia sold 48 clips in April and then she sold 48 pins in May to Bob for 3 dollars"
    same = item.replace("48", "17").replace("Natalia", "Chloe").replace("3 dollars", "9 euros")
    mixed = "Natalia sold 5 clips in April and then she sold 6 pins in June"
    filler = "some other words stand here before it and "
    texts = [item, filler + same, filler + item.upper(), filler + mixed, None, "", filler * 3, "1 2 3 4 5 6 7 8 9 10 11 12"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item), (10, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {(0, 7), (1, 7), (2, 7), (7, 10)}
    assert found[0, 7] == found[1, 7] == found[7, 10] == 1
    kept = decontamination.clean(docs, bench).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [3, 4, 5, 6] and len(kept) == 5


def test_short_items_and_number_series_are_found_word_for_word(spark):
    series = "3 9 27 81 243 729 2187 6561 19683 59049 177147 what"
    bench = spark.createDataFrame([(1, series), (2, "Name Élan's capital"), (3, "7 + 5")], "item_id long, text string")
    texts = [f"next comes {series} now", series.replace("9 ", "8 "), "please name élan's CAPITAL today", "name the capital", "so 7 + 5 is", "so 7 + 6 is"]
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(0, 1, 1), (2, 2, 1), (4, 3, 1)}


def test_short_items_only_remove_documents_where_they_are_a_line(spark):
    bench = spark.createDataFrame([(1, "The"), (2, "what is two plus two, then?"), (3, None), (4, " ")], "item_id long, text string")
    texts = ["the cat", "a cat\n the!\nsat", "so what is two plus two then", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in decontamination.clean(docs, bench).collect()} == {0, 3, 4}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "x y z"), (None, "p q r s"), (None, "p q r s"), (None, None), (4, "u v w"), (4, "other words altogether")]
    left = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(map(tuple, left.collect())) == collections.Counter(set(rows) - {(2, "a b c d")})


def test_quality_separates_held_out_documents(spark, sf001):
    scored = jobs.rate_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_attention_gradient_matches_differences():
    draw = np.random.default_rng(0)
    bags = [draw.random((n, quality.FEATURES)) for n in (1, 3, 2)]
    model, x, starts, label = quality.train(bags, np.array([1.0, 0, 1]), epochs=1), np.vstack(bags), np.array([0, 1, 4]), np.array([1.0, 0, 1])
    loss = lambda: -np.mean(np.log(np.where(label == 1, s := model.forward(x, starts)["score"], 1 - s)))
    for name, gradient in model.gradient(x, starts, label).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] += 1e-5


def test_fingerprints_compare_each_document_with_its_edited_copy(docs):
    rows = sorted({(r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None})
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in spot_signatures.compare_with_edits(unique).collect()}
    assert len(found) == len(rows)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        own, changed = (spot_signatures.signatures(t.encode()) for t in (text, edited))
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert spot_signatures.parse(found[i].fingerprint) == own
        assert found[i].near_edited == (len(own & changed) / len(own | changed) if own | changed else 1)


def test_similar_signature_sets_are_all_found(spark):
    draw = random.Random(8)
    pool = [f"{draw.getrandbits(32):08x}" for _ in range(400)]
    sets = [frozenset(), frozenset(), frozenset(pool[:4]), frozenset(pool[:5]), frozenset(pool[:6]), frozenset(pool[1:5]), frozenset(pool[:4])]
    for size in (3, 10, 40, 200):
        first = draw.sample(pool, size)
        for _ in range(15):
            sets.append(frozenset(first[draw.randrange(max(size // 6, 1)) :] + draw.sample(pool, draw.randrange(size // 8 + 1))))
    rows = [(i, spot_signatures.fingerprint(found)) for i, found in enumerate(sets)] + [(None, "00000001"), (3, spot_signatures.fingerprint(sets[3]))]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string").repartition(3)
    found = spot_signatures.similar(prints, F.col("doc_id") % 2 == 0).collect()
    smallest, asked = {}, set()
    for i, one in enumerate(sets):
        smallest.setdefault(one, i)
        if i % 2 == 0:
            asked.add(one)
    expected = {
        (smallest[a], smallest[b]): len(a & b) / len(a | b)
        for a, b in itertools.permutations(filter(None, smallest), 2)
        if a in asked and len(a & b) * 5 >= len(a | b) * 4
    }
    assert {(r.query, r.doc_id): r.likeness for r in found} == expected and len(found) == len(expected)
    assert (2, 3) in expected and len(expected) > 50
    assert spot_signatures.similar(prints.limit(0), F.lit(True)).collect() == []


def test_every_candidate_of_a_word_is_found(spark):
    first, second = "a1B2" * 5, "c3D4" * 6
    docs = spark.createDataFrame([(1, f'set token {{"id":"{first}","key":"{second}"}} now'), (2, "plain words"), (3, None), (4, f"\n\t{'e5F6' * 7}")], "doc_id long, text string")
    found = secrets.candidates(docs, F.lit("src/a")).orderBy("length").collect()
    assert [(r.doc_id, r.at, r.candidate) for r in found] == [(1, 2, first), (1, 2, second), (4, 0, "e5F6" * 7)]
    assert all(r.secret_near == 1 and r.assigned == 1 for r in found[:2])


def test_arc_versions_convert_and_read_back(spark, tmp_path):
    body = lambda text: b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + text
    big, tricky = b"x" * 1200, b"a\r\n\r\nWARC/1.0\r\n\r\nfiledesc: " + "é\n".encode()
    version1 = b"1 0 Archive\nURL IP-address Archive-date Content-type Archive-length\n"
    version2 = b"2 0 Archive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    one = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(version1), version1)
    two = b"filedesc://b.arc 0.0.0.0 20240101000000 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(version2), version2)
    for url, date, text in ((b"http://x/a b", b"20200102030405", big), (b"http://x/c", b"2021", tricky), (b"http://x/n", b"2020", b"")):
        one += b"%s 1.2.3.4 %s text/html %d\n%s\n" % (url, date, len(body(text)), body(text))
    two += b"http://y/ 1.2.3.4 20220101000000 text/html 200 - - 5 b.arc %d\n%s\n" % (len(body(big)), body(big))
    two += b"dns:y 1.2.3.4 20220101000000 text/dns 200 - - 9 b.arc 3\nabc\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc.gz").write_bytes(gzip.compress(one))
    (tmp_path / "arc" / "b.arc").write_bytes(two)
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: (r.record_type, r.payload_bytes, r.refers_to_url) for u, r in found.items()} == {
        "http://x/a b": ("revisit", 1200, "http://y/"),
        "http://x/c": ("response", len(tricky), None),
        "http://x/n": ("response", 0, None),
        "http://y/": ("response", 1200, None),
        "dns:y": ("resource", 3, None),
    }
    assert found["http://x/c"].payload_digest == hashlib.sha1(tricky).hexdigest() and found["http://x/c"].date == "2021-01-01T00:00:00Z"
    assert found["http://x/a b"].refers_to == found["http://y/"].record_id
    with pytest.raises(ValueError, match="shorter"):
        list(archives.arc_records(one[:-700]))


def test_tool_calls_are_linked_ordered_and_validated(spark):
    calls = [(1, 1, "a", "f", '{"y": 1.5,  "x":"p"}'), (1, 3, "b", "f", '{"x":"$a"}'), (1, 5, "c", "f", '{"x":"$b","y":"bad","q":null}'), (1, 6, "d", "g", "nope"), (1, 7, "e", "f", '{"x":"$5","y":"$5"}')]
    calls += [(2, 1, "a", "f", '{"x":"$b"}'), (2, 2, "b", "f", '{"x":"$a"}'), (2, 1, "a", "f", '{"x":"$b"}'), (None, 1, "a", "f", None), (3, None, "z", None, None)]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "ok"), (1, 4, "b", None), (9, 1, "a", "stray")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "x", "string", True), ("f", "y", "number", False)], "tool string, parameter string, type string, required boolean")
    found = {(r.conv_id, r.call_id): (r.step, r.errors) for r in tool_calls.format_calls(calls, results, schemas).collect()}
    assert found == {
        (1, "a"): (0, []),
        (1, "b"): (1, []),
        (1, "c"): (2, ["no result", "unknown: q", "wrong type: y"]),
        (1, "d"): (0, ["arguments are not a JSON object", "no result", "unknown tool"]),
        (1, "e"): (0, ["no result", "wrong type: y"]),
        (2, "a"): (None, ["circular", "no result"]),
        (2, "b"): (None, ["circular", "no result"]),
        (3, "z"): (0, ["arguments are not a JSON object", "no result", "unknown tool"]),
    }
    message = tool_calls.format_calls(calls, results, schemas).where("conv_id = 1 AND call_id = 'a'").first().message
    assert message == json.dumps({"arguments": {"x": "p", "y": 1.5}, "call_id": "a", "result": "ok", "tool": "f"}, separators=(",", ":"))


def test_forest_tells_secrets_from_long_words(spark):
    draw = random.Random(4)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    word = lambda: "".join(draw.choices(["the", "ing", "ment", "tion", "ter", "ness"], k=6))
    rows = [(i, f'say {word()} token = "{key()}" then {word()} and {word()}') for i in range(120)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.candidates(docs, F.lit(None).cast("string")).select("doc_id", "candidate").collect()
    labels = spark.createDataFrame([(r.doc_id, r.candidate, len(r.candidate) == 40 and r.candidate[0] in "0123456789abcdef" and any(c.isdigit() for c in r.candidate)) for r in found if r.doc_id < 80], "doc_id long, candidate string, is_secret boolean")
    kept = secrets.scan(docs, secrets.fit(docs, labels)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(120)) and all(r["at"] == 4 and r.length == 40 for r in kept)


def test_odd_rows_and_clashing_columns(docs, empty, spark):
    """Every operator takes NULLs, repeated rows and its own column names as extra columns, and empty tables."""
    bench = spark.createDataFrame([(1, "some words that no document of this test holds in this order")], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1), (8, 0), (None, 1), (9, None), (9, None)], "doc_id long, label int")
    operators = {
        "mixed": (lambda d: mixing.plan_mix(d), docs.count()),
        "stream": (lambda d: mixing.mix(d), None),
        "groups": (lambda d: simhash.near_duplicates(d), docs.count()),
        "one each": (lambda d: simhash.one_per_group(d), None),
        "lines": (lambda d: repeated_lines.without_repeated_lines(d), None),
        "scores": (lambda d: suffix_tree.score_texts(d, F.lit(False)), docs.count()),
        "leaks": (lambda d: decontamination.contaminated(d, bench), 0),
        "clean": (lambda d: decontamination.clean(d, bench), docs.count()),
        "quality": (lambda d: quality.score(d, quality.fit(d, labels)), docs.count()),
        "prints": (lambda d: spot_signatures.fingerprints(d), docs.count()),
        "edits": (lambda d: spot_signatures.compare_with_edits(d), docs.where("doc_id IS NOT NULL").count()),
        "secrets": (lambda d: secrets.candidates(d, F.lit("docs/a")), None),
    }
    for name, (operator, rows) in operators.items():
        found = len(operator(docs).collect())
        assert rows is None or found == rows, name
        assert operator(empty).collect() == [], name
