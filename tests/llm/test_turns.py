"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from shelfline.llm import turns

SHAPE = "conv_id long, turn long, role string, text string, at string, cost int, part string, place string"


def search(symbols):
    """Least (cost, audit) by trying edits in order of cost."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
            continue
        for role in "ua" if audit.count("I") < 5 else "":
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role))
        if i < len(symbols):
            turn = symbols[i]
            extra = 3 if turn.isupper() or turn == "!" else 0
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if turn.lower() in "sua":
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + turn.lower()))
            for role in "ua" if turn != "-" else "":
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, roles + role))
    return best


def test_cheapest_repair_matches_a_full_search_also_in_parts():
    draw = random.Random(1)
    for _ in range(150):
        symbols = "".join(draw.choice("ssuuaaUAS-?!") for _ in range(draw.randrange(6)))
        cut = draw.randrange(len(symbols) + 1)
        whole = turns.cheapest([turns.routes(0, symbols)])
        assert whole == search(symbols)
        assert whole == turns.cheapest([turns.routes(0, symbols[:cut]), turns.routes(1, symbols[cut:])])


@pytest.mark.parametrize("part_turns", [2, 1000])
def test_repairs_of_odd_conversations(spark, monkeypatch, part_turns):
    monkeypatch.setattr(turns, "PART_TURNS", part_turns)
    said = {
        1: [(0, "system", "Rules."), (1, "user", "Hello?"), (2, "assistant", "Hi."), (5, "user", "And then")],
        2: [(0, "user", "Same."), (1, "user", "Same."), (1, "user", " \t"), (2, "assistant", "Yes!\n")],
        3: [(None, "user", None), (None, None, None)],
        4: [(7, "assistant", "Well."), (8, "tool", "42.")],
        None: [(0, "user", "Left out.")],
    }
    rows = [(c, t, role, text, "x", 1, "p", "q") for c, of_one in said.items() for t, role, text in of_one]
    found, repaired = turns.repair(spark.createDataFrame(rows, SHAPE))
    assert {tuple(r) for r in found.collect()} == {
        (1, 2, 0, 0, 1, 0, 4, "KKKD"),
        (2, 0, 1, 1, 0, 2, 8, "KDDK"),
        (3, 0, 2, 0, 0, 1, 8, "DD"),
        (4, 0, 0, 0, 0, 1, 6, "RR"),
    }
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {r.conv_id: r.sha256 for r in turns.transcript_digests(repaired).collect()} == {
        1: digest("system:Rules.", "user:Hello?", "assistant:Hi."),
        2: digest("user:Same.", "assistant:Yes!\n"),
        4: digest("user:Well.", "assistant:42."),
    }


def test_no_conversations(spark):
    found, repaired = turns.repair(spark.createDataFrame([], SHAPE))
    assert found.count() == 0 and turns.transcript_digests(repaired).count() == 0
