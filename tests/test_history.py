"""Type-2 history: one-pass replay, load-by-load merge and a plain Python model agree."""

import datetime as dt
import random

from shelfline.operators import history as H

UTC = dt.timezone.utc
ATTRS = ("k", "a", "v")


def model(loads):
    """Apply loads in order with the timestamp strategy, as a plain dictionary walk."""
    open_rows, closed = {}, []
    for _, rows in sorted(loads.items()):
        for k, a, v in sorted(set(rows), key=str):
            if v is None:
                continue
            cur = open_rows.get(k)
            if cur is None:
                open_rows[k] = (k, a, v)
            elif v > cur[2]:
                closed.append((*cur, v))
                open_rows[k] = (k, a, v)
    return sorted(closed + [(*r, None) for r in open_rows.values()], key=str)


def made_up_loads(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    loads = {}
    for load_id in range(1, 6):
        rows = []
        for key in rnd.sample(range(12), 8):
            v = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.randint(0, 6))
            rows.append((f"K{key}", rnd.choice(["x", "y", None]), v))
        rows += rows[:2]  # exact copies within a load
        loads[load_id] = rows
    return loads


def to_df(spark, loads):
    rows = [(lid, k, a, v) for lid, rs in loads.items() for k, a, v in rs]
    return spark.createDataFrame(rows, "load_id long, k string, a string, v timestamp")


def rows_of(df):
    return sorted(((r.k, r.a, r.v.replace(tzinfo=UTC), r.valid_to.replace(tzinfo=UTC) if r.valid_to else None) for r in df.collect()), key=str)


def test_replay_and_merge_match_model(spark):
    for seed in range(3):
        loads = made_up_loads(seed)
        df = to_df(spark, loads)
        want = model(loads)
        assert rows_of(H.scd2_replay(df, "k", "v", ATTRS)) == want
        history = None
        for lid in sorted(loads):
            history = H.scd2_merge(history, df.where(f"load_id = {lid}"), "k", "v", ATTRS)
        assert rows_of(history) == want


def test_reapplying_a_load_changes_nothing(spark):
    loads = made_up_loads(7)
    df = to_df(spark, loads)
    once = H.scd2_merge(None, df.where("load_id = 1"), "k", "v", ATTRS)
    twice = H.scd2_merge(once, df.where("load_id = 1"), "k", "v", ATTRS)
    assert rows_of(once) == rows_of(twice)
    hist = H.scd2_replay(df, "k", "v", ATTRS)
    assert hist.where("valid_to IS NULL").count() == hist.select("k").distinct().count()


def test_as_of_join_picks_the_valid_version(spark):
    def t(day):
        return dt.datetime(2024, 1, day, tzinfo=UTC)

    history = spark.createDataFrame(
        [("C1", "Gold", t(1), t(10)), ("C1", "Silver", t(10), None), ("C2", "Bronze", t(5), None)],
        "customer_id string, tier string, valid_from timestamp, valid_to timestamp",
    )
    sales = spark.createDataFrame(
        [("s1", "C1", t(3)), ("s2", "C1", t(10)), ("s3", "C2", t(2)), ("s4", None, t(3)), ("s5", "C1", t(3))],
        "sale string, customer_id string, ts timestamp",
    )
    out = {r.sale: r.tier for r in H.as_of_join(sales, history, "customer_id", "ts", ["tier"]).collect()}
    assert out == {"s1": "Gold", "s2": "Silver", "s3": None, "s4": None, "s5": "Gold"}
