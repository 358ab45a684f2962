"""Ordered admission and basket admission against a serial replay in Python."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import admission, inventory
from shoplens.operators.admission import admit_in_order, keyed_running_sum, keyed_running_sums, left_after
from shoplens.operators.inventory import admit_baskets, replay_slices


def serial_admission(rows, capacity):
    """rows: (key, seq, amount); capacity: key -> start. Returns seq -> (admitted, left)."""
    left = dict(capacity)
    out = {}
    for key, seq, amount in sorted(rows, key=lambda r: (r[0], r[1])):
        cap = left.get(key)
        ok = cap is not None and amount is not None and 0 < amount <= cap
        if ok:
            left[key] = cap - amount
        out[seq] = (ok, left.get(key))
    return out


def serial_baskets(lines, capacity):
    """lines: (request, key, amount). Returns request -> committed and (request, key) -> fits."""
    left = dict(capacity)
    by_req = {}
    for r, k, a in lines:
        by_req.setdefault(r, []).append((k, a))
    committed, fits = {}, {}
    for r in sorted(by_req):
        ok_lines = []
        for k, a in by_req[r]:
            cap = left.get(k)
            f = cap is not None and a > 0 and a <= cap
            fits[(r, k)] = f
            ok_lines.append(f)
        committed[r] = all(ok_lines)
        if committed[r]:
            for k, a in by_req[r]:
                left[k] -= a
    return committed, fits


def test_stock_five_with_four_three_one(spark):
    df = spark.createDataFrame([(1, 1, 4, 5), (1, 2, 3, 5), (1, 3, 1, 5)], "k long, s long, a int, c int")
    got = admit_in_order(df, "k", "s", "a", "c")
    got = left_after(got, "k", "s", "a", "c").orderBy("s").collect()
    assert [r.admitted for r in got] == [True, False, True]
    assert [r.left_after for r in got] == [1, 1, 0]


def test_keyed_running_sum_splits_hot_key(spark):
    rng = random.Random(7)
    rows = [(1 if rng.random() < 0.4 else rng.randint(2, 40), i, rng.randint(-3, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, s long, v int")
    got = {r.s: r.rs for r in keyed_running_sum(df, "k", "s", F.col("v"), "rs", partitions=7).collect()}
    run = {}
    for k, s, v in sorted(rows):
        run[k] = run.get(k, 0) + v
        assert got[s] == run[k]


def test_admission_matches_serial_replay_with_hot_key(spark):
    rng = random.Random(3)
    capacity = {k: rng.randint(-2, 60) for k in range(1, 30)}
    capacity[1] = 400
    rows = []
    for seq in range(4000):
        key = 1 if rng.random() < 0.35 else rng.randint(1, 35)  # keys above 29 are unknown
        amount = rng.choice([rng.randint(1, 6), rng.randint(-1, 0), rng.randint(20, 90)])
        rows.append((key, seq, amount))
    df = spark.createDataFrame(
        [(k, s, a, capacity.get(k)) for k, s, a in rows], "k long, s long, a int, c int"
    )
    want = serial_admission(rows, capacity)
    tracked = admit_in_order(df, "k", "s", "a", "c", partitions=5, left_column="left").collect()
    assert len(tracked) == len(rows)
    for r in tracked:
        assert (r.admitted, r.left) == want[r.s], r


def test_phases_follow_the_bits_of_the_capacity(spark, monkeypatch):
    """Requests of alternating size, the worst case for prefix sums: too large, then small enough."""
    phases = []

    def counted(*args, **kwargs):
        phases.append(1)
        return keyed_running_sums(*args, **kwargs)

    monkeypatch.setattr(admission, "keyed_running_sums", counted)
    capacity = {1: 1_000_000, 2: 37}
    rows, left = [], capacity[1]
    for seq in range(6000):
        # Each large request just exceeds what is left, each small one is admitted.
        amount = left + 1 if seq % 2 else max(1, left // 3000)
        rows.append((1, seq, amount))
        left -= 0 if seq % 2 else amount
    rows += [(2, 10_000 + seq, 38 - seq) for seq in range(40)]
    df = spark.createDataFrame([(k, s, a, capacity[k]) for k, s, a in rows], "k long, s long, a long, c long")
    want = serial_admission(rows, capacity)
    got = admit_in_order(df, "k", "s", "a", "c", partitions=3).collect()
    assert {r.s: r.admitted for r in got} == {s: ok for s, (ok, _) in want.items()}
    assert len(phases) <= capacity[1].bit_length()


def test_phases_of_money(spark):
    """Exact decimals, where half a room is no whole cent."""
    rng = random.Random(5)
    capacity = {k: Decimal(rng.randint(1, 30_000)) / 100 for k in range(40)}
    rows = [(rng.randrange(40), seq, Decimal(int(rng.paretovariate(0.6)) % 40_000) / 100) for seq in range(3000)]
    df = spark.createDataFrame([(k, s, a, capacity[k]) for k, s, a in rows], "k long, s long, a decimal(18,2), c decimal(18,2)")
    want = serial_admission(rows, capacity)
    got = admit_in_order(df, "k", "s", "a", "c", left_column="left").collect()
    assert {r.s: (r.admitted, r.left) for r in got} == want


def test_baskets_match_serial_replay(spark):
    rng = random.Random(11)
    capacity = {k: rng.randint(0, 25) for k in range(1, 20)}
    capacity[1] = 30
    lines = []
    for req in range(1, 600):
        keys = {1 if rng.random() < 0.3 else rng.randint(1, 22) for _ in range(rng.randint(1, 4))}
        for k in keys:
            lines.append((req, k, rng.choice([rng.randint(1, 4), 0, rng.randint(5, 15)])))
    df = spark.createDataFrame(
        [(r, k, a, capacity.get(k)) for r, k, a in lines], "r long, k long, a int, c int"
    )
    committed, fits = serial_baskets(lines, capacity)
    got = admit_baskets(df, "r", "k", "a", "c").collect()
    assert len(got) == len(lines)
    for row in got:
        assert row.committed == committed[row.r], row
        assert row.fits == fits[(row.r, row.k)], row


def test_baskets_with_uneven_ids_and_one_hot_product(spark):
    """Ids far apart and a product in every basket: a long chain of decisions."""
    rng = random.Random(21)
    capacity = {k: rng.randint(0, 12) for k in range(1, 9)} | {1: 60}
    lines = []
    for req in (r**3 for r in range(1, 120)):
        for k in {1, *(rng.randint(2, 9) for _ in range(rng.randint(0, 3)))}:
            lines.append((req, k, rng.randint(1, 4)))
    df = spark.createDataFrame([(r, k, a, capacity.get(k)) for r, k, a in lines], "r long, k long, a int, c int")
    committed, fits = serial_baskets(lines, capacity)
    got = admit_baskets(df, "r", "k", "a", "c").collect()
    assert len(got) == len(lines)
    for row in got:
        assert row.committed == committed[row.r] and row.fits == fits[(row.r, row.k)], row


def test_baskets_with_tiny_arrow_batches(spark):
    """Batches of a few rows cut slices and baskets; the replay must carry its state across them."""
    rng = random.Random(21)
    capacity = {k: rng.randint(0, 12) for k in range(1, 9)}
    lines = []
    for req in range(1, 200):
        for k in {1 if rng.random() < 0.4 else rng.randint(1, 9) for _ in range(rng.randint(1, 4))}:
            lines.append((req, k, rng.randint(1, 4)))
    df = spark.createDataFrame([(r, k, a, capacity.get(k)) for r, k, a in lines], "r long, k long, a int, c int")
    committed, fits = serial_baskets(lines, capacity)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = admit_baskets(df, "r", "k", "a", "c", slices=5).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for row in got:
        assert row.committed == committed[row.r] and row.fits == fits[(row.r, row.k)], row


def test_only_slices_with_other_starting_stock_are_replayed(spark, monkeypatch):
    """Products sell out in turn, each within a few requests, so most slices settle at once."""
    replayed = []

    def counted(lines, *args):
        replayed.append(sorted(r[0] for r in lines.select("_slice").distinct().collect()))
        return replay_slices(lines, *args)

    monkeypatch.setattr(inventory, "replay_slices", counted)
    rng = random.Random(2)
    capacity = {k: 40 for k in range(1, 41)}
    lines = [(r, k, rng.randint(1, 5)) for r in range(1, 1201) for k in {1 + r // 30 % 40, 1 + (r + 7) // 30 % 40}]
    df = spark.createDataFrame([(r, k, a, capacity[k]) for r, k, a in lines], "r long, k long, a int, c int")
    committed, fits = serial_baskets(lines, capacity)
    for row in admit_baskets(df, "r", "k", "a", "c", slices=12).collect():
        assert row.committed == committed[row.r] and row.fits == fits[(row.r, row.k)], row
    *rounds, last = replayed
    assert last == list(range(12)) and rounds[0] == list(range(11))
    assert all(0 not in again for again in rounds[1:]) and sum(map(len, rounds)) <= 2 * 11, replayed
    # One slice needs no rounds at all.
    replayed.clear()
    assert admit_baskets(df, "r", "k", "a", "c").filter("committed").count() == sum(committed[r] for r, _, _ in lines)
    assert replayed == [[0]]
