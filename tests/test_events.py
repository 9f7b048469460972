"""Event-time operators, stored summaries, properties and event streams on small rows.  All events are made up for these tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from creditscope.operators.timeseries import HOUR, latest_before, rolling_sums, within_interval
from creditscope.plans import events as plans
from creditscope.streaming import events as streams

START = datetime(2024, 3, 9, 22)


def rows_of(draw: random.Random, n: int) -> list[tuple]:
    """Events of one very busy user, a quiet one and none, many at equal times, over two days with a clock change."""
    kinds = ["click", "error", "purchase", "view", None]
    out = []
    for i in range(n):
        ts = None if draw.random() < 0.02 else START + timedelta(minutes=draw.randrange(2880), microseconds=draw.choice([0, 0, 1]))
        out.append((i, ts, draw.choice([1] * 20 + [2, None]), draw.choice(kinds), draw.choice([None, 1.0, 2.5]), None))
    return out + out[:5]


@pytest.fixture(scope="module")
def sample(spark):
    rows = rows_of(random.Random(1), 600)
    return rows, spark.createDataFrame(rows, streams.EVENTS)


def test_latest_earlier_row_is_found_across_cells(spark, sample):
    rows, events = sample
    for cell in (HOUR // 4, 1000 * HOUR):
        got = latest_before(events.where("event_type = 'error'"), events.where("event_type = 'click'"), "user_id", "ts", "event_id", cell=cell)
        want = []
        for i, ts, user, kind, *_ in rows:
            if kind == "error":
                clicks = [(r[1], r[0]) for r in rows if r[3] == "click" and None not in (r[1], ts, user) and r[2] == user and r[1] < ts]
                want.append((i, max(clicks, default=None)))
        found = [(r.event_id, r.latest and (r.latest.ts, r.latest.event_id)) for r in got.collect()]
        assert sorted(found, key=repr) == sorted(want, key=repr)


def test_each_pair_within_the_interval_meets_once(sample):
    rows, events = sample
    reach = HOUR // 6
    got = [(r.row.event_id, r.earlier.event_id) for r in within_interval(events, events, "user_id", "ts", reach).collect()]
    timed = [r for r in rows if r[1] and r[2]]
    want = [(a[0], b[0]) for a in timed for b in timed if a[2] == b[2] and timedelta() < a[1] - b[1] <= timedelta(minutes=10)]
    assert sorted(got) == sorted(want)


def test_rolling_sums_leave_out_what_is_exactly_too_old(sample):
    rows, events = sample
    got = rolling_sums(events, "user_id", "ts", {"n": F.lit(1), "total": F.col("value")}, 2 * HOUR).collect()
    timed = [r for r in rows if r[1] and r[2]]
    inside = lambda a: [b for b in timed if a[2] == b[2] and timedelta() <= a[1] - b[1] < timedelta(hours=2)]
    assert sorted((r.event_id, r.n, r.total) for r in got) == sorted((a[0], len(inside(a)), sum(b[4] or 0 for b in inside(a))) for a in timed)


def test_active_users_come_from_stored_days_alone(spark, tmp_path):
    folder = str(tmp_path / "summaries")
    day = lambda n, users: [(0, START + timedelta(days=n), u, "view", None, None) for u in users]
    days = {0: range(50), 1: range(40, 90), 6: [None], 7: range(5000), 40: [3, 3]}
    first = spark.createDataFrame([r for n in (0, 1) for r in day(n, days[n])], streams.EVENTS)
    plans.store_user_summaries(first, folder)
    rest = spark.createDataFrame([r for n in (1, 6, 7, 40) for r in day(n, days[n])], streams.EVENTS)
    stored = plans.store_user_summaries(rest, folder)
    assert stored.count() == len(days)
    got = {(r.day - START.date()).days: (r.users_1d, r.users_7d, r.users_30d) for r in plans.active_users(stored).collect()}
    assert set(got) == set(days)
    for n, found in got.items():
        for reach, users in zip((1, 7, 30), found, strict=True):
            exact = len({u for m, seen in days.items() if n - reach < m <= n for u in seen} - {None})
            assert users == exact if exact < 100 else abs(users - exact) <= 0.05 * exact


def test_active_users_are_near_the_exact_counts(spark, sf001):
    events = plans.read_events(spark, sf001)
    exact = {r.day: r.n for r in events.where("ts is not null").groupBy(F.to_date("ts").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.day: r.users_1d for r in plans.active_users_by_day(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_properties_are_counted_by_key_and_broken_ones_apart(spark):
    props = ['{"k": 1, "s": "5"}', '{"k": 2.5, "k": null}', '{"k": -3e2}', "{}", "[1]", "5", '{"k": NaN}', "{'k': 1}", '{"k": 1} x', "", None, None, '{"é": {"k": 1}, "": true}', '{"k": 1, "s": "5"}']
    found = plans.property_statistics(spark.createDataFrame([(p,) for p in props], "props string")).collect()
    got = {(r.kind, r.name): tuple(r)[2:] for r in found}
    assert len(found) == len(got)
    assert got == {
        ("key", "k"): (4, 1, 3, -300.0, 1.0, pytest.approx(-298 / 3)),
        ("key", "s"): (2, 0, 0, None, None, None),
        ("key", "é"): (1, 0, 0, None, None, None),
        ("key", ""): (1, 0, 0, None, None, None),
        ("broken", None): (6, None, None, None, None, None),
        ("missing", None): (2, None, None, None, None, None),
    }
    none = {r.kind: r.events for r in plans.property_statistics(spark.createDataFrame([], "props string")).collect()}
    assert none == {"broken": 0, "missing": 0}


def write_batches(spark, path, batches, run):
    """Let one more file arrive before each run, as after a restart."""
    for batch in batches:
        spark.createDataFrame(batch, streams.EVENTS).coalesce(1).write.mode("append").parquet(path)
        result = run()
    return result


def test_late_rows_on_each_side_of_the_mark_are_counted(spark, tmp_path):
    at = lambda hour, minute: datetime(2024, 3, 10, hour, minute)
    event = lambda ts, value=1.0: (1, ts, 1, "view", value, None)
    path, folder = str(tmp_path / "in"), str(tmp_path / "run")
    run = lambda: streams.count_hours(streams.event_stream(spark, path), folder, delay="1 hour")
    batches = [[event(at(1, 5)), event(at(3, 30))], [event(at(1, 40)), event(at(2, 59)), event(None)], [event(at(9, 0), None)]]
    counts = {r.hour.hour: (r.events, r.total_value) for r in write_batches(spark, path, batches, run).collect()}
    assert counts == {1: (2, 2.0), 2: (1, 1.0), 3: (1, 1.0), 9: (1, 0.0)}
    states = sorted((r.hour.hour, r.state) for r in streams.hour_parts(spark, folder).collect())
    assert states == [(1, "closed"), (1, "late"), (2, "closed"), (3, "closed"), (9, "open")]
    forget_last_commit(tmp_path / "run")
    assert {r.hour.hour: (r.events, r.total_value) for r in run().collect()} == counts


def forget_last_commit(folder):
    """Make the stream replay its last batch, as if it had been stopped just before committing it."""
    commits = folder / "checkpoint" / "commits"
    last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def test_two_streams_match_whichever_side_comes_first(spark, tmp_path, sample):
    rows, _ = sample
    path, folder = str(tmp_path / "in"), str(tmp_path / "run")
    source = lambda where: streams.event_stream(spark, path).where(where)
    run = lambda: streams.match_outcomes(source("event_type = 'click'"), source("event_type in ('purchase', 'error')"), folder)
    mixed = random.Random(2).sample(rows, len(rows))
    got = write_batches(spark, path, [mixed[:300], mixed[300:450], mixed[450:]], run)
    timed = [r for r in rows if r[1] and r[2]]
    want = sorted((a[0], b[0]) for a in timed if a[3] == "click" for b in timed if b[3] in ("purchase", "error") and a[2] == b[2] and timedelta() < b[1] - a[1] <= timedelta(hours=1))
    assert sorted((r.click_id, r.outcome_id) for r in got.collect()) == want
    forget_last_commit(tmp_path / "run")
    assert sorted((r.click_id, r.outcome_id) for r in run().collect()) == want
