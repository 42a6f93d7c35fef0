"""Neighbours across ranges, event snapshots, change logs, yearly ratings and batch merges against plain Python.

All names and numbers are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from cardmart.operators.ordered import in_ranges, with_neighbour, with_position
from cardmart.operators.ratings import participant_rating_by_year
from cardmart.operators.snapshots import event_snapshots

from .fixture_rows import INFOBOX_SCHEMA, T0


def test_neighbours_of_a_hot_key(spark):
    rows = [("hot", i) for i in range(500)] + [("rare", 3), ("rare", 9), ("once", None)]
    random.Random(5).shuffle(rows)
    ranged = in_ranges(spark.createDataFrame(rows, "k string, v int"), ["k"], ["v"])
    assert ranged.filter("k = 'hot'").select("_range").distinct().count() > 1
    df = with_neighbour(ranged, ["k"], ["v"], F.col("v"), "before")
    df = with_position(with_neighbour(df, ["k"], ["v"], F.col("v"), "after", following=True), ["k"], ["v"], "at")
    got = {(r.k, r.v): (r.before, r.after, r["at"]) for r in df.collect()}
    want = {("hot", i): (i - 1 if i else None, i + 1 if i < 499 else None, i + 1) for i in range(500)}
    assert got == want | {("rare", 3): (None, 9, 1), ("rare", 9): (3, None, 2), ("once", None): (None, None, 1)}


def _infobox(venue, page, hour, event="Gala (1990)"):
    return (event, "August 20, 1990", None, venue, None, None, "WWE", page, T0 + dt.timedelta(hours=hour))


def test_event_snapshots(spark):
    rows = [_infobox("Old", 1, 0), _infobox("Old", 2, 1), _infobox("New", 3, 2), _infobox("Old", 5, 4), _infobox(None, 4, 3),
            _infobox("New", 3, 2), _infobox("Zoo", 3, 2), _infobox(None, 3, 2), _infobox("Old", 9, 9, "Gala"), _infobox("Hut", 7, 1, "Gala (1991)")]
    got = sorted((r.event_year, r.version, r.event_venue, (r.valid_from - T0).seconds // 3600, r.valid_to and (r.valid_to - T0).seconds // 3600)
                 for r in event_snapshots(spark.createDataFrame(rows, INFOBOX_SCHEMA)).collect())
    assert got == [("1990", 1, "Old", 0, 2), ("1990", 2, "New", 2, 3), ("1990", 3, None, 3, 4), ("1990", 4, "Old", 4, None),
                   ("1991", 1, "Hut", 1, None)]
    assert event_snapshots(spark.createDataFrame([], INFOBOX_SCHEMA)).count() == 0


def _random_results(seed, fetches=60):
    rng = random.Random(seed)
    rows = []
    for page in range(fetches):
        event = rng.choice(["Gala (1990)"] * 5 + ["Fest (1991)", "gala (1990)"])
        at = T0 + dt.timedelta(hours=rng.randrange(20))
        rows += [(event, str(no), rng.choice(["Ann defeated Bo", "Bo defeated Ann", None]), "Singles match", None, page, at)
                 for no in rng.choices(range(1, 6), k=4)]
        rows.append((None, "1", "Ann defeated Bo", None, None, page, at))
        rows.append((event, "No.", "Results", "Stipulations", "Times", page, at))
    return rows


def test_yearly_ratings(spark):
    rng = random.Random(3)
    games = [(year, n, *rng.sample(["Ann", "Bo", "Cy", "Di"], 2)) for year in (1990, 1991, 1993) for n in range(30)]
    games += [(1994, 1, "Eve", "Flo")]
    rows = [("Gala", str(y), n, role, name) for y, n, w, lo in games for role, name in (("winner", w), ("loser", lo))]
    rows += rows[:5] + [("Gala", "1994", 2, "winner", "Ann"), ("Gala", "1994", 2, "winner", "Bo"), ("Gala", "1994", 2, "loser", "Cy"),
                        ("Gala", "1994", None, "winner", "Ann"), ("Gala", "1994", None, "loser", "Cy"),
                        ("Gala", "1994", 3, "winner", "Ann"), ("Gala", "1994", 3, "loser", "Ann")]
    held, want = defaultdict(lambda: 1500.0), {}
    for year in sorted({g[0] for g in games}):
        score, n = defaultdict(float), defaultdict(int)
        for _, _, w, lo in (g for g in games if g[0] == year):
            gain = 1 - 1 / (1 + 10 ** ((held[lo] - held[w]) / 400))
            for name, s in ((w, gain), (lo, -gain)):
                score[name] += s
                n[name] += 1
        for name in score:
            held[name] += min(32, 700 / n[name]) * score[name]
            want[name, year] = (round(held[name], 6), n[name])
    table = spark.createDataFrame(rows, "event_name string, event_year string, match_number bigint, participant_role string, wrestler_name string")
    got = {(r.wrestler_name, r.event_year): (round(r.rating, 6), r.n_rated) for r in participant_rating_by_year(table).collect()}
    assert got == want and got["Eve", 1994] == (1516.0, 1)
    assert participant_rating_by_year(table.limit(0)).count() == 0
