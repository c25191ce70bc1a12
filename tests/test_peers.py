"""The search for similar authorities equals a comparison of all pairs. All rows are made up for the test."""

import datetime as dt
import random

from epimart.plans.peers import nearest_peers, peer_rates

D = dt.date
COLUMNS = "areacode string, Asian long, Black long, Mixed long, White long, Other long"


def _all_pairs(rows, peers):
    found = set()
    for code, *shares in rows:
        others = sorted((sum((a - b) ** 2 for a, b in zip(shares, o[1:], strict=True)), o[0]) for o in rows if o[0] != code)
        found |= {(code, peer) for _, peer in others[:peers]}
    return found


def test_peers_of_clustered_scattered_and_equal_profiles(spark):
    draw = random.Random(5)
    rows = []
    for n in range(300):
        spread = draw.choice((5, 300, 9999))
        shares = [min(9999, draw.randrange(spread)) for _ in range(4)]
        rows.append((f"A{n:03d}", shares[0], shares[1], shares[2], 9999 - shares[3], draw.choice((0, -10, 99999)) if n % 50 == 0 else 7))
    rows += [(f"B{n:03d}", 100, 100, 100, 9000, 700) for n in range(150)]
    found = nearest_peers(spark.createDataFrame(rows, COLUMNS), 5).collect()
    assert len(found) == 5 * len(rows)
    assert {tuple(r) for r in found} == _all_pairs(rows, 5)


def test_fewer_authorities_than_peers(spark):
    rows = [("A", 1, 2, 3, 4, 5), ("B", 9999, 0, 0, 0, 0), ("C", 0, 0, 0, 9999, 0)]
    found = nearest_peers(spark.createDataFrame(rows, COLUMNS), 5).collect()
    assert {tuple(r) for r in found} == _all_pairs(rows, 5)
    assert nearest_peers(spark.createDataFrame([], COLUMNS), 5).isEmpty()


def test_rates_move_every_count_once(spark):
    days = spark.createDataFrame([(a, D(2021, 1, d), n) for a, d, n in [("A", 1, 4), ("B", 1, 6), ("C", 1, 9), ("A", 2, 5), ("C", 3, 1)]],
                                 "areacode string, date date, deaths long")
    people = {"A": 10.0, "B": 20.0, "C": 30.0}
    pairs = spark.createDataFrame([(a, b, people[b]) for a in people for b in people], "_of string, peer string, population double")
    rates = peer_rates(days, pairs)
    plan = rates._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the copies made for the authorities aren't shuffled
    assert {(r.areacode, r.date.day, r.deaths, r.rate) for r in rates.collect()} == {
        ("A", 1, 4, 15 / 50), ("B", 1, 6, 13 / 40), ("C", 1, 9, 10 / 30)
    }
