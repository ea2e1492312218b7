"""Shared reviewers of items against plain counting."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from shelfwise.operators.co_reviews import shared_reviewers


def made_up_visits(seed, items=120, reviewers=150):
    """Reviewers of few items with a taste of their own, and two who reviewed nearly everything."""
    rng = random.Random(seed)
    visits = [(rng.randrange(10) * 12 + rng.randrange(12) if rng.random() < 0.1 else r % 10 * 12 + rng.randrange(12), f"R{r}")
              for r in range(reviewers) for _ in range(rng.randint(1, 6))]
    return visits + [(i, busy) for busy in ("everyone", "nearly everyone") for i in range(items) if rng.random() < 0.9]


def check(spark, visits, k, missed, **options):
    items_of = defaultdict(set)
    for item, reviewer in visits:
        items_of[reviewer].add(item)
    counts = Counter(pair for items in items_of.values() for a, b in combinations(sorted(items), 2) for pair in ((a, b), (b, a)))
    expected = defaultdict(list)
    for (a, _), n in counts.items():
        expected[a].append(n)
    df = spark.createDataFrame([(*v, "x") for v in visits + visits[:50]] + [(None, "R1", "x"), (1, None, "x")],
                               "item long, reviewer string, rank string")
    got = defaultdict(list)
    for r in shared_reviewers(df, k, **options).orderBy("item", "rank").collect():
        assert r.n_shared == counts[r.item, r.other]
        got[r.item].append((r["rank"], r.n_shared, r.other))
    lower = due = 0
    assert got.keys() == expected.keys()
    for item, rows in got.items():
        best = sorted(expected[item], reverse=True)[:k]
        assert [r[0] for r in rows] == list(range(1, len(best) + 1)) and len({r[2] for r in rows}) == len(rows)
        lower += sum(n < b for (_, n, _), b in zip(rows, best) if b >= 2)
        due += sum(b >= 2 for b in best)
    assert lower <= missed * due


def test_exact_without_active_reviewers(spark):
    check(spark, made_up_visits(1), 10, 0)


def test_active_reviewers_are_counted_but_not_paired_up(spark):
    check(spark, made_up_visits(2), 10, 0.1, active=20, part=15)
    items = [(i, "everyone") for i in range(3000)]
    pairs = shared_reviewers(spark.createDataFrame(items, "item long, reviewer string"), 10, active=100, part=30)
    assert pairs.where("n_shared = 1").count() == 30_000


def test_no_visits(spark):
    assert shared_reviewers(spark.createDataFrame([], "item long, reviewer string")).collect() == []
