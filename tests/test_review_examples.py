"""Rating examples built from reviews, against plain Python."""

from datetime import datetime, timezone
from math import log1p

from shelfwise.operators.examples import rating_examples_from_reviews
from shelfwise.plans import learned

DAY = 86_400
CUTOFF = datetime(2014, 4, 1, tzinfo=timezone.utc)
T0 = int(CUTOFF.timestamp())
SCHEMA = "reviewerID string, asin string, helpful array<int>, reviewText string, overall double, unixReviewTime long"
# Made up for the test: reviews with gaps, repeats and ratings out of range.
REVIEWS = [
    ("r", "A", [3, 4], "good  and cheap ", 5.0, T0 - 40 * DAY),
    ("r", "A", [3, 4], "good  and cheap ", 5.0, T0 - 40 * DAY),
    ("r", "B", None, None, 2.0, T0 - 40 * DAY),
    ("r", "A", [-1, 0], "", 1.0, T0 - 3 * DAY),
    ("s", "A", [None, 0], "x", 4.0, T0 - 3 * DAY),
    ("s", "B", [], "x y", 3.0, T0),
    ("s", "A", [0, 0], "late", 1.0, T0 + DAY),
    ("s", "gone", [0, 0], "no product", 5.0, T0 - 50 * DAY),
    ("s", None, [0, 0], "no product", 5.0, T0 - 50 * DAY),
    ("s", "A", [0, 0], "x", 6.0, T0 - 50 * DAY),
    ("s", "A", [0, 0], "x", float("nan"), T0 - 50 * DAY),
    ("s", "A", [0, 0], "x", None, T0 - 50 * DAY),
]


def expected():
    taken = [r for i, r in enumerate(REVIEWS) if r[1] in ("A", "B") and r[4] and 1 <= r[4] <= 5 and r not in REVIEWS[:i]]
    train = [r[4] for r in taken if r[5] < T0]

    def earlier(row, at):
        found = [r[4] for r in taken if r[at] == row[at] and r[5] < row[5]] or train
        return sum(found) / len(found)

    for r in taken:
        votes = max((r[2] or [0])[0] or 0, 0)
        words = len([w for w in (r[3] or "").split(" ") if w])
        month = float(datetime.fromtimestamp(r[5], timezone.utc).month)
        yield (r[0], r[1], r[5], "test" if r[5] >= T0 else "train",
               [{"A": 10.0, "B": 10.0}[r[1]], log1p(votes), float(words), earlier(r, 0), earlier(r, 1), month], r[4])


def test_examples_match_plain_python(spark):
    products = spark.createDataFrame([("A", "a", 10.0), ("B", "b", None)], "asin string, title string, price double")
    rows = rating_examples_from_reviews(products, spark.createDataFrame(REVIEWS, SCHEMA), CUTOFF).collect()
    rounded = lambda r: (*r[:4], [round(v, 9) for v in r[4]], r[5])
    assert sorted(map(rounded, rows)) == sorted(map(rounded, expected()))


def test_model_and_its_outputs(spark, odd, sf001, tmp_path):
    for folder in (odd, sf001):
        rows = learned.review_rating_model(spark, folder).collect()
        by_features = {}
        for r in rows:
            assert by_features.setdefault(tuple(r.features), r.prediction) == r.prediction
        assert 1 < len(set(by_features.values())) <= 32
    out = learned.run_review_rating_model(spark, sf001, str(tmp_path / "model"))
    tests = [r for r in rows if r.split == "test"]
    error = (sum((r.overall - r.prediction) ** 2 for r in tests) / len(tests)) ** 0.5
    assert abs(spark.read.json(out).first().test_rmse - error) < 1e-9
    written = [spark.read.parquet(str(tmp_path / "model" / "tables" / s)).count() for s in ("train", "test")]
    assert written == [len(rows) - len(tests), len(tests)]
