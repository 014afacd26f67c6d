import math
import random

from pyspark.sql import functions as F

from treevote.operators import drift


def largest_gap(own, base):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(own, x) - share(base, x)) for x in {*own, *base})


def frames(spark, live, base):
    return spark.createDataFrame(live, "site string, features array<double>"), spark.createDataFrame(base, "features array<double>")


def test_drift_is_the_largest_gap_whatever_the_scale(spark):
    draw = random.Random(3)
    live = [(draw.choice(["a", "b", None]), [draw.gauss(0.3, 1), float(draw.randrange(3))]) for _ in range(300)] + [("one", [9.0, -1.0])]
    base = [([draw.gauss(0, 1), float(draw.choice([0, 0, 0, 1, 2]))],) for _ in range(500)]
    found = {}
    for change in (lambda x: x, lambda x: math.exp(3 * x)):
        moved = frames(spark, [(s, [*map(change, f)]) for s, f in live], [([*map(change, f)],) for (f,) in base])
        rows = drift.feature_drift(*moved, by="site", features=["x", "y"]).collect()
        assert len(rows) == 8
        for row in rows:
            place = ["x", "y"].index(row.feature)
            own = [f[place] for s, f in live if s == row.site]
            assert row.events == len(own)
            assert abs(row.drift - largest_gap(own, [f[place] for (f,) in base])) < 1e-12
            assert found.setdefault((row.site, row.feature), row.drift) == row.drift


def test_drift_of_equal_and_missing_rows(spark):
    live, base = frames(spark, [("a", [1.0]), ("a", [2.0])], [([1.0],), ([2.0],)])
    assert drift.feature_drift(live, base, "site", ["x"]).first().drift == 0
    assert drift.feature_drift(live, base.limit(0), "site", ["x"]).first().drift is None
    assert drift.feature_drift(live.limit(0), base, "site", ["x"]).count() == 0


def test_share_of_a_task_is_bounded(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(drift, "TASK_VALUES", 100, raising=False)
    monkeypatch.setattr(drift, "new_output_dir", lambda spark, name: f"{tmp_path}/{name}")
    draw = random.Random(5)
    live = [("a", [draw.gauss(0.5, 1), float(i % 2)]) for i in range(1000)]
    base = [([draw.gauss(0, 1), 1.0],) for _ in range(2000)]
    found = {r.feature: r.drift for r in drift.feature_drift(*frames(spark, live, base), "site", ["x", "y"]).collect()}
    for place, feature in enumerate("xy"):
        assert abs(found[feature] - largest_gap([f[place] for _, f in live], [f[place] for (f,) in base])) < 1e-12
    # 3,000 different values of x, and three rows for those of y.
    sizes = spark.read.parquet(f"{tmp_path}/drift").groupBy("range").count()
    assert sizes.agg(F.sum("count"), F.max("count") <= 300).first() == (3003, True)
