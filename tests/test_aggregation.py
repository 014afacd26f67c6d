import pytest

from treevote.operators import scoring

# Four members per row; the first row is a tied vote, in the next two the rules disagree.
ROWS = [
    ([0.9, 0.6, 0.4, 0.1], 0.5, 0, 0.5, 1),
    ([0.5, 0.5, 0.5, 0.25], 0.75, 1, 0.4375, 0),
    ([1.0, 0.375, 0.375, 0.375], 0.25, 0, 0.53125, 1),
    ([0.0, 0.125, 0.25, 0.375], 0.0, 0, 0.1875, 0),
]


def test_vote_and_mean(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(ROWS)], "i int, probs array<double>")
    vote = {r["i"]: r for r in scoring.majority_vote(df).collect()}
    mean = {r["i"]: r for r in scoring.mean_probability(df).collect()}
    for i, (_, vs, vp, ms, mp) in enumerate(ROWS):
        assert vote[i]["score"] == pytest.approx(vs)
        assert vote[i]["prediction"] == vp
        assert mean[i]["score"] == pytest.approx(ms)
        assert mean[i]["prediction"] == mp


def test_aggregation_by_name(spark):
    df = spark.createDataFrame([(ROWS[0][0], " Vote "), (ROWS[0][0], "MEAN")], "probs array<double>, aggregation string")
    got = scoring.aggregate_scores(df).collect()
    assert [r["prediction"] for r in got] == [0, 1]
    with pytest.raises(ValueError):
        scoring.aggregate_scores(df, "median")
