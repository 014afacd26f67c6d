import os

import pytest

from treevote.operators import sampling
from treevote.plans import experiments as ex_plans
from treevote.schema import TreeParams
from treevote.sources.collisions import load_examples

SMALL_TREE = TreeParams(4, 8, 3)


@pytest.fixture(scope="module")
def examples(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "collisions.parquet"))
    return load_examples(raw)


def rows(run):
    return sorted(tuple(r) for r in run.results.collect())


def test_shared_and_independent_searches_agree(examples):
    configs = [
        ex_plans.Config(ex_plans.TrainingSetting(3, SMALL_TREE), "vote", 1),
        ex_plans.Config(ex_plans.TrainingSetting(3, SMALL_TREE), "mean", 2),
        ex_plans.Config(ex_plans.TrainingSetting(4, SMALL_TREE, "bagged", 0.25), "vote", 3),
        ex_plans.Config(ex_plans.TrainingSetting(4, SMALL_TREE, "bagged", 0.25), "mean", 4),
    ]
    shared = ex_plans.run_search(examples, configs, shared=True)
    naive = ex_plans.run_search(examples, configs, shared=False)
    assert shared.training_passes == 2 and naive.training_passes == 4
    assert rows(shared) == rows(naive)
    assert [r["config_id"] for r in shared.results.collect()] == [1, 2, 3, 4]
    assert shared.training_rows[0] == examples.train_count


def test_largest_prefix_equals_a_fresh_ensemble(examples):
    prefix = {r["k"]: r for r in ex_plans.prefix_search(examples, [4, 2, 2], SMALL_TREE).collect()}
    assert sorted(prefix) == [2, 4]
    fresh = ex_plans.run_search(examples, [ex_plans.Config(ex_plans.TrainingSetting(4, SMALL_TREE))]).results.first()
    assert (prefix[4]["test_count"], prefix[4]["accuracy"], prefix[4]["auc"]) == (
        fresh["test_count"],
        fresh["accuracy"],
        fresh["auc"],
    )


def test_too_many_models_for_the_rows_is_an_error(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "collisions.parquet")).limit(40)
    few = load_examples(raw, test_size=37)
    with pytest.raises(RuntimeError):
        ex_plans.train(few, [ex_plans.TrainingSetting(5, SMALL_TREE)])


def test_a_bagged_ensemble_is_the_same_alone_and_beside_others(examples):
    bagged = ex_plans.TrainingSetting(3, SMALL_TREE, "bagged", 0.25)
    alone = ex_plans.train(examples, [bagged]).members(0)
    beside = ex_plans.train(examples, [ex_plans.TrainingSetting(4, SMALL_TREE), bagged]).members(1)
    assert [(m, t.nodes()) for m, t in alone] == [(m, t.nodes()) for m, t in beside]


def test_trees_of_the_same_rows_grow_as_if_alone(examples):
    limits = [TreeParams(4, 8, 3), TreeParams(2, 50, 3), TreeParams(7, 20, 3), TreeParams(7, 20, 9)]
    settings = [ex_plans.TrainingSetting(3, tree, *how) for how in (("disjoint",), ("bagged", 0.25)) for tree in limits]
    places, _ = ex_plans.shared_growth(settings)
    assert places == [0, 3, 4, 7]
    alone, shared = (ex_plans.train(examples, settings, shared=s) for s in (False, True))
    assert {k: t.nodes() for k, t in alone.trees.items()} == {k: t.nodes() for k, t in shared.trees.items()}


def test_out_of_bag_rows_are_judged_by_the_trees_that_never_saw_them(examples):
    setting = ex_plans.TrainingSetting(4, SMALL_TREE, "bagged", 1.0)
    trained = ex_plans.train(examples, [setting])
    seen = {(r["row_id"], r["model_id"]) for r in sampling.assign(examples.train(), 4, "bagged", 1.0, setting.seed).collect()}
    judged = []
    for r in ex_plans.member_probabilities(examples.train(), trained).collect():
        judges = [p for m, p in enumerate(r["probs"]) if (r["row_id"], m) not in seen]
        if judges:
            judged.append((len(judges), (sum(judges) / len(judges) >= 0.5) == (r["label"] == 1)))
    got = {r["part"]: r for r in ex_plans.out_of_bag(examples, setting).collect()}
    assert (got["out_of_bag"]["rows"], got["test"]["rows"], got["test"]["judges"]) == (len(judged), examples.test().count(), 4)
    assert got["out_of_bag"]["judges"] == pytest.approx(sum(n for n, _ in judged) / len(judged))
    assert got["out_of_bag"]["accuracy"] == pytest.approx(sum(right for _, right in judged) / len(judged))
    # Each tree's bag misses a row with probability 1/e.
    assert len(judged) / examples.train_count == pytest.approx(1 - (1 - 0.3679) ** 4, abs=0.03)
    with pytest.raises(ValueError):
        ex_plans.out_of_bag(examples, ex_plans.TrainingSetting(4, SMALL_TREE))
