"""Training, scoring and evaluating ensembles, alone or in searches.

The unit of training work is a *training setting*: ensemble size B, tree
limits, sampling and fraction (and the seed). Any number of settings are
trained in one distributed growth (see ``operators.training``): their
assignments are unioned with a per-setting tree key, so a 48-config sweep is
one set of level-wise rounds, not 48 jobs. Aggregations (vote, mean) only
change how member probabilities are combined, so configs that differ only in
aggregation can share one trained ensemble and one scoring pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treevote.functions.aggregation import AGGREGATIONS, mean_score, normalize_name
from treevote.operators import metrics, sampling, scoring
from treevote.operators.training import DEFAULT_MAX_BINS, GrownTree, grow_trees, split_edges, with_bins
from treevote.schema import DEFAULT_SEED, DEFAULT_TREE, NODES_TYPE, TreeParams
from treevote.sources.collisions import ExampleSet

# Tree keys are ensemble * stride + member, so members stay below the stride.
KEY_STRIDE = 1 << 16


@dataclass(frozen=True)
class TrainingSetting:
    num_models: int = 10
    tree: TreeParams = DEFAULT_TREE
    sampling: str = "disjoint"
    fraction: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        sampling.check_models(self.num_models)
        if self.num_models >= KEY_STRIDE:
            raise ValueError(f"at most {KEY_STRIDE - 1} models per ensemble")
        if self.sampling == "disjoint":
            object.__setattr__(self, "fraction", None)
        elif self.sampling == "bagged":
            sampling.check_fraction(self.fraction)
        else:
            raise ValueError(f"unknown sampling {self.sampling!r}")

    @property
    def assignment(self) -> tuple:
        return (self.num_models, self.sampling, self.fraction, self.seed)


@dataclass(frozen=True)
class Config:
    """One experiment: a training setting plus an aggregation."""

    training: TrainingSetting = TrainingSetting()
    aggregation: str = "vote"
    config_id: int | None = None

    def __post_init__(self):
        if self.aggregation not in AGGREGATIONS:
            raise ValueError(f"unknown aggregation {self.aggregation!r}")

    @classmethod
    def of(
        cls,
        num_models: int = 10,
        max_depth: int = 20,
        max_nodes: int = 100,
        node_size: int = 5,
        sampling: str = "disjoint",
        fraction: float | None = None,
        aggregation: str = "vote",
        config_id: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "Config":
        return cls(
            TrainingSetting(num_models, TreeParams(max_depth, max_nodes, node_size), sampling, fraction, seed),
            aggregation,
            config_id,
        )


def configs_from_frame(df: DataFrame) -> list[Config]:
    """Configs from a (small) settings table, in config_id order.

    Names are trimmed and lower-cased; rows the trainer cannot run raise.
    """
    rows = (
        df.select(
            "config_id",
            "num_models",
            "max_depth",
            "max_nodes",
            "node_size",
            normalize_name(F.col("sampling")).alias("sampling"),
            "fraction",
            normalize_name(F.col("aggregation")).alias("aggregation"),
        )
        .orderBy("config_id")
        .collect()
    )
    return [
        Config.of(
            r["num_models"], r["max_depth"], r["max_nodes"], r["node_size"], r["sampling"],
            r["fraction"], r["aggregation"], r["config_id"],
        )
        for r in rows
    ]


MODELS_SCHEMA = T.StructType(
    [
        T.StructField("ensemble", T.IntegerType()),
        T.StructField("model_id", T.IntegerType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("nodes", NODES_TYPE),
    ]
)


@dataclass
class TrainedEnsembles:
    """Trained members of several ensembles (indexes into ``settings``)."""

    settings: list[TrainingSetting]
    trees: dict[int, GrownTree]

    def models(self, spark: SparkSession) -> DataFrame:
        rows = [
            (k // KEY_STRIDE, k % KEY_STRIDE, t.training_rows, t.depth, t.nodes())
            for k, t in sorted(self.trees.items())
        ]
        return spark.createDataFrame(rows, MODELS_SCHEMA)

    def training_rows(self, ensemble: int) -> int:
        return sum(t.training_rows for k, t in self.trees.items() if k // KEY_STRIDE == ensemble)

    def members(self, ensemble: int) -> list[tuple[int, GrownTree]]:
        return sorted((k % KEY_STRIDE, t) for k, t in self.trees.items() if k // KEY_STRIDE == ensemble)


def shared_growth(settings: Sequence[TrainingSetting]) -> tuple[list[int], dict[int, int]]:
    """Settings that deal the same rows and differ only in depth or leaf cap grow from one set of rows.

    Returns the places of the settings that need rows, and for every tree key the key whose rows it uses.
    """
    first: dict[tuple, int] = {}
    source = [first.setdefault((s.assignment, s.tree.node_size), e) for e, s in enumerate(settings)]
    same_rows = {e * KEY_STRIDE + m: source[e] * KEY_STRIDE + m for e, s in enumerate(settings) for m in range(s.num_models)}
    return list(first.values()), same_rows


def assigned_rows(train: DataFrame, settings: Sequence[TrainingSetting], places: Sequence[int] | None = None) -> DataFrame:
    """Training rows of every setting, or of those at ``places``: tree_key, copies, label, bins.

    Settings that share an assignment (same B, sampling, fraction, seed) share
    one sampling pass; its rows are then fanned out to each setting's trees.
    """
    base = train.select("row_id", "label", "bins")
    by_assignment: dict[tuple, list[int]] = {}
    for i in range(len(settings)) if places is None else places:
        by_assignment.setdefault(settings[i].assignment, []).append(i)
    parts = []
    for (b, samp, frac, seed), ens in by_assignment.items():
        dealt = sampling.assign(base, b, samp, frac, seed)
        fan = F.explode(F.array(*[F.lit(e * KEY_STRIDE) for e in ens])).alias("_base")
        parts.append(
            dealt.select("model_id", "copies", "label", "bins", fan).select(
                (F.col("_base") + F.col("model_id")).cast("int").alias("tree_key"), "copies", "label", "bins"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train(
    examples: ExampleSet | DataFrame,
    settings: Sequence[TrainingSetting],
    max_bins: int = DEFAULT_MAX_BINS,
    shared: bool = False,
) -> TrainedEnsembles:
    """Train every setting's ensemble in one distributed growth.

    With ``shared``, settings that differ only in depth or leaf cap use the same
    rows and histograms (see :func:`shared_growth`); the trees are the same.
    Raises when an ensemble comes back with fewer than B members (a member
    that received no rows cannot be fitted).
    """
    settings = list(settings)
    if not settings:
        raise ValueError("no training settings given")
    train_df = examples.train() if isinstance(examples, ExampleSet) else examples
    params = {
        e * KEY_STRIDE + m: s.tree for e, s in enumerate(settings) for m in range(s.num_models)
    }
    edges = split_edges(train_df, max_bins)
    binned = with_bins(train_df.select("row_id", "label", "features"), edges).persist()
    try:
        places, same_rows = shared_growth(settings) if shared else (None, None)
        trees = grow_trees(assigned_rows(binned, settings, places), params, edges, same_rows=same_rows)
    finally:
        binned.unpersist()
    for e, s in enumerate(settings):
        got = sum(1 for k in trees if k // KEY_STRIDE == e)
        if got < s.num_models:
            raise RuntimeError(
                f"only {got} of {s.num_models} models could be fitted for {s}: "
                "some members received no training rows"
            )
    return TrainedEnsembles(settings, trees)


def member_probabilities(test: DataFrame, trained: TrainedEnsembles) -> DataFrame:
    """Test rows paired with every trained ensemble: ensemble, probs."""
    trees: dict[int, list] = {}
    for k, t in sorted(trained.trees.items()):
        trees.setdefault(k // KEY_STRIDE, []).append((t.depth, t.nodes()))
    return scoring.grown_probabilities(test, trees)


def _config_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("_item", T.LongType()),
            T.StructField("ensemble", T.IntegerType()),
            T.StructField("aggregation", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def score_items(probs: DataFrame, items: list[tuple[int, int, str]]) -> DataFrame:
    """Score rows for each item (item id, ensemble, aggregation).

    Joins a small item table on ensemble (broadcast) and applies each item's
    aggregation to the shared member probabilities.
    """
    table = _config_table(probs.sparkSession, [(int(i), int(e), a) for i, e, a in items])
    return scoring.aggregate_scores(probs.join(F.broadcast(table), "ensemble"))


def evaluate_items(probs: DataFrame, items: list[tuple[int, int, str]]) -> dict[int, dict]:
    """test_count, accuracy, auc per item, collected (one small row per item)."""
    scored = score_items(probs, items)
    table = _config_table(probs.sparkSession, [(int(i), int(e), a) for i, e, a in items])
    res = metrics.evaluate(scored, by=["_item"], groups=table).collect()
    return {r["_item"]: {"test_count": r["test_count"], "accuracy": r["accuracy"], "auc": r["auc"]} for r in res}


RESULT_FIELDS = [
    T.StructField("config_id", T.LongType()),
    T.StructField("num_models", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_nodes", T.IntegerType()),
    T.StructField("node_size", T.IntegerType()),
    T.StructField("sampling", T.StringType()),
    T.StructField("fraction", T.DoubleType()),
    T.StructField("aggregation", T.StringType()),
    T.StructField("test_count", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
]
RESULT_SCHEMA = T.StructType(RESULT_FIELDS)


def _result_row(c: Config, m: dict) -> tuple:
    s = c.training
    return (
        c.config_id, s.num_models, s.tree.max_depth, s.tree.max_nodes, s.tree.node_size,
        s.sampling, s.fraction, c.aggregation, m["test_count"], m["accuracy"], m["auc"],
    )


@dataclass
class SearchRun:
    """Results of a search plus what it cost in training."""

    results: DataFrame
    training_passes: int
    train_count: int
    training_rows: list[int] | None = None


def run_search(
    examples: ExampleSet,
    configs: Sequence[Config],
    shared: bool = True,
    max_bins: int = DEFAULT_MAX_BINS,
) -> SearchRun:
    """Evaluate each config; results in input order, one row each.

    ``shared=True`` trains each distinct training setting once and scores it
    once for all its aggregations. ``shared=False`` gives every config its own
    ensemble (the comparison mode); with deterministic sampling and growth
    both modes give identical rows.
    """
    spark = examples.df.sparkSession
    configs = list(configs)
    if not configs:
        return SearchRun(spark.createDataFrame([], RESULT_SCHEMA), 0, examples.train_count)
    if shared:
        settings: list[TrainingSetting] = []
        index: dict[TrainingSetting, int] = {}
        for c in configs:
            if c.training not in index:
                index[c.training] = len(settings)
                settings.append(c.training)
        ens_of = [index[c.training] for c in configs]
    else:
        settings = [c.training for c in configs]
        ens_of = list(range(len(configs)))
    trained = train(examples, settings, max_bins, shared)
    probs = member_probabilities(examples.test().select("label", "features"), trained).drop("features").persist()
    try:
        items = [(i, ens_of[i], c.aggregation) for i, c in enumerate(configs)]
        measured = evaluate_items(probs, items)
    finally:
        probs.unpersist()
    rows = [_result_row(c, measured[i]) for i, c in enumerate(configs)]
    return SearchRun(
        spark.createDataFrame(rows, RESULT_SCHEMA),
        len(settings),
        examples.train_count,
        [trained.training_rows(ens_of[i]) for i in range(len(configs))],
    )


def shared_search(
    examples: ExampleSet,
    settings: Sequence[TrainingSetting],
    aggregations: Sequence[str],
    config_ids: Sequence[int] | None = None,
    max_bins: int = DEFAULT_MAX_BINS,
) -> SearchRun:
    """Each training setting crossed with each aggregation, training each setting once."""
    settings = list(settings)
    aggregations = [a.strip().lower() for a in aggregations]
    if not settings:
        raise ValueError("no training settings given")
    if not aggregations:
        raise ValueError("no aggregations given")
    ids = list(config_ids) if config_ids is not None else [None] * len(settings)
    configs = [Config(s, a, cid) for s, cid in zip(settings, ids) for a in aggregations]
    return run_search(examples, configs, shared=True, max_bins=max_bins)


def run_experiment(
    examples: ExampleSet, config: Config = Config(), max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """One config end to end, as one row with the train and test counts."""
    run = run_search(examples, [config], shared=True, max_bins=max_bins)
    return run.results.select(
        "num_models", "max_depth", "max_nodes", "node_size", "sampling", "aggregation",
        F.lit(examples.train_count).cast("bigint").alias("train_count"), "test_count", "accuracy", "auc",
    )


def prefix_search(
    examples: ExampleSet,
    sizes: Iterable[int],
    tree: TreeParams = DEFAULT_TREE,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Train max(sizes) disjoint members once; evaluate the first k by vote per size.

    A prefix of k members is not a fresh k-member ensemble: each of its trees
    saw n / max(sizes) rows. Only the largest size equals a fresh run.
    """
    ks = sorted({int(k) for k in sizes})
    if not ks:
        raise ValueError("no ensemble sizes given")
    if ks[0] < 1:
        raise ValueError(f"ensemble sizes must be at least 1, got {ks[0]}")
    spark = examples.df.sparkSession
    trained = train(examples, [TrainingSetting(ks[-1], tree, "disjoint", None, seed)], max_bins)
    probs = member_probabilities(examples.test(), trained)
    kcol = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    sliced = probs.select("label", kcol, "probs").withColumn("probs", F.slice("probs", 1, F.col("k")))
    scored = scoring.aggregate_scores(sliced, "vote")
    groups = spark.createDataFrame([(k,) for k in ks], "k int")
    return metrics.evaluate(scored, by=["k"], groups=groups).orderBy("k")


def out_of_bag(examples: ExampleSet, setting: TrainingSetting, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """A bagged ensemble measured on its own train rows, each judged by the trees that never saw it, and on the test rows.

    One row per part, ``out_of_bag`` and ``test``: rows, judges (trees per row, on average), accuracy and auc of the judges'
    mean probability. Train rows that every tree saw are left out.
    """
    if setting.sampling != "bagged":
        raise ValueError("only bagged ensembles leave train rows out of a tree's bag")
    trained = train(examples, [setting], max_bins)
    # Dealing again gives the same copies, as they depend on the row's id alone.
    dealt = sampling.assign(examples.train().select("row_id"), setting.num_models, setting.sampling, setting.fraction, setting.seed)
    seen = dealt.groupBy("row_id").agg(F.collect_set("model_id").alias("seen_by"))
    unseen = F.filter("probs", lambda p, member: ~F.coalesce(F.array_contains("seen_by", member), F.lit(False)))
    parts = [
        member_probabilities(examples.train(), trained).join(seen, "row_id", "left").select(F.lit("out_of_bag").alias("part"), "label", unseen.alias("probs")),
        member_probabilities(examples.test(), trained).select(F.lit("test").alias("part"), "label", "probs"),
    ]
    judged = parts[0].union(parts[1]).where(F.size("probs") > 0)
    scored = judged.select("part", "label", F.size("probs").alias("judges"), mean_score(F.col("probs")).alias("score")).persist()
    try:
        groups = examples.df.sparkSession.createDataFrame([("out_of_bag",), ("test",)], "part string")
        measured = metrics.evaluate(scored, by=["part"], groups=groups)
        judges = scored.groupBy("part").agg(F.avg("judges").alias("judges"))
        found = measured.join(judges, "part", "left").select("part", F.col("test_count").alias("rows"), "judges", "accuracy", "auc")
        return found.sparkSession.createDataFrame(found.collect(), found.schema)
    finally:
        scored.unpersist()
