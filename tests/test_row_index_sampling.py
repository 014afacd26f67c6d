import math
import random

import pytest
from pyspark.sql import functions as F

from treevote.functions.poisson import poisson_count
from treevote.operators import sampling
from treevote.operators.row_index import with_dense_index, with_key_blocks
from treevote.sources.collisions import load_examples


def test_dense_index_over_many_blocks(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**12), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "event_id bigint").repartition(7)
    got = with_dense_index(df, "event_id", block_rows=100).collect()
    expect = {v: i for i, v in enumerate(sorted(ids))}
    assert {r["event_id"]: r["row_id"] for r in got} == expect


def test_outlying_keys_leave_blocks_even(spark):
    ids = [*range(0, 3000, 3), 2**62, 2**62 + 1, -(2**62)]
    df = spark.createDataFrame([(i,) for i in ids], "event_id bigint").repartition(5)
    sizes = [r["count"] for r in with_key_blocks(df, "event_id", "block", block_rows=100).groupBy("block").count().collect()]
    assert len(sizes) == 11 and max(sizes) < 150
    got = {r["event_id"]: r["row_id"] for r in with_dense_index(df, "event_id", block_rows=100).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}
    assert with_dense_index(df.limit(0), "event_id").count() == 0


def test_a_task_ranks_few_rows_of_a_large_table(spark):
    rows = spark.range(300_000).withColumnRenamed("id", "event_id")
    sizes = with_key_blocks(rows, "event_id", "block").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    assert sizes[0] <= 150_000


def test_disjoint_shards_differ_by_at_most_one(spark):
    df = spark.range(10).withColumnRenamed("id", "row_id")
    sizes = sorted(r["count"] for r in sampling.assign_disjoint(df, 3).groupBy("model_id").count().collect())
    assert sizes == [3, 3, 4]


def test_bagging_is_deterministic_and_poisson(spark):
    m, b, f = 20000, 10, 0.1
    df = spark.range(m).withColumnRenamed("id", "row_id")
    one = sampling.assign_bagged(df.repartition(1), b, f).collect()
    many = sampling.assign_bagged(df.repartition(9), b, f).collect()
    key = lambda r: (r["row_id"], r["model_id"])
    assert sorted(map(tuple, one), key=lambda t: (t[0], t[1])) == sorted(map(tuple, many), key=lambda t: (t[0], t[1]))
    per_model = {}
    for r in one:
        per_model[r["model_id"]] = per_model.get(r["model_id"], 0) + r["copies"]
    for total in per_model.values():
        assert abs(total - m * f) <= 5 * math.sqrt(m * f)
    used = {r["row_id"] for r in one}
    assert abs((m - len(used)) / m - math.exp(-b * f)) <= 2 / math.sqrt(m)
    assert key(one[0]) is not None


def test_a_draw_computes_its_hash_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def half(_):
        calls.add(1)
        return 1 << 31

    h32 = F.udf(half, "bigint")("id")
    drawn = spark.range(50).select(poisson_count(h32, 1.0).alias("k")).collect()
    assert {r["k"] for r in drawn} == {1} and calls.value == 50


def test_bootstrap_total_within_bounds(spark):
    m, b = 5000, 40
    df = spark.range(m).withColumnRenamed("id", "row_id")
    total = sampling.assign_bagged(df, b, 1.0).agg(F.sum("copies")).first()[0]
    assert abs(total - b * m) <= 5 * math.sqrt(b * m)


def test_argument_checks(spark):
    df = spark.range(5).withColumnRenamed("id", "row_id")
    with pytest.raises(ValueError):
        sampling.assign_disjoint(df, 0)
    with pytest.raises(ValueError):
        sampling.assign_bagged(df, 3, 0.0)
    with pytest.raises(ValueError):
        sampling.assign(df, 3, "stratified")


def test_examples_drop_repeats_and_bad_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/collisions.parquet")
    ex = load_examples(raw)
    rows = ex.df.collect()
    ids = sorted(r["event_id"] for r in rows)
    assert len(ids) == len(set(ids)) == ex.n
    assert sorted(r["row_id"] for r in rows) == list(range(ex.n))
    by_rank = {r["row_id"]: r["event_id"] for r in rows}
    assert [by_rank[i] for i in range(ex.n)] == ids
    assert ex.test_size == ex.n // 10
    assert all(len(r["features"]) == 28 and r["label"] in (0, 1) for r in rows)


def test_tail_split_bounds(spark):
    raw = spark.createDataFrame(
        [(i, 1, None, float(i % 2), *[1.0] * 28) for i in range(10)],
        "event_id bigint, run_id bigint, loaded_at timestamp, label double, "
        + ", ".join(f"f{i} double" for i in range(1, 29)),
    )
    ex = load_examples(raw, test_size=3)
    assert sorted(r["row_id"] for r in ex.test().collect()) == [7, 8, 9]
    assert load_examples(raw, test_size=0).test().count() == 0
    assert load_examples(raw, test_size=12).train().count() == 0
    with pytest.raises(ValueError):
        load_examples(raw, test_size=-1)
