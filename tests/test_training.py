import random

import pytest

from treevote.operators.training import grow_trees, split_edges, with_bins
from treevote.schema import TreeParams

TOL = 1e-12


def _score(cl, pl, n, npos):
    cr, pr = n - cl, npos - pl
    return (pl * pl + (cl - pl) * (cl - pl)) / cl + (pr * pr + (cr - pr) * (cr - pr)) / cr


def brute_force_tree(rows, params):
    """Depth-wise exact CART written directly from the split rule, for comparison."""
    nodes = []

    def add(members, depth):
        n = sum(w for _, _, w in members)
        p = sum(w * y for _, y, w in members)
        nodes.append({"rows": members, "n": n, "p": p, "depth": depth, "split": None})
        return len(nodes) - 1

    def leaves():
        return sum(1 for x in nodes if x["split"] is None)

    def splittable(i):
        x = nodes[i]
        return x["depth"] < params.max_depth and x["n"] >= 2 * params.node_size and 0 < x["p"] < x["n"] and leaves() < params.max_nodes

    add(rows, 0)
    open_nodes = [0] if splittable(0) else []
    while open_nodes:
        gains = []
        for i in open_nodes:
            x = nodes[i]
            best = None
            for j in range(len(rows[0][0])):
                values = sorted({r[0][j] for r in x["rows"]})
                for a, b in zip(values, values[1:]):
                    left = [r for r in x["rows"] if r[0][j] <= a]
                    cl = sum(w for _, _, w in left)
                    pl = sum(w * y for _, y, w in left)
                    if cl < params.node_size or x["n"] - cl < params.node_size:
                        continue
                    mid = (a + b) / 2.0
                    thr = mid if mid < b else a
                    key = (_score(cl, pl, x["n"], x["p"]), -j, -thr)
                    if best is None or key > best[0]:
                        best = (key, j, thr, cl, pl)
            if best is None:
                continue
            parent = (x["p"] ** 2 + (x["n"] - x["p"]) ** 2) / x["n"]
            gain = best[0][0] - parent
            if gain > TOL * x["n"]:
                gains.append((-gain, i, best[1], best[2]))
        gains.sort()
        chosen = sorted(gains[: max(params.max_nodes - leaves(), 0)], key=lambda g: g[1])
        children = []
        for _, i, j, thr in chosen:
            x = nodes[i]
            li = add([r for r in x["rows"] if r[0][j] <= thr], x["depth"] + 1)
            ri = add([r for r in x["rows"] if r[0][j] > thr], x["depth"] + 1)
            x["split"] = (j, thr, li, ri)
            children += [li, ri]
        open_nodes = [c for c in children if splittable(c)]
    out = []
    for x in nodes:
        if x["split"] is None:
            out.append((None, None, -1, -1, x["n"], x["p"]))
        else:
            j, thr, li, ri = x["split"]
            out.append((j, thr, li, ri, x["n"], x["p"]))
    return out


def made_up_rows(n, seed, features=3, copies=False):
    """Synthetic examples: a noisy threshold rule on coarse values, so values tie."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rng.randint(0, 12) / 4.0 for _ in range(features)]
        y = int((x[0] > 1.5) != (x[1] > 2.0)) if rng.random() > 0.1 else rng.randint(0, 1)
        w = rng.randint(1, 3) if copies else 1
        rows.append((x, y, w))
    return rows


def grow(df, params, max_bins=128):
    edges = split_edges(df, max_bins)
    return grow_trees(with_bins(df, edges), params, edges)


def fit(spark, rows, params, bins=128, parts=4):
    df = spark.createDataFrame(
        [(0, w, y, x) for x, y, w in rows], "tree_key int, copies int, label int, features array<double>"
    ).repartition(parts)
    return grow(df, {0: params}, bins)[0]


@pytest.mark.parametrize("params,copies", [(TreeParams(3, 6, 2), False), (TreeParams(5, 100, 3), True), (TreeParams(1, 100, 1), False)])
def test_exact_growth_matches_brute_force(spark, params, copies):
    rows = made_up_rows(150, seed=11, copies=copies)
    assert fit(spark, rows, params).nodes() == brute_force_tree(rows, params)


def _route(nodes, x):
    i = 0
    while nodes[i][2] >= 0:
        i = nodes[i][2] if x[nodes[i][0]] <= nodes[i][1] else nodes[i][3]
    return i


def test_binned_trees_obey_the_laws(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        x = [rng.gauss(0, 1) for _ in range(4)]
        rows.append((x, int(x[0] + 0.5 * x[2] > 0), 1))
    tree = fit(spark, rows, TreeParams(6, 12, 5), bins=32)
    nodes = tree.nodes()
    assert nodes[0][4] == 400 and tree.training_rows == 400
    assert sum(1 for nd in nodes if nd[2] < 0) <= 12
    reach = {}
    for x, y, w in rows:
        i = _route(nodes, x)
        c = reach.setdefault(i, [0, 0])
        c[0] += w
        c[1] += w * y
    for i, nd in enumerate(nodes):
        if nd[2] < 0:
            assert reach.get(i, [0, 0]) == [nd[4], nd[5]]
        else:
            left, right = nodes[nd[2]], nodes[nd[3]]
            assert nd[4] == left[4] + right[4] and nd[5] == left[5] + right[5]
            assert left[4] >= 5 and right[4] >= 5
            parent = nd[4] - (nd[5] ** 2 + (nd[4] - nd[5]) ** 2) / nd[4]
            kids = sum(c[4] - (c[5] ** 2 + (c[4] - c[5]) ** 2) / c[4] for c in (left, right))
            assert kids < parent


@pytest.mark.parametrize("params", [TreeParams(7, 100, 2), TreeParams(7, 9, 2), TreeParams(2, 100, 1), TreeParams(20, 5, 1)])
def test_trees_do_not_depend_on_how_many_rows_a_task_takes(spark, params):
    rows = made_up_rows(300, seed=7, copies=True)
    df = spark.createDataFrame([(0, w, y, x) for x, y, w in rows], "tree_key int, copies int, label int, features array<double>")
    edges = split_edges(df)
    binned = with_bins(df, edges).persist()
    expected = brute_force_tree(rows, params)
    for most_rows in (0, 60, 200, 1000):
        assert grow_trees(binned, {0: params}, edges, local_values=3 * most_rows)[0].nodes() == expected


def test_row_order_does_not_matter(spark):
    rows = made_up_rows(120, seed=2)
    a = fit(spark, rows, TreeParams(4, 10, 2), bins=32, parts=1).nodes()
    b = fit(spark, list(reversed(rows)), TreeParams(4, 10, 2), bins=32, parts=7).nodes()
    assert a == b


def test_one_class_and_constant_features_give_one_leaf(spark):
    one_class = [([float(i), 1.0], 1, 1) for i in range(30)]
    assert len(fit(spark, one_class, TreeParams()).nodes()) == 1
    constant = [([1.0, 2.0], i % 2, 1) for i in range(30)]
    assert len(fit(spark, constant, TreeParams()).nodes()) == 1


def test_many_trees_grow_independently(spark):
    rows_a = made_up_rows(80, seed=4)
    rows_b = made_up_rows(90, seed=9)
    df = spark.createDataFrame(
        [(1, w, y, x) for x, y, w in rows_a] + [(2, w, y, x) for x, y, w in rows_b],
        "tree_key int, copies int, label int, features array<double>",
    )
    p1, p2 = TreeParams(3, 5, 2), TreeParams(2, 100, 4)
    both = grow(df, {1: p1, 2: p2})
    assert both[1].nodes() == brute_force_tree(rows_a, p1)
    assert both[2].nodes() == brute_force_tree(rows_b, p2)


def test_splits_on_a_feature_beyond_the_256th(spark):
    rows = [([0.0] * 280 + [float(i % 2)] + [0.0] * 19, i % 2, 1) for i in range(40)]
    assert fit(spark, rows, TreeParams(max_depth=2, max_nodes=4, node_size=1), bins=32).nodes()[0][0] == 280


def test_scale_of_a_feature_does_not_matter(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        x = [rng.random() * 10, rng.gauss(0, 1)]
        rows.append((x, int(x[0] > 4) ^ int(rng.random() < 0.1), 1))
    small = [([x[0] * 0.001, x[1]], y, w) for x, y, w in rows]
    params = TreeParams(5, 20, 3)
    wide, narrow = (fit(spark, r, params, bins=32).nodes() for r in (rows, small))
    assert len(wide) > 3
    assert [_route(wide, r[0]) for r in rows] == [_route(narrow, r[0]) for r in small]


def test_separates_a_narrow_feature(spark):
    rows = [([i / 100_000], int(i >= 600), 1) for i in range(1000)]
    nodes = fit(spark, rows, TreeParams(1, 2, 1), bins=1000).nodes()
    assert nodes[0][0] == 0 and nodes[0][1] == pytest.approx(0.005995)


def test_a_heavy_value_has_an_edge_on_either_side(spark):
    rows = [([-1.0], 1, 1)] * 2 + [([0.0], 0, 1)] * 900 + [([1.0 + i], 1, 1) for i in range(300)]
    df = spark.createDataFrame([(x, y) for x, y, _ in rows], "features array<double>, label int")
    edges = split_edges(df, max_bins=8)[0]
    assert edges[:2] == [-0.5, 0.5] and len(edges) <= 16


@pytest.mark.parametrize("value", [None, float("nan")])
def test_missing_features_fail_clearly(spark, value):
    with pytest.raises(ValueError, match="null or NaN"):
        fit(spark, [([1.0, 2.0], 1, 1), ([value, 2.0], 0, 1)], TreeParams())
