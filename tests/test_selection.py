import random

import pytest

from treevote.operators.selection import select_members


def by_hand(rows, size):
    """Greedy choice over plain rows (label, probs, chooses)."""

    def right(members, chooses):
        some = [(label, sum(p[m] >= 0.5 for m in members)) for label, p, c in rows if c == chooses]
        return (sum((2 * votes >= len(members)) == (label == 1) for label, votes in some), len(some))

    members, out = [], []
    for step in range(1, size + 1):
        members.append(max(set(range(size)) - set(members), key=lambda m: (right([*members, m], True)[0], -m)))
        shares = [r / n if n else None for r, n in (right(members, True), right(members, False))]
        out.append((step, members[-1], *shares))
    return out


@pytest.mark.parametrize("rounded", [True, False])
def test_members_are_added_as_in_a_plain_greedy_choice(spark, rounded):
    rng = random.Random(5)
    # Ensembles of different sizes; the last one has no row that chooses.
    ensembles = {7: (5, 60), 8: (4, 9), 9: (1, 3), 10: (3, 4)}
    rows = {
        k: [(rng.randint(0, 1), [round(rng.random()) if rounded else rng.random() for _ in range(b)], k != 10 and i % 2 == 0) for i in range(n)]
        for k, (b, n) in ensembles.items()
    }
    flat = [(k, label, [float(p) for p in probs], chooses) for k, some in rows.items() for label, probs, chooses in some]
    frame = spark.createDataFrame(flat, "config_id bigint, label int, probs array<double>, chooses boolean")
    got = sorted(map(tuple, select_members(frame).collect()))
    assert got == [(k, *step) for k, (b, _) in ensembles.items() for step in by_hand(rows[k], b)]


def test_no_rows_give_no_members(spark):
    assert select_members(spark.createDataFrame([], "config_id bigint, label int, probs array<double>, chooses boolean")).count() == 0
