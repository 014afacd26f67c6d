"""Documents that share at least three quarters of their five-word shingles, found exactly.

Each set of shingles is listed in an index under its rarest quarter, as two sets that similar must meet there. Two
relations between sets save most of the comparisons. In the index, a list is sorted by set size and read in blocks: sets
without a neighbour of like size are skipped, and of lists with the same sets all but one. Among the rest, a set is first
compared with the leaders of its list only. What joins a leader shares the leader's answer, and later only pairs across
different answers are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treevote.llm.text_batches import Lookup, Words, gram_hashes, gram_hashes_at, gram_starts, map_texts, mix, slices, words
from treevote.session import new_output_dir

SHINGLE = 5
#: Flags of a set's sketch, at least. Two sets differ in at least as many shingles as their sketches do in flags.
SKETCH_BITS = 512
#: Shingles, by frequency, that stand last in the order of the index.
FREQUENT = 100_000
_KEY_BITS = 1 << 24
#: Lowest bits of an index entry: the set's size, as far as it fits, and whether the shingle comes late in the set.
_SIZE_BITS = 23
_SHORT_LIST = 64
#: Short lists with so few pairs for each set give all of them at once, and need no second look.
_FEW_PAIRS = 4
#: Longer lists are cut into blocks of so many sets, each of which takes over some of the one before.
BLOCK_ROWS = 1 << 14
_SHARED = 64
_ROWS = 512
#: Words of sketches that are compared at once.
_WORDS = 1 << 20
#: Bytes of text that a task looks at together.
_SLICE_BYTES = 1 << 20


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _shingles(found: Words) -> list[np.ndarray]:
    """Hashes of each text's shingles, with repeats; a text of fewer words has one, and one without words none."""
    grams = gram_hashes(found.hash, SHINGLE)
    texts = []
    for first, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - first >= SHINGLE:
            texts.append(grams[first : end - SHINGLE + 1])
        else:
            texts.append(gram_hashes_at(found.hash, np.arange(first, min(end, first + 1)), end - first))
    return texts


class _Order:
    """Renames shingles so that their numeric order is the order of the index: frequent ones last."""

    def __init__(self, frequent: np.ndarray):
        self.lookup = Lookup(frequent)
        rank = np.empty(len(self.lookup.keys), np.uint64)
        rank[np.searchsorted(self.lookup.keys, frequent)] = np.arange(len(frequent), 0, -1, dtype=np.uint64)
        self.rank = rank | np.uint64(1 << 62)

    def sets(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The sorted distinct shingles of each text."""
        texts = _shingles(words(data, bounds, lower=True))
        sizes = np.cumsum([0, *map(len, texts)])
        names = np.concatenate(texts)
        at, which = self.lookup.among(names)
        names = names >> np.uint64(2)
        names[at] = self.rank[which]
        return [np.unique(names[a:b]) for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    """At most FREQUENT shingles, the most frequent first, counted where they occur again among a few documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in slices(batches, slice_bytes=_SLICE_BYTES):
            found = words(data, bounds, lower=True)
            names = np.sort(gram_hashes(found.hash, SHINGLE)[gram_starts(found, SHINGLE)])
            edges = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1], [True]])) if len(names) else np.zeros(1, np.int64)
            counts = np.diff(edges)
            names = names[edges[:-1]]
            yield pa.RecordBatch.from_arrays([_long(names[counts > 1]), pa.array(counts[counts > 1])], names=["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return rows.column("shingle").to_numpy().astype(np.int64).view(np.uint64)


def _stored(frame: DataFrame) -> DataFrame:
    """The rows, written to the work folder and read back.

    A checkpoint would do for the lineage, but it hands on what the optimizer knows about the rows. Over many rounds of joins
    that knowledge outgrows the data.
    """
    folder = new_output_dir(frame.sparkSession, "shingles")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _entries(shingles: np.ndarray) -> np.ndarray:
    """The first quarter of a set as index entries: 40 bits of the shingle's hash, then size and lateness.

    Sets with equal bits of different shingles only meet in vain. The smaller of two sets that link has a shared
    shingle in its first seventh, so two late entries need not meet.
    """
    size = len(shingles)
    late = np.arange(size // 4 + 1) > size // 7
    return (mix(shingles[: size // 4 + 1]) >> np.uint64(24) << np.uint64(_SIZE_BITS)) | np.uint64(2 * min(size, (1 << _SIZE_BITS - 1) - 1)) | late.astype(np.uint64)


def _sketch_flags(size: np.ndarray) -> np.ndarray:
    """Flags of the sketches of sets of these sizes: a power of two, at least one for each shingle."""
    return np.maximum(SKETCH_BITS, 1 << np.frexp(np.maximum(size, 1) - 1.0)[1].astype(np.int64))


def _sketch(mixed: np.ndarray, flags: int) -> bytes:
    """Whether an odd number of shingles fall on each flag. The halves, one flipped by the other, are the next smaller sketch."""
    odd = np.bincount((mixed & np.uint64(flags - 1)).astype(np.int64), minlength=flags) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe(order: _Order, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Per text: key, size and sketch of its set."""
    sets = order.sets(data, bounds)
    sizes = np.array([len(s) for s in sets])
    mixed = mix(np.concatenate(sets))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    ends = np.cumsum(sizes)
    keys = mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
    return [
        pa.array(keys.view(np.int64), mask=sizes == 0),
        pa.array(sizes.astype(np.int64)),
        pa.array([_sketch(mixed[end - size : end], flags) for size, end, flags in zip(sizes.tolist(), ends.tolist(), _sketch_flags(sizes).tolist(), strict=True)], pa.binary()),
    ]


def _index(order: _Order, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Per text: key of its set and the set's entries of the index, once for equal sets."""
    sets = order.sets(data, bounds)
    keys = _keys(sets)
    new = np.zeros(len(sets), bool)
    new[np.unique(keys.to_numpy(), return_index=True)[1]] = True
    parts = [_entries(s) if first else s[:0] for s, first in zip(sets, new.tolist(), strict=True)]
    return [keys, pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), _long(np.concatenate(parts)))]


class _Sketches:
    """Sets by number, with their sizes and sketches."""

    def __init__(self, size: np.ndarray, raw: np.ndarray):
        self.size = size
        self.words = np.frombuffer(b"".join(raw), np.uint64)
        self.width = _sketch_flags(size) >> 6
        self.start = np.cumsum(self.width) - self.width

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes can share three quarters."""
        return (4 * self.size[a] >= 3 * self.size[b]) & (4 * self.size[b] >= 3 * self.size[a])

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rows (a, b, flags in which they differ) of the pairs that may link; sizes must be alike."""
        a, b = np.where(self.width[a] <= self.width[b], (a, b), (b, a))
        differ = np.empty(len(a), np.int64)
        for width, wide in {*zip(self.width[a].tolist(), self.width[b].tolist(), strict=True)} if len(a) else ():
            some = np.flatnonzero((self.width[a] == width) & (self.width[b] == wide))
            for at in range(0, len(some), _WORDS // wide):
                pairs = some[at : at + _WORDS // wide]
                x = self.words[self.start[a[pairs]][:, None] + np.arange(width)]
                y = self.words[self.start[b[pairs]][:, None] + np.arange(wide)]
                while y.shape[1] > width:
                    y = y[:, : y.shape[1] // 2] ^ y[:, y.shape[1] // 2 :]
                differ[pairs] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        return np.stack([a, b, differ])[:, 7 * differ <= self.size[a] + self.size[b]]


def _by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by their first column, cut so that no list is divided."""
    rest = None
    for rows in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in rows.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        last = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        rest = [c[last:] for c in columns]
        if last:
            yield [c[:last] for c in columns]
    if rest is not None and len(rest[0]):
        yield rest


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[np.ndarray], int | None]]:
    """Sorted index rows as whole lists (block None), or as one block after another of a list that is too long to be held.

    Neighbouring blocks share some rows.
    """
    rest, block = None, None
    for rows in batches:
        columns = [c.to_numpy() for c in rows.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        if not len(columns[0]):
            continue
        if block is not None:
            end = int(np.searchsorted(columns[0], columns[0][0], "right"))
            if end < len(columns[0]):
                yield [c[:end] for c in columns], block
                columns, block = [c[end:] for c in columns], None
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last:
            yield [c[:last] for c in columns], None
            columns = [c[last:] for c in columns]
        while len(columns[0]) > most:
            block = 0 if block is None else block
            yield [c[:most] for c in columns], block
            columns, block = [c[most - _SHARED :] for c in columns], block + 1
        rest = columns
    if rest is not None and len(rest[0]):
        yield rest, block


def _to_lists(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted index rows (token, entry, set) as rows (list, part, set), without sets that can meet no other.

    Two sets can meet if one of them is early and no larger, and their sizes are alike. Lists of the same sets get the same
    name, so that only one of them need be kept. Where a list is cut into blocks, each is a part of it.
    """
    for (token, entry, key), block in _blocks(batches, most):
        new = np.ones(len(token), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])
        token, entry, key = token[new], entry[new], key[new]
        if block is None:
            size, early = entry % (1 << _SIZE_BITS) // 2, entry % 2 == 0
            rows = np.arange(len(token))
            before = np.concatenate([[-1], np.maximum.accumulate(np.where(early, rows, -1))[:-1]])
            kept = (before >= 0) & (token[before] == token) & (4 * size[before] >= 3 * size)
            kept[:-1] |= early[:-1] & (token[1:] == token[:-1]) & (4 * size[:-1] >= 3 * size[1:])
            token, key = token[kept], key[kept]
            edges = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.zeros(0, np.int64)
            names = np.add.reduceat(mix(key.view(np.uint64)), edges) if len(token) else np.zeros(0, np.uint64)
            lists = np.repeat(mix(names).view(np.int64), np.diff(np.append(edges, len(token))))
            parts = lists
        else:
            lists = mix(token.view(np.uint64)).view(np.int64)
            parts = mix(token.view(np.uint64) + np.uint64((block + 1) << 44)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (lists, parts, key)], names=["list", "part", "set"])


def _closest_of(row: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Of the columns (a, b, differ) of found, the one with the smallest difference for each row number."""
    order = np.lexsort((found[2], row))
    return found[:, order[np.unique(row[order], return_index=True)[1]]]


def _in_short_lists(part: np.ndarray, sketches: _Sketches, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may link in many short lists at once: rows at distance 1, then 2, and so on.

    First all pairs of the lists that have few of them. Then, for the other lists, each row with the closest one that stands
    before it.
    """
    ends = np.searchsorted(part, part[rows], "right")
    pairs = [np.zeros((3, 0), np.int64)]
    for distance in range(1, _SHORT_LIST):
        inside = rows + distance < ends
        rows, ends = rows[inside], ends[inside]
        if not len(rows):
            break
        alike = sketches.alike(rows, rows + distance)
        pairs.append(sketches.near(rows[alike], rows[alike] + distance))
    found = np.concatenate(pairs, axis=1)
    first, end = (np.searchsorted(part, part[found[0]], side) for side in ("left", "right"))
    few = np.bincount(first, minlength=len(part))[first] <= _FEW_PAIRS * (end - first)
    rest = found[:, ~few]
    return found[:, few], _closest_of(np.maximum(rest[0], rest[1]), rest)


def _to_leaders(sketches: _Sketches, first: int, end: int) -> Iterator[np.ndarray]:
    """Pairs of the sets of a list and their closest leaders; a set that may link to no leader becomes one."""
    leaders = np.zeros(0, np.int64)
    for start in range(first, end, _ROWS):
        rows = np.arange(start, min(start + _ROWS, end))
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(leaders), _ROWS):
            some = leaders[at : at + _ROWS]
            row, leader = np.nonzero(sketches.alike(rows[:, None], some[None, :]))
            found.append(sketches.near(rows[row], some[leader]))
        found = np.concatenate(found, axis=1)
        later = np.maximum(found[0], found[1])
        yield _closest_of(later, found)
        rows = np.setdiff1d(rows, later)
        row, other = np.nonzero(np.tril(sketches.alike(rows[:, None], rows[None, :]), -1))
        found = sketches.near(rows[row], rows[other])
        later, earlier = np.maximum(found[0], found[1]), np.minimum(found[0], found[1])
        is_leader = np.ones(_ROWS, bool)
        for row in np.unique(later).tolist():
            is_leader[row - start] = not is_leader[earlier[later == row] - start].any()
        joins = is_leader[earlier - start] & ~is_leader[later - start]
        yield _closest_of(later[joins], found[:, joins])
        leaders = np.concatenate([leaders, rows[is_leader[rows - start]]])


def _named(key: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Pairs of row numbers as pairs of sets, the smaller one first."""
    a, b = key[pairs[0]], key[pairs[1]]
    return np.stack([np.minimum(a, b), np.maximum(a, b), pairs[2]])


def _near_leaders(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets (a < b) that may link, with their list and how far their sketches differ.

    Short lists with few such pairs give them all and name no list, as nothing is left to find there. In the others each set
    is paired with one leader.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, size, key, name, raw in _by_list(batches):
            sketches = _Sketches(size, raw)
            edges = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            lengths = np.repeat(np.diff(edges), np.diff(edges))
            found = list(_in_short_lists(part, sketches, np.flatnonzero(lengths <= _SHORT_LIST)))
            settled = found[0].shape[1]
            for first in edges[:-1][lengths[edges[:-1]] > _SHORT_LIST].tolist():
                found.extend(_to_leaders(sketches, first, first + int(lengths[first])))
            found = np.concatenate(found, axis=1)
            of_list = np.where(np.arange(found.shape[1]) < settled, 0, name[found[0]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*_named(key, found), of_list)], names=["a", "b", "differ", "list"])

    rows = lists.join(sets.select("set", "size", "sketch"), "set").repartition("part").sortWithinPartitions("part", "size", "set")
    return rows.select("part", "size", "set", "list", "sketch").mapInArrow(compare, "a long, b long, differ long, list long")


def _across_groups(lists: DataFrame, sets: DataFrame, groups: DataFrame, most: int, closest: bool) -> DataFrame:
    """Pairs of sets (a < b, differ) of one list that may link and do not belong together yet.

    closest: of each stranger's pairs with a group, only the one whose sketches differ least.
    groups: set, label of what belongs together. Sets of a list's largest group are never compared with each other, only
    with the strangers, which are all other sets of the list. Where a list is long, each share of its strangers meets each
    part of it in a cell of its own.
    """
    rows = lists.join(groups, "set", "left").withColumn("label", F.coalesce("label", "set"))
    shares = rows.groupBy("list", "label").agg(F.count(F.lit(1)).alias("n"))
    main = shares.groupBy("list").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    rows = rows.join(main, "list").withColumn("shares", F.floor((F.col("n") - F.col("most")) / most).cast("int") + 1)
    rows = rows.join(sets.select("set", "size", "sketch"), "set").select("list", "part", "set", "label", "size", "sketch", "shares", (F.col("label") != F.col("main")).alias("stranger"))
    parts = lists.where("list != part").select("list", "part").distinct().groupBy("list").agg(F.collect_list("part").alias("parts"))
    strangers = rows.where("stranger").join(parts, "list", "left").select(F.explode(F.coalesce("parts", F.array("list"))).alias("part"), F.pmod(F.xxhash64("set"), "shares").cast("int").alias("share"), "set", "label", "size", "sketch", "stranger")
    members = rows.select("part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "set", "label", "size", "sketch", F.lit(False).alias("stranger"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, key, label, size, stranger, raw in _by_list(batches):
            sketches = _Sketches(size, raw)
            edges = np.concatenate([[0], np.flatnonzero(cell[1:] != cell[:-1]) + 1, [len(cell)]])
            found = [np.zeros((3, 0), np.int64)]
            for first, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                here, in_cell = np.arange(first, end), [np.zeros((3, 0), np.int64)]
                others, members = here[stranger[here]], here[~stranger[here]]
                for start in range(0, len(others), _ROWS):
                    for at in range(0, len(members), _ROWS):
                        a, b = others[start : start + _ROWS, None], members[None, at : at + _ROWS]
                        row, column = np.nonzero(sketches.alike(a, b) & (label[a] != label[b]))
                        in_cell.append(sketches.near(a[row, 0], b[0, column]))
                pairs = np.concatenate(in_cell, axis=1)
                if closest and pairs.shape[1]:
                    ends = np.where(stranger[pairs[0]], pairs[:2], pairs[1::-1])
                    _, group = np.unique(label[ends[1]], return_inverse=True)
                    pairs = _closest_of(ends[0] * (group.max() + 1) + group, pairs)
                found.append(pairs)
            pairs = np.unique(_named(key, np.concatenate(found, axis=1)), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], names=["a", "b", "differ"])

    cells = strangers.union(members).withColumn("cell", F.xxhash64("part", "share")).repartition("cell").sortWithinPartitions("cell")
    return cells.select("cell", "set", "label", "size", "stranger", "sketch").mapInArrow(compare, "a long, b long, differ long")


def _closest(pairs: DataFrame) -> DataFrame:
    """For each set, its pair with the closest sketch."""
    best = [pairs.groupBy(x).agg(F.min_by(y, F.struct("differ", y)).alias(y)).select("a", "b") for x, y in (("a", "b"), ("b", "a"))]
    return best[0].union(best[1]).distinct()


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of sets that groups (set, label) do not hold together yet."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.toDF(end, f"label_{end}"), end, "left").withColumn(f"label_{end}", F.coalesce(f"label_{end}", end))
    return pairs.where("label_a != label_b").select("a", "b", "differ")


def _verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, order: _Order) -> DataFrame:
    """The pairs (a, b) whose sets link, by counting what they share; only the texts of these sets are read again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "first_id"), "set").select("set", F.col("first_id").alias("doc_id"))
    # Flags of the wanted ids, of fixed size: they let through a few others, whose sets no pair asks for.
    slot = F.pmod("doc_id", F.lit(_KEY_BITS))
    words = wanted.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(doc_id, {_KEY_BITS}) % 64 as int))")).alias("bits")).toArrow()
    flags = np.zeros(_KEY_BITS // 64, np.int64)
    flags[words["word"].to_numpy()] = words["bits"].to_numpy()

    def is_wanted(ids: np.ndarray) -> np.ndarray:
        slots = ids & (_KEY_BITS - 1)
        return (flags[slots >> 6] >> (slots & 63)) & 1 == 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (rows.filter(pa.array(is_wanted(rows.column("doc_id").to_numpy()))) for rows in batches)
        for rows, data, bounds in slices(some, slice_bytes=_SLICE_BYTES):
            found = order.sets(data, bounds)
            shingles = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), _long(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([_keys(found), shingles], names=["set", "shingles"])

    texts = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(read, "set long, shingles array<long>").dropDuplicates(["set"])
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= 75 * (F.size("left") + F.size("right") - shared)).select("a", "b")


def _keys(sets: list[np.ndarray]) -> pa.Array:
    """The keys that _describe gives to sets."""
    keys = [mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))], np.uint64))[0] for s in sets]
    return _long(np.array(keys, np.uint64))


def components(links: DataFrame) -> DataFrame:
    """set and label of every set in links (a, b); sets that links connect have one label.

    In each round every set joins the first of its neighbours and itself, by an order that a hash draws anew, and the links
    are drawn again between what was joined. About half of any chain goes in a round, whatever its order.
    """
    labels = _stored(links.select(F.explode(F.array("a", "b")).alias("set")).distinct().withColumn("label", F.col("set")))
    edges = _stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    turn = 0
    while not edges.isEmpty():
        place = lambda end, turn=turn: F.struct(F.xxhash64(end, F.lit(turn)).alias("place"), F.col(end).alias("parent"))
        parents = _stored(edges.groupBy("a").agg(F.min(place("b")).alias("first")).select("a", F.least("first", place("a"))["parent"].alias("parent")))
        labels = _stored(labels.join(parents.withColumnRenamed("a", "label"), "label", "left").select("set", F.coalesce("parent", "label").alias("label")))
        ends = edges.join(parents.toDF("a", "x"), "a").join(parents.toDF("b", "y"), "b")
        edges = _stored(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        turn += 1
    return labels


def link_documents(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id that links reach) of every row.

    docs: doc_id, text. Words are runs without white space, A-Z as a-z. Fewer than five words are one shingle; a null
    or empty text has none and links with nothing. Equal texts link. Rows without a doc_id have no component and link
    nothing. Where a doc_id has several texts, each is linked by itself. block_rows: how many sets of an index list one
    task holds; it does not change the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    order = _Order(_frequent_shingles(docs))
    described = map_texts(docs, lambda data, bounds: _describe(order, data, bounds), "set long, n_shingles long, sketch binary", ["doc_id"], slice_bytes=_SLICE_BYTES)
    described = _stored(described)
    listed = described.where("set is not null")
    sets = _stored(listed.where("doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")))

    token = F.shiftright("entry", _SIZE_BITS)
    # Hashing the texts again takes less than keeping the entries, which are as large as the texts.
    entries = map_texts(docs, lambda data, bounds: _index(order, data, bounds), "set long, part array<long>", [], slice_bytes=_SLICE_BYTES)
    index = entries.select(F.explode("part").alias("entry"), "set").repartition(token).sortWithinPartitions("entry", "set")
    lists = _stored(index.select(token.alias("token"), "entry", "set").mapInArrow(lambda batches: _to_lists(batches, block_rows), "list long, part long, set long").distinct())

    first = _stored(_near_leaders(lists, sets))
    near = _stored(first.groupBy("a", "b").agg(F.min("differ").alias("differ")))
    # The closest pairs first: most others are then known to belong together and need no comparison.
    tested = _stored(_closest(near))
    links = _stored(_verify(tested, docs, sets, order))
    known = components(links)
    # A list that was not cut, and in which no set met a leader, has no pair that may link.
    open_lists = lists.join(first.select("list").union(lists.where("list != part").select("list")).distinct(), "list", "left_semi")
    for closest in (True, False):
        left = _across_groups(open_lists, sets, known, block_rows, closest)
        left = (left if closest else left.union(_apart(near, known))).select("a", "b").distinct()
        left = _stored(left.join(tested.select("a", "b"), ["a", "b"], "left_anti"))
        more = _stored(_verify(left, docs, sets, order))
        if not more.isEmpty():
            links = links.union(more)
            known = components(links)
        tested = tested.select("a", "b").union(left)

    of_set = sets.select("set", "first_id").join(known, "set", "left").withColumn("label", F.coalesce("label", "set"))
    smallest = of_set.groupBy("label").agg(F.min("first_id").alias("smallest"))
    joined = of_set.join(smallest, "label").where("smallest != first_id or label != set").select("set", "smallest")
    found = described.select("doc_id", "n_shingles", "set").join(sets.select("set", "first_id"), "set", "left").join(joined, "set", "left")
    reached = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "first_id", "doc_id"))
    return found.select("doc_id", "n_shingles", reached.alias("component_id"))
