"""Personal data and the terms that give it away.

Addresses and numbers are found by their form. They are the protected entities. A term then discloses an entity if
seeing the term tells most of the information that the entity's own name carries:

    log(P(entity, term) / (P(entity) * P(term))) >= threshold * -log(P(entity))

Probabilities are shares of all documents. Terms within CONTEXT words of an entity are the ones looked at; how often they
occur with it is counted over whole documents, and those that disclose it are found wherever they stand in these.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.llm.text_batches import NOT_SPACE, byte_class, map_texts, runs, slices, words
from treevote.session import new_output_dir

KINDS = ["email", "ip", "card", "phone", "term"]
CONTEXT = 10
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = byte_class(b"0123456789")
#: Characters of all matches of the patterns above. No match crosses another character.
_IN_EMAIL = _DIGITS | byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *b"._%+-@"])
_IN_NUMBER = _DIGITS | byte_class(b" ().+-")
_START = byte_class([*range(0x80), *range(0xC0, 0x100)])
_FLAGS = 1 << 24
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _luhn(digits: bytes) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = (digit - 48) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _matches(kind: int, run: bytes) -> Iterator[tuple[int, int]]:
    for match in (_EMAIL, _IP, _CARD, _PHONE)[kind].finditer(run):
        digits = re.sub(rb"[^0-9]", b"", match[0])
        parts = [part.lstrip(b"0") for part in match[0].split(b".")] if kind == 1 else []
        if any(len(part) > 3 or int(part or b"0") > 255 for part in parts):
            continue
        if kind == 2 and not (12 <= len(digits) <= 19 and _luhn(digits)) or kind == 3 and not 9 <= len(digits) <= 15:
            continue
        yield match.span()


def _holding(data: np.ndarray, bounds: np.ndarray, members: np.ndarray, mark: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of a class that have a marked byte."""
    places = np.flatnonzero(mark[data])
    if len(places):
        starts, ends = runs(data, bounds, members)
        for k in np.unique(np.searchsorted(starts, places, "right") - 1).tolist():
            yield int(starts[k]), int(ends[k])


def _entities(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, kind and end, in bytes, of the personal data in all texts of a buffer, in order."""
    found = []
    for members, mark, kinds in ((_IN_EMAIL, byte_class(b"@"), [0]), (_IN_NUMBER, _DIGITS, [1, 2, 3])):
        for start, end in _holding(data, bounds, members, mark):
            run = data[start:end].tobytes()
            found += [(start + a, kind, start + b) for kind in kinds for a, b in _matches(kind, run)]
    return sorted(found)


def _lists(owner: np.ndarray, columns: list[np.ndarray], kind: pa.StructType, size: int) -> pa.Array:
    """Structs as one list for each of `size` texts; owner: the text of each struct, in order."""
    fields = [pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, kind, strict=True)]
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(size + 1)).astype(np.int32), pa.StructArray.from_arrays(fields, fields=list(kind)))


def _describe(data: np.ndarray, bounds: np.ndarray, flags: tuple[np.ndarray, np.ndarray] | None = None) -> list[pa.Array]:
    """Spans of each text, its entities, and terms: those around each entity, or all flagged ones if it has a flagged entity.

    flags: of entities and of terms, by the last bits of their hashes.
    """
    size = len(bounds) - 1
    found = np.array(_entities(data, bounds), np.int64).reshape(-1, 3)
    if not len(found):
        none = np.zeros(size + 1, np.int32)
        return [pa.ListArray.from_arrays(none, pa.array([], t)) for t in (_SPAN, _ENTITY, _TERM)]
    points = np.concatenate([[0], np.cumsum(_START[data])])
    text = np.searchsorted(bounds, found[:, 0], "right") - 1
    origin = points[bounds[text]]
    spans = [points[found[:, 0]] - origin, found[:, 1], points[found[:, 2]] - origin]
    terms = words(data, bounds, NOT_SPACE, lower=True)
    covered = np.zeros(len(terms.hash) + 1, np.int64)
    first, last = np.searchsorted(terms.end, found[:, 0], "right"), np.searchsorted(terms.start, found[:, 2])
    np.add.at(covered, first, 1)
    np.add.at(covered, last, -1)
    covered = np.cumsum(covered[:-1]) > 0
    entities = np.empty(len(found), np.int64)
    for k, (start, kind, end) in enumerate(found.tolist()):
        value = data[start:end].tobytes().lower() if kind == 0 else re.sub(rb"[^0-9]", b"", data[start:end].tobytes())
        entities[k] = int.from_bytes(hashlib.blake2b(value, digest_size=8, person=b"%d" % kind).digest(), "little", signed=True)
    if flags is None:
        low, high = np.maximum(first - CONTEXT, terms.first[text]), np.minimum(last + CONTEXT, terms.first[text + 1])
        near = np.concatenate([np.arange(a, b) for a, b in zip(low.tolist(), high.tolist(), strict=True)])
        row, entity = np.repeat(text, high - low), np.repeat(entities, high - low)
        free = ~covered[near]
        near, row, entity = near[free], row[free], entity[free]
    else:
        chosen = np.zeros(size, bool)
        chosen[text[flags[0][entities & (_FLAGS - 1)]]] = True
        row = terms.text()
        near = np.flatnonzero(chosen[row] & ~covered & flags[1][(terms.hash & np.uint64(_FLAGS - 1)).astype(np.int64)])
        row, entity = row[near], np.zeros(len(near), np.int64)
    base = points[bounds[row]]
    context = [entity, terms.hash[near].view(np.int64), points[terms.start[near]] - base, points[terms.end[near]] - base]
    return [_lists(text, spans, _SPAN, size), _lists(text, [entities], _ENTITY, size), _lists(row, context, _TERM, size)]


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_ENTITY = pa.struct([("entity", pa.int64())])
_TERM = pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = f"base {_SPANS}, entities array<struct<entity:bigint>>, context array<struct<entity:bigint,term:bigint,start:int,end:int>>"


def _flag(values: DataFrame, name: str) -> np.ndarray:
    """Flags, of fixed size, of the hashes in a column."""
    flags = np.zeros(_FLAGS // 64, np.int64)
    word = F.floor(F.pmod(name, F.lit(_FLAGS)) / 64).alias("word")
    for row in values.groupBy(word).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({name}, 64) as int))")).alias("bits")).collect():
        flags[row.word] = row.bits
    return np.unpackbits(flags.view(np.uint8), bitorder="little").astype(bool)


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term, n_term: how many documents have each of the given terms."""
    # Flags of the terms keep most other words from being counted; the join removes the rest.
    bits = _flag(terms, "term")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in slices(batches):
            found = words(data, bounds, NOT_SPACE, lower=True)
            some = np.flatnonzero(bits[(found.hash & np.uint64(_FLAGS - 1)).astype(np.int64)])
            # A term counts once a document: sorted by term and text, only the first of equal neighbours stays.
            text, term = found.text()[some], found.hash[some]
            order = np.lexsort((text, term))
            text, term = text[order], term[order]
            new = np.ones(len(term), bool)
            new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
            names, counts = np.unique(term[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts.astype(np.int64))], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    return counted.join(terms, "term", "left_semi")


def disclosing_terms(docs: DataFrame, found: DataFrame, near: DataFrame, threshold: float = 0.9, min_docs: int = 3) -> DataFrame:
    """entity and term of every pair in which the term discloses the entity.

    found: key, entities, context with every place of the terms. near: the pairs (entity, term) to judge. min_docs:
    documents in which a pair must occur together, as fewer are no evidence.
    """
    total = found.select(F.count("*").alias("n_docs"))
    held = found.where(F.size("entities") > 0).select("key", F.array_distinct("entities.entity").alias("entities"), F.array_distinct("context.term").alias("terms")).distinct()
    entities = held.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    both = held.select("terms", F.explode("entities").alias("entity")).select("entity", F.explode("terms").alias("term"))
    pairs = both.groupBy("entity", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_docs).join(near, ["entity", "term"], "left_semi").checkpoint()
    counted = pairs.join(_documents_with(docs, pairs.select("term").distinct()), "term").join(entities, "entity").join(F.broadcast(total))
    own = -F.log(F.col("n_entity") / F.col("n_docs"))
    told = F.log(F.col("n_both") * F.col("n_docs") / (F.col("n_entity") * F.col("n_term")))
    return counted.where((told >= threshold * own) & (told > 0)).select("entity", "term")


def find_personal_data(docs: DataFrame, keep: list[str], threshold: float = 0.9, min_docs: int = 3) -> DataFrame:
    """Adds `spans` (start, kind as an index of KINDS, end; code points, end exclusive) to every document.

    Besides the personal data itself, all places of terms that disclose it are spans of kind "term". They never overlap
    it, so no base span is lost. A null or empty text has no spans. keep: the other columns to return.
    """
    folder = new_output_dir(docs.sparkSession, "personal-data")
    around = map_texts(docs, _describe, _FOUND, keep=[]).where(F.size("entities") > 0).select(F.array_distinct("entities.entity").alias("entities"), "context").checkpoint()
    # An entity in fewer documents can't occur with any term in min_docs of them.
    often = around.select(F.explode("entities").alias("entity")).groupBy("entity").count().where(F.col("count") >= min_docs).select("entity")
    near = around.select(F.explode("context").alias("c")).select("c.entity", "c.term").join(often, "entity", "left_semi").distinct().checkpoint()
    flags = _flag(near, "entity"), _flag(near, "term")
    # Equal rows share a key: they count as one document in what occurs together, and get the same terms.
    everywhere = map_texts(docs, partial(_describe, flags=flags), _FOUND, keep)
    everywhere.withColumn("own", F.xxhash64(*[F.col(c) for c in keep], "entities", "context")).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    flagged = disclosing_terms(docs, found.withColumnRenamed("own", "key"), near, threshold, min_docs)
    held = found.where(F.size("context") > 0)
    pairs = held.select("own", F.explode(F.array_distinct("entities.entity")).alias("entity"), F.array_distinct("context.term").alias("terms"))
    told = pairs.select("own", "entity", F.explode("terms").alias("term")).join(flagged, ["entity", "term"], "left_semi").select("own", "term").distinct()
    terms = held.select("own", F.explode("context").alias("c")).select("own", "c.term", "c.start", "c.end").join(told, ["own", "term"], "left_semi")
    terms = terms.groupBy("own").agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end")).alias("terms"))
    spans = F.array_sort(F.concat("base", F.coalesce("terms", F.array().cast(_SPANS))))
    return found.join(terms, "own", "left").select(*keep, spans.alias("spans"))


def mask(found: DataFrame) -> DataFrame:
    """Puts the kind, such as [email], in the place of every span of `text`; spans that overlap give one place each."""
    reach = F.transform("spans", lambda s, i: F.array_max(F.transform(F.slice("spans", F.lit(1), i + 1), lambda x: x["end"])))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length("text")))
    names = F.concat(F.array(F.lit("")), F.transform("spans", lambda s: F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), F.lit("]"))))
    parts = F.zip_with(F.zip_with(F.concat(F.array(F.lit(0)), reach), names, lambda end, name: F.struct(end.alias("from"), name.alias("name"))), starts, _part)
    return found.withColumn("text", F.when(F.size("spans") > 0, F.array_join(parts, "")).otherwise(F.col("text")))


def _part(before: Column, start: Column) -> Column:
    return F.concat(before["name"], F.substring(F.col("text"), before["from"] + 1, F.greatest(start - before["from"], F.lit(0))))
