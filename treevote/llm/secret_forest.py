"""Secrets in documents: candidates of many forms, from which a random forest removes the false positives.

Candidates are values assigned to a credential's name, passwords in addresses, private key blocks, keys with a known
prefix, and long tokens that don't read like words. Key blocks and known prefixes are secrets by their form alone.
The forest judges a candidate by its length, its character transitions, how much of it dictionary words cover,
the path of its document and the words before it. It is trained from labelled findings, and then written out as
a column expression, so that a scan stays on each document's own row without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.llm.matches import find_all

_RUN = "[A-Za-z0-9+/_=-]"
#: Private key blocks, also cut off ones, and keys whose prefix tells what they are.
KNOWN = (
    r"(?:-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+)"
    r"|(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opusr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[a-z]-[A-Za-z0-9-]{10,}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"
    r"|sk-[A-Za-z0-9_-]{32,}|AIza[\w-]{35}|SG\.[\w-]{22}\.[\w-]{43}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{34}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]+))"
)
_NAMES = r"(?i:token|secret|passw|passphrase|pwd|credential|bearer|auth(?!or(?:s|ed)?\b)|private|api.?key|access.?key)"
#: Most words are told from the start of a key or of an assignment by these alone, which is far quicker.
_MAYBE_KNOWN = rf"(?<!{_RUN})(?={_RUN}{{10}}|SG\.)"
_MAYBE_ASSIGNED = rf"(?<!{_RUN})(?=[\w.+/-]*+(?:.(?i:key)[\w.-]*+)?[\\\"'`\])]{{0,4}}[ \t]*+[:=])"
#: What stands before an assigned value, from the start of the name on, and before a password in an address.
_ASSIGNED = rf"{_MAYBE_ASSIGNED}{_RUN}*?{_NAMES}[\w.-]*+[\\\"'`\])]{{0,4}}[ \t]*+(?:=>|:=|==?|:)[ \t]*+(?:(?i:bearer|basic)[ \t]++)?"
_ADDRESS = r"://[^\s:/@\"'<>]*+:"
#: A quoted value reaches to its closing quote; another one to a space, a quote or the next assignment.
_VALUE = rf"(?:\\?[\"'`]?{KNOWN}|\"(?:[^\"\\\n]|\\.)++|'(?:[^'\\\n]|\\.)++|`[^`\n]++|(?:[^\s\"'`;&,]|[;&,](?![\w.-]+=|\s|$))++)"
#: What can be a secret, with what stands before it and is no part of it.
CANDIDATE = rf"{_MAYBE_KNOWN}{_RUN}*?{KNOWN}|{_ASSIGNED}{_VALUE}|{_ADDRESS}[^\s/\"'<>]+(?=@)|{_RUN}{{16,}}"
_LEAD = rf"^(?:{_RUN}*?(?={KNOWN})|{_ASSIGNED}(?:\\?[\"'`])?|{_ADDRESS})"
#: A long token without this reads like words.
RANDOM = "[0-9]|(?i)[bcdfghjklmnpqrstvwxz]{6}"
#: Values that stand for a secret kept elsewhere, and those in ordinary spelling.
PLACEHOLDER = r"(?i)^[$<{%*\[|]|\(|\benv(?:iron)?\b|^(?:null|none|true|false|undefined|changeme|x{3,})$"
PLAIN = r"^(?!.*[a-z][A-Z])[A-Za-z][A-Za-z ,.!?'-]*$"
#: Characters before a candidate that are looked at.
CONTEXT = 40
CREDENTIAL_WORDS = rf"{_NAMES}[A-Za-z_]*\W{{0,12}}$"
HARMLESS_WORDS = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|uuid|guid|build|revision|example|placeholder|card|phone|isbn)\W{0,12}$"
TEST_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.-]|$)"
#: Words that make up names and placeholders rather than random strings.
DICTIONARY = (
    "(?i)example|sample|test|dummy|value|name|user|admin|data|file|image|page|index|content|static|public|private|config|default|"
    "version|release|build|module|class|object|string|number|table|column|system|server|client|service|account|product|article|"
    "your|this|that|with|from|have|here|change|insert|token|secret|password|key|http|html|json"
)
_FINDINGS = "array<struct<start:int,end:int,value:string,before:string,known:boolean,features:array<double>>>"


def _features(value: Column, before: Column, path: Column, named: Column, known: Column) -> Column:
    length = F.length(value).cast("double")
    changes = F.regexp_count(value, F.lit("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"))
    return F.array(
        length,
        changes / length,
        F.size(F.array_distinct(F.split(value, ""))) / length,
        1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / length,
        F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        F.length(F.regexp_replace(value, "[^A-Z]", "")) / length,
        path.rlike(TEST_PATHS).cast("double"),
        (named | before.rlike(CREDENTIAL_WORDS)).cast("double"),
        before.rlike(HARMLESS_WORDS).cast("double"),
        before.rlike("[=:]\\s*[\"'`]?$").cast("double"),
        known.cast("double"),
        value.rlike(PLACEHOLDER).cast("double"),
        value.rlike(PLAIN).cast("double"),
        value.rlike("\\s").cast("double"),
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Adds `findings`: place, value, the text before it and the features of every candidate.

    path: a column that says where the document comes from, such as a file path or an address.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")

    def strip(m: Column) -> Column:
        lead = F.length(F.regexp_extract(m["value"], _LEAD, 0))
        value = F.substring(m["value"], lead + 1, F.length(m["value"]))
        return F.struct((m["start"] + lead).alias("start"), m["end"].alias("end"), value.alias("value"), (lead > 0).alias("named"), value.rlike(KNOWN).alias("known"))

    tokens = F.filter(F.transform(find_all(text, F.lit(CANDIDATE)), strip), lambda m: (m["end"] > m["start"]) & (m["named"] | m["known"] | m["value"].rlike(RANDOM)))

    # What stands before a finding is taken from the text, as the last match may have been dropped.
    def describe(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
        features = _features(m["value"], before, where, m["named"], m["known"])
        return F.struct(*[m[c].alias(c) for c in ("start", "end", "value")], before.alias("before"), m["known"].alias("known"), features.alias("features"))

    return docs.withColumn("findings", F.when(text.rlike(CANDIDATE), F.transform(tokens, describe)).otherwise(F.array().cast(_FINDINGS)))


def label_findings(candidates: DataFrame) -> DataFrame:
    """Labelled findings (features, label) of the cases that their context settles, for when nobody has labelled any.

    1: of a known form, or assigned to a name that means a credential and of many different characters. 0: only digits,
    few different characters, ordinary words, a placeholder, or named as a checksum, identifier or example. All others
    are left out.
    """
    found = candidates.select(F.explode("findings").alias("f")).select("f.*")
    length, value, before = F.length("value"), F.col("value"), F.col("before")
    named = F.col("features")[7] == 1
    varied = F.size(F.array_distinct(F.split("value", ""))) >= F.least(F.lit(8), F.ceil(length / 2))
    # A short word in quotes can be a password or not; nothing around it tells.
    words = value.rlike(PLAIN) & (~named | value.rlike("\\s") | (length < 16) & ~before.rlike("[\"'`]$"))
    unclear = value.rlike(PLAIN) & (length < 16)
    harmless = ~varied | ~value.rlike("[A-Za-z]") | before.rlike(HARMLESS_WORDS) | value.rlike(PLACEHOLDER) | words
    label = F.when(F.col("known"), 1).when(harmless, 0).when(named & ~unclear, 1)
    return found.select("features", label.alias("label")).where("label is not null")


def _expression(lines: list[str], features: Column) -> Column:
    """One tree, as the model prints it, as nested conditions; consumes its lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.removeprefix("Predict:")))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _expression(lines, features)
    lines.pop(0)
    return F.when(features[int(feature)] <= float(threshold), low).otherwise(_expression(lines, features))


class Forest:
    """Trees as text; without any, every candidate counts as a secret."""

    def __init__(self, trees: list[str]):
        self.trees = trees

    def score(self, features: Column) -> Column:
        """The share of trees that vote for a secret."""
        votes = [_expression(tree.splitlines(), features) for tree in self.trees]
        return sum(votes[1:], votes[0]) / len(votes) if votes else F.lit(1.0)


def train(labelled: DataFrame, max_findings: int = 20_000, trees: int = 20, depth: int = 5) -> Forest:
    """Fits a random forest on at most max_findings labelled findings of either kind.

    labelled: features, label (1: secret, 0: none; others are left out). Equal findings count once, so that one
    text with many copies doesn't outweigh the rest. With findings of one kind only there is nothing to learn.
    """
    usable = labelled.where("label in (0, 1)").select("features", F.col("label").cast("int").alias("label")).distinct().cache()
    halves = [usable.where(F.col("label") == k).orderBy(F.xxhash64("features"), "features").limit(max_findings) for k in (0, 1)]
    sample = halves[0].unionAll(halves[1]).select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")).coalesce(1).cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return Forest([])
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(sample)
    finally:
        sample.unpersist()
        usable.unpersist()
    return Forest([tree.toDebugString.split("\n", 1)[1] for tree in model.trees])


def find_secrets(docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Adds n_candidates and `secrets`: start, end (code points, end exclusive) and score of those at or above threshold.

    A null or empty text has none. All other columns and all rows stay; a column of these names is replaced.
    """
    scored = F.transform("findings", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), F.when(f["known"], 1.0).otherwise(forest.score(f["features"])).alias("score")))
    found = find_candidates(docs.drop("findings"), path)
    return found.withColumns({"n_candidates": F.size("findings").cast("long"), "secrets": F.filter(scored, lambda s: s["score"] >= threshold)}).drop("findings")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Puts a mark in the place of every secret in `text`."""
    ends = F.concat(F.array(F.lit(0)), F.transform("secrets", lambda s: s["end"]))
    starts = F.concat(F.transform("secrets", lambda s: s["start"]), F.array(F.length("text")))
    parts = F.zip_with(ends, starts, lambda end, start: F.substring(F.col("text"), end + 1, start - end))
    return found.withColumn("text", F.when(F.size("secrets") > 0, F.array_join(parts, mark)).otherwise(F.col("text")))
