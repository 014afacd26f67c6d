"""Licence notices in documents, found by ordered signature rules.

A rule is a pattern with a label, a keyword, a priority and a confidence. Rules know licences by their names, by the
notices in file headers and by sentences of their bodies, also where these are wrapped over the lines of a comment.
Only documents with a word of GATE are looked at, and there only the rules whose keyword occurs. Detections inside a longer one are dropped; of two that
overlap in part, the one of higher priority stays. All of it is column expressions on the document's own row.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treevote.llm.matches import find_all

#: What can stand between the words of a name that is wrapped over the lines of a comment.
GAP = r"\s\x{A0}*#/;%>-"
#: Label, keyword and pattern of the name of each licence, lower case. A space stands for any GAP.
LICENSES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3.0", "academic", r"academic free(?: license)?,?(?: version)? ?v?3(?:\.0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?:,? (?:version )?v?3(?:\.0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:-?v?3(?:\.0)?)?(?:-only|-or-later)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?,?(?: version)?[ -]?v?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?,?(?: version)?[ -]?v?2(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?[ -]?(?:v?2(?:\.0)?)?"),
    ("beerware", "beer", r"beer-?ware"),
    ("bsd", "bsd", r"bsd"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|(?:free)?bsd[ -]2[ -]clause|2[ -]clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd|bsd[ -]3[ -]clause|3[ -]clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd[ -]4[ -]clause|4[ -]clause bsd)"),
    ("bsl-1.0", "boost", r"boost software(?: license)?(?:,? (?:version )?1\.0)?"),
    ("busl-1.1", "business source", r"business source(?: license)?(?: 1\.1)?"),
    ("cc0-1.0", "cc0", r"cc0(?:[ -]1\.0)?(?: universal)?"),
    ("cddl-1.0", "common development", r"common development and distribution(?: license)?"),
    ("cddl-1.0", "cddl", r"cddl(?:[ -]1\.0)?"),
    ("cecill-2.1", "cecill", r"cecill(?:[ -]2\.1)?"),
    ("ecl-2.0", "educational community", r"educational community(?: license)?"),
    ("elastic-2.0", "elastic", r"elastic(?: license)? ?(?:v?2(?:\.0)?)"),
    ("epl-1.0", "eclipse", r"eclipse public(?: license)?,? ?(?:version |v)?\.? ?1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public(?: license)?,? ?(?:version |v)?\.? ?2\.0"),
    ("eupl-1.2", "european union public", r"european union public(?: licence)?(?: v?\.? ?1\.2)?"),
    ("gfdl-1.3", "documentation license", r"(?:gnu )?free documentation license"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license,? (?:version |v)?2(?:\.0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl[ -]?(?:version |v)?2(?:\.0)?(?:-only|-or-later|\+)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license,? (?:version |v)?3(?:\.0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl[ -]?(?:version |v)?3(?:\.0)?(?:-only|-or-later|\+)?"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public license(?:,? (?:version |v)?2(?:\.0)?)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl[ -]?(?:version |v)?2\.1(?:-only|-or-later|\+)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license,? (?:version |v)?2\.1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl[ -]?(?:version |v)?3(?:\.0)?(?:-only|-or-later|\+)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license,? (?:version |v)?3(?:\.0)?"),
    ("mit", "mit", r"mit(?:/x11)?"),
    ("mpl-1.1", "mozilla", r"mozilla public(?: license)?,? (?:version |v)?\.? ?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public(?: license)?,? (?:version |v)?\.? ?2\.0"),
    ("mpl-2.0", "mpl", r"mpl[ -]2\.0"),
    ("ms-pl", "microsoft public", r"microsoft public(?: license)?"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa(?: open source)?"),
    ("odbl-1.0", "open database", r"open database(?: license)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font(?: license)?(?:,? (?:version |v)?1\.1)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3.0", "open software", r"open software(?: license)? ?(?:3\.0)?"),
    ("php-3.01", "php", r"php(?: license)?,? ?(?:version )?3\.01"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "python", r"python software foundation(?: license)?"),
    ("sspl-1.0", "server side public", r"server side public(?: license)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive(?: license)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software(?: notice and)?)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("zpl-2.1", "zope", r"zope public(?: license)?(?: 2\.1)?"),
]
#: Parts of the Creative Commons licences and their versions; each pair is a licence.
CC_PARTS = ["by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"]
CC_VERSIONS = ["1.0", "2.0", "2.1", "2.5", "3.0", "4.0"]
CC_WORDS = {"by": "attribution", "sa": "share[ -]?alike", "nc": "non[ -]?commercial", "nd": "no[ -]?deriv(?:ative)?s?(?: works?)?"}
#: GNU licences whose file headers name the version after the publisher, or before the licence.
GNU = [
    ("gpl", "general public license", ["2.0", "3.0"]),
    ("lgpl", "(?:lesser|library) general public license", ["2.0", "2.1", "3.0"]),
    ("agpl", "affero general public license", ["3.0"]),
]
#: Ways to state a licence, best evidence first: pattern around the name, and confidence.
STATEMENTS = [
    (r"spdx-license-identifier:\s*{}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|provided|available) under (?:(?:the|an?) )?(?:terms (?:and conditions )?of )?(?:(?:the|an?) )?{}(?: (?:public )?licen[sc]e)?", 0.95),
    (r"licen[sc]e\s*[:=]\s*[\"']?{}", 0.9),
    (r"\b{} (?:public )?licen[sc]e", 0.8),
]
#: A name that says itself that it is a licence needs no statement around it.
NAME_CONFIDENCE = 0.7
#: Label, keyword and sentences of the licences themselves. Words are the same whatever stands between them; "..." leaves
#: out up to 2000 characters, but not the start of the same sentence. What reaches further wins, then what comes first.
BODIES = [
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("json", "hereby", "permission is hereby granted free of charge ... the software shall be used for good not evil"),
    ("ncsa", "hereby", "permission is hereby granted free of charge ... to deal with the software without restriction"),
    ("mit", "hereby", "permission is hereby granted free of charge(?: to any person obtaining a copy of this software and associated documentation files)?"),
    ("mit", "hereby", "permission is hereby granted free of charge ... to deal in the software without restriction"),
    ("upl-1.0", "hereby", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "hereby", "permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "hereby", "permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("apache-1.1", "redistribution", "redistribution and use in source and binary forms ... the end user documentation included with the redistribution"),
    ("bsd-4-clause", "redistribution", "redistribution and use in source and binary forms ... all advertising materials mentioning features ... (?:neither )?the names? of"),
    ("bsd-3-clause", "redistribution", "redistribution and use in source and binary forms ... (?:neither the names? of|names? of [a-z ]{0,80}may not be used to endorse)"),
    ("bsd-2-clause", "redistribution", "redistribution and use in source and binary forms ... redistributions in binary form must reproduce"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("zlib", "implied", "without any express or implied warranty in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("beerware", "retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("wtfpl", "verbatim or modified", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("artistic-2.0", "package may be", "this license establishes the terms under which a given free software package may be copied modified distributed"),
    ("gpl-2.0", "take away your", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3.0", "copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2.1", "specially designated", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "lesser general", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("psf-2.0", "python software", "this license agreement is between the python software foundation"),
    ("vim", "copies of vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("cc0-1.0", "dedicated the work", "has dedicated the work to the public domain by waiving all of his or her rights"),
]
BODY_CONFIDENCE = 0.95
#: A document without this has no statement and no body of any kind.
GATE = rf"(?i)licen[sc]e|hereby|redistribution|unencumbered|implied|creativecommons|retain|dedicated|(?:released|distributed|published|provided|available)[{GAP}]+under"

#: Phrases of consecutive words and the labels that they give by themselves.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
PHRASE_CONFIDENCE = 0.6
#: Characters of words and, as a class of its own because Java is slow with negated ones, all others.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _spread(pattern: str) -> str:
    """Lets each space of a pattern be any GAP."""
    for written, meant in (("[ -]?", f"[{GAP}]*"), ("[ -]", f"[{GAP}]+"), (" ?", f"[{GAP}]*"), (" ", f"[{GAP}]+")):
        pattern = pattern.replace(written, meant)
    return pattern


def _body(sentence: str) -> str:
    """The pattern of a sentence of BODIES."""
    between = r"[\x00-/:-`{-\x7F\x{A0}\x{2010}-\x{201F}]+"
    first, *others = sentence.split(" ... ")
    again = between.join(first.split()[:4])
    return rf"(?:(?!{again})[\s\S]){{0,2000}}?".join([between.join(first.split()), *(rf"\b{between.join(o.split())}" for o in others)])


def rules() -> list[Rule]:
    """Bodies and file headers, then every licence stated in every way; a smaller priority number wins."""
    names = [*LICENSES]
    for part in CC_PARTS:
        spelled = part.replace("-", "[ -]")
        names += [(f"cc-{part}-{v}", "cc", rf"cc[ -]{spelled}[ -]{v}") for v in CC_VERSIONS]
        long = f"creative commons:? {',?[ -]'.join(CC_WORDS[p] for p in part.split('-'))}"
        names.append((f"cc-{part}", "creative commons", f"{long}(?: licen[sc]e)?"))
        ported = "(?: (?:international|unported|generic))?"
        names += [(f"cc-{part}-{v}", "creative commons", rf"{long}(?: licen[sc]e)?,? (?:\(?version |v\.? ?)?{re.escape(v)}{ported}") for v in CC_VERSIONS]
    found = [(label, keyword, _body(sentence), BODY_CONFIDENCE) for label, keyword, sentence in BODIES]
    for label, name, versions in GNU:
        for v in versions:
            number = f"version {re.escape(v.removesuffix('.0'))}(?:\\.0)?"
            header = rf"gnu {name},?(?: \([a-z ]*\))? as published by the free software foundation[,;:.]? ?(?:either )?\(?{number}(?![.0-9]*[0-9])"
            found += [(f"{label}-{v}", "general public", _spread(p), BODY_CONFIDENCE) for p in (header, rf"{number} of the (?:gnu )?{name}")]
    found += [(f"cc-{p}-{v}", "creativecommons", rf"creativecommons\.org/licenses/{p}/{re.escape(v)}", BODY_CONFIDENCE) for p in CC_PARTS for v in CC_VERSIONS]
    found.append(("cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0", BODY_CONFIDENCE))
    labels = dict.fromkeys(label for label, _, _ in names)
    found += [(label, "spdx", rf"spdx-license-identifier:\s*\(?{re.escape(label)}(?:-only|-or-later|\+)?", 1.0) for label in labels]
    for statement, confidence in STATEMENTS:
        found += [(label, keyword, _spread(statement.format(f"(?:{name})")), confidence) for label, keyword, name in names]
    for label, keyword, name in names:
        name = re.sub(r"\(\?:( licen[sc]e)\)\?", r"\1", name, count=1) if "creative commons" not in name else name
        if re.search("licen|creative commons", name):
            found.append((label, keyword, rf"\b{_spread(name)}", NAME_CONFIDENCE))
    return [Rule(label, keyword, f"{pattern}(?![a-z0-9])", priority, confidence) for priority, (label, keyword, pattern, confidence) in enumerate(found)]


_DETECTIONS = "array<struct<start:int,size:int,priority:int,end:int,label:string,confidence:double>>"


def _resolve(found: Column) -> Column:
    """Drops detections inside another and, of two that overlap in part, the one of lower priority."""

    def add(kept: Column, new: Column) -> Column:
        last = F.element_at(kept, -1)
        clear = (F.size(kept) == 0) | (new["start"] >= last["end"])
        better = (new["end"] > last["end"]) & (new["priority"] < last["priority"])
        replaced = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new))
        return F.when(clear, F.concat(kept, F.array(new))).when(better, replaced).otherwise(kept)

    return F.aggregate(F.array_sort(found), F.array().cast(_DETECTIONS), add)


def _detections(text: Column) -> Column:
    """What the rules find in a lower-case text, overlaps resolved."""
    known = rules()
    listed = F.array(*[F.lit(k) for k in sorted({r.keyword for r in known})])
    # One lambda binds the text with plain spaces, so that it is made once in a document and not once a keyword.
    keywords = F.flatten(F.transform(F.array(F.regexp_replace(text, f"[{GAP}]+", " ")), lambda plain: F.filter(listed, lambda k: F.contains(plain, k))))
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in known])), "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double>>")

    def apply(rule: Column) -> Column:
        return F.transform(
            find_all(text, rule["pattern"]),
            lambda m: F.struct(
                m["start"].alias("start"),
                (m["start"] - m["end"]).alias("size"),  # negative, so that the longest comes first
                rule["priority"].alias("priority"),
                m["end"].alias("end"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    # One lambda binds the keywords, so that they are looked for once in a document and not once a rule.
    chosen = F.flatten(F.transform(F.array(keywords), lambda some: F.filter(table, lambda r: F.array_contains(some, r["keyword"]))))
    return _resolve(F.flatten(F.transform(chosen, apply)))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Adds what a document says about its licence; no row is dropped, and nothing is shuffled.

    detections: start, end (code points), label and confidence of each notice that the rules find. phrases: for each
    of PHRASES that occurs, its label, number of places, and the first and last word at which it starts. n_words:
    runs of letters, digits and characters beyond ASCII. A null text is like an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spelled = [(f"(?<!{WORD})(?i:{f'{NOT_WORD}+'.join(phrase.split())})(?!{WORD})", label, len(phrase.split())) for phrase, label in PHRASES]
    count = lambda column: F.regexp_count(column, F.lit(f"{WORD}+"))
    docs = docs.withColumn("n_words", count(text).cast("long"))

    def phrase(pattern: str, label: str, size: int) -> Column:
        return F.transform(
            F.array(F.split(text, pattern, -1)),
            lambda parts: F.struct(
                F.lit(label).alias("label"),
                (F.size(parts) - 1).cast("long").alias("places"),
                count(parts[0]).cast("long").alias("first_word"),
                (F.col("n_words") - count(F.element_at(parts, -1)) - size).alias("last_word"),
            ),
        )

    found = F.filter(F.concat(*[phrase(*p) for p in spelled]), lambda p: p["places"] > 0)
    none = "array<struct<label:string,places:bigint,first_word:bigint,last_word:bigint>>"
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    notices = F.flatten(F.transform(F.array(lower), _detections))
    return docs.withColumns(
        {
            "phrases": F.when(text.rlike("|".join(p for p, _, _ in spelled)), found).otherwise(F.array().cast(none)),
            "detections": F.when(text.rlike(GATE), F.transform(notices, lambda d: F.struct(*[d[c].alias(c) for c in ("start", "end", "label", "confidence")]))).otherwise(
                F.array().cast("array<struct<start:int,end:int,label:string,confidence:double>>")
            ),
        }
    )
