"""License scan: an ordered table of signature rules over the words of each text.

A keyword search over the raw text decides which texts are looked at closely.
Those are reduced to lower-case words with one space between them, and every
rule whose own keyword occurs is matched as a regular expression over words.
Where a match lies inside a match of a higher priority, only the outer one
counts, so "GNU General Public License version 3" is not also reported as the
plain license name.  Everything is a column expression.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credscope.llm.expressions import collect_in_order, find_spans, let
from credscope.llm.license_names import FAMILIES, IDENTIFIERS, SENTENCES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""License names that are always reported, with their labels."""

NAME, VERSION, NOTICE = 0, 1, 2
"""Priorities: a bare name, a name with its version or variant, a sentence of the license itself or an SPDX identifier."""

_OPERAND = r"[^ ]+(?: (?:[0-9][0-9a-c]*|only|or later|by|nc|sa|nd|pl|rl|b|c|clause|[^ ]+ exception)){0,6}"
_TAG = (rf"(?:spdx license identifier (?:{_OPERAND} (?:or|and|with) ){{0,5}}"
        r"|(?:spdx|opensource) org licenses? (?:licenses )?)")
"""What stands before an SPDX identifier: a tag, with earlier parts of its expression, or the address of a license list."""


def _literal(pattern: str) -> str:
    """The longest run of plain words in a pattern."""
    return max(re.split(r"\(.*?\)\??|\[.*?\]", pattern), key=len).strip()


def _family_rules() -> Iterator[tuple[str, int, str, str]]:
    for label, short, full, versions in FAMILIES:
        for name in filter(None, (short, full)):
            yield label, NAME, _literal(name), name
            for version in versions:
                number = re.sub(r"^(\S+) 0$", r"\1(?: 0)?", version.replace(".", " "))
                yield (f"{label}-{version}", VERSION, _literal(name),
                       rf"{name} ?(?:version |v ?)?{number}(?! [0-9][a-c]? )")


def _identifier_rules() -> Iterator[tuple[str, int, str, str]]:
    """A rule for each SPDX identifier; one that begins another does not match in its place."""
    labels = {name.replace("-", " ").replace(".", " "): label or name
              for name, _, label in (entry.partition("=") for entry in IDENTIFIERS)}
    for words, label in labels.items():
        longer = [other[len(words):] for other in labels if other.startswith(f"{words} ")]
        yield label, NOTICE, f" {words} ", _TAG + words + (f"(?!(?:{'|'.join(longer)}) )" if longer else "")


def _address_rules() -> Iterator[tuple[str, int, str, str]]:
    for variant, others in (("by", "sa|nd|nc"), ("by sa", ""), ("by nd", ""), ("by nc", "sa|nd"), ("by nc sa", ""), ("by nc nd", "")):
        yield (f"cc {variant}".replace(" ", "-"), VERSION, "creativecommons org",
               f"creativecommons org licenses {variant}" + (f"(?! (?:{others}) )" if others else "") + "(?: [1-4] [05])?")
    yield "cc0", VERSION, "creativecommons org", "creativecommons org publicdomain zero(?: 1 0)?"


RULES = [
    # label, priority, keyword, pattern over lower-case words
    ("gpl-1", VERSION, "general public", r"gnu general public license,? (?:version |v)1(?: 0)?"),
    ("gpl-2", VERSION, "general public", r"gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)2(?: 0)?"),
    ("gpl-3", VERSION, "general public", r"gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)3(?: 0)?"),
    ("gpl", NAME, "gpl", r"(?:gnu )?gpl"),
    ("gpl-2", VERSION, "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", VERSION, "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("gpl-2", VERSION, "gplv2", r"gplv2"),
    ("gpl-3", VERSION, "gplv3", r"gplv3"),
    ("gpl", NOTICE, "free software", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", NAME, "lesser general", r"gnu lesser general public license"),
    ("lgpl", NAME, "library general", r"gnu library general public license"),
    ("lgpl-2.1", VERSION, "lesser general", r"gnu lesser general public license (?:version |v)2 1"),
    ("lgpl-3", VERSION, "lesser general", r"gnu lesser general public license (?:version |v)3(?: 0)?"),
    ("lgpl", NAME, "lgpl", r"lgpl"),
    ("lgpl-2.1", VERSION, "lgpl", r"lgpl ?(?:version |v)?2 1(?: only| or later)?"),
    ("lgpl-3", VERSION, "lgpl", r"lgpl ?(?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("agpl", NAME, "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3", VERSION, "affero", r"(?:gnu )?affero general public license (?:version |v)3(?: 0)?"),
    ("agpl", NAME, "agpl", r"agpl"),
    ("agpl-3", VERSION, "agpl", r"agpl ?(?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("gfdl", NAME, "free documentation", r"gnu free documentation license"),
    ("apache-1.1", VERSION, "apache", r"apache (?:software )?license (?:version |v)?1 1"),
    ("apache-2.0", VERSION, "apache", r"apache (?:software )?license (?:version |v)?2(?: 0)?"),
    ("apache", NAME, "apache", r"apache software license"),
    ("apache-2.0", VERSION, "apache 2", r"apache 2 0"),
    ("apache-2.0", NOTICE, "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("mit", NOTICE, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", NAME, "expat license", r"expat license"),
    ("mit-0", VERSION, "mit no attribution", r"mit no attribution(?: license)?"),
    ("x11", NAME, "x11 license", r"x11 license"),
    ("bsd", NAME, "bsd", r"bsd(?: style)? license"),
    ("bsd-0-clause", VERSION, "bsd", r"(?:0|zero) clause bsd(?: license)?|0bsd"),
    ("bsd-2-clause", VERSION, "bsd", r"(?:(?:2|two) clause|simplified|freebsd) bsd(?: license)?|bsd (?:2|two) clause(?: license)?"),
    ("bsd-3-clause", VERSION, "bsd", r"(?:(?:3|three) clause|new|modified|revised) bsd(?: license)?|bsd (?:3|three) clause(?: license)?"),
    ("bsd-4-clause", VERSION, "bsd", r"(?:(?:4|four) clause|original) bsd(?: license)?|bsd (?:4|four) clause(?: license)?"),
    ("bsd", NOTICE, "source and binary", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", NAME, "isc license", r"isc license"),
    ("isc", NOTICE, "hereby granted", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", NOTICE, "source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("edl", NAME, "eclipse distribution", r"eclipse distribution license"),
    ("cpl", NAME, "common public license", r"common public license"),
    ("osl", NAME, "open software license", r"open software license"),
    ("afl", NAME, "academic free license", r"academic free license"),
    ("artistic", NAME, "artistic license", r"artistic license"),
    ("artistic-2.0", VERSION, "artistic license", r"artistic license (?:version |v)?2(?: 0)?"),
    ("boost", NAME, "boost software", r"boost software license"),
    ("zlib", NAME, "zlib", r"zlib(?: libpng)? license"),
    ("libpng", NAME, "libpng license", r"libpng license"),
    ("openssl", NAME, "openssl license", r"openssl license"),
    ("python", NAME, "python software foundation", r"python software foundation license"),
    ("php", NAME, "php license", r"php license"),
    ("postgresql", NAME, "postgresql license", r"postgresql license"),
    ("ruby", NAME, "ruby license", r"ruby license"),
    ("unlicense", NAME, "unlicense", r"(?:the )?unlicense"),
    ("unlicense", NOTICE, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", NAME, "wtfpl", r"wtfpl"),
    ("beerware", NAME, "beerware", r"beerware license"),
    ("ofl", NAME, "open font", r"(?:sil )?open font license"),
    ("odbl", NAME, "open database", r"open (?:data commons )?(?:open )?database license"),
    ("odc-by", NAME, "open data commons", r"open data commons attribution license"),
    ("pddl", NAME, "public domain dedication", r"public domain dedication and license"),
    ("ms-pl", NAME, "microsoft public", r"microsoft public license"),
    ("ms-rl", NAME, "microsoft reciprocal", r"microsoft reciprocal license"),
    ("ncsa", NAME, "ncsa", r"university of illinois ncsa open source license"),
    ("cc0", NAME, "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", NAME, "creative commons zero", r"creative commons zero"),
    ("cc-by", NAME, "creative commons", r"creative commons attribution"),
    ("cc-by-sa", VERSION, "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by-nd", VERSION, "creative commons", r"creative commons attribution no ?deriv(?:ative|ativ|)(?:e?s)?"),
    ("cc-by-nc", VERSION, "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", NOTICE, "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", NOTICE, "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative|ativ|)(?:e?s)?"),
    ("cc-by-sa", VERSION, "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", VERSION, "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", VERSION, "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", NOTICE, "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", NOTICE, "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cecill-b", VERSION, "cecill b", r"cecill b"),
    ("cecill-c", VERSION, "cecill c", r"cecill c"),
    *[(label, NAME, f"{before} {name}", f"{before} {name}") for name, label in (("mit", "mit"), ("isc", "isc"), ("bsd", "bsd"))
      for before in ("license", "licensed under", "under the")],
    *[(label, NAME, f"{label} licensed", f"{label} licensed") for label in ("mit", "apache", "bsd", "isc")],
    *_family_rules(), *_address_rules(), *[(label, NOTICE, keyword, pattern) for label, keyword, pattern in SENTENCES],
    ("proprietary", NAME, "all rights reserved", r"all rights reserved"),
    ("proprietary", NAME, "proprietary and confidential", r"proprietary and confidential"),
    ("public-domain", NAME, "public domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
]
"""The rules in reading order; the priority, not the order, settles nested matches."""

TAGS = ("spdx license identifier", "spdx org license", "opensource org license")
TAGGED_RULES = list(_identifier_rules())
"""Rules for texts that hold one of the tags."""

GATE_WORDS = ("licen", "gpl", "apache", "creative", "cc0", "bsd", "wtfpl", "hereby", "unencumbered", "binary",
              "reserved", "proprietary", "domain", "attribution", "free software", "source code",
              "copyright", "endorse", "mentioning", "misrepresented", "historical")
GATE_PATTERN = (r"[cC][cC][\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[bB][yY]|(?i)(?<![a-z0-9])(?:"
                + "|".join(short for _, short, _, _ in FAMILIES if short)
                + r"|under[^a-z0-9]+the[^a-z0-9]+(?:mit|isc)|nasa)")
"""A text with none of the words and no match of the pattern holds no match of any rule."""

DETECTION = "struct<label:string,priority:int,start:int,end:int>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _word_spans(words: Column, pattern: Column, label: Column, priority: Column) -> Column:
    """Matches of a pattern over `` word word `` as detections whose positions count words."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    return F.transform(find_spans(words, whole, _spaces), lambda span: F.struct(
        label.alias("label"), priority.cast("int").alias("priority"),
        (span["start"] - 1).alias("start"), span["end"].alias("end")))


def _outermost(found: Column) -> Column:
    """Detections that do not lie within one of a higher priority.

    One sweep by start, longest first, keeps the furthest end seen so far for
    each priority: a detection is covered when a higher priority reaches its end.
    """
    ordered = F.array_sort(found, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["end"] != b["end"], b["end"] - a["end"])
                           .when(a["priority"] != b["priority"], b["priority"] - a["priority"])
                           .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0))

    def step(reached: Column, one: Column) -> tuple[Column, Column]:
        covered = F.when(one["priority"] == NAME, F.greatest(reached["version"], reached["notice"]) >= one["end"]) \
            .when(one["priority"] == VERSION, reached["notice"] >= one["end"]).otherwise(False)

        def reach(field: str, level: int) -> Column:
            return F.when(one["priority"] == level, F.greatest(reached[field], one["end"])) \
                .otherwise(reached[field]).alias(field)

        return F.struct(reach("version", VERSION), reach("notice", NOTICE)), \
            F.when(covered, F.array().cast(f"array<{DETECTION}>")).otherwise(F.array(one))

    start = F.struct(F.lit(-1).alias("version"), F.lit(-1).alias("notice"))
    return let(ordered, lambda found: collect_in_order(found, start, step, DETECTION))


def _table(rules: list[tuple[str, int, str, str]]) -> Column:
    """Rules as an array of structs, read from one string literal so that plans stay small."""
    schema = "array<struct<label:string,priority:int,keyword:string,pattern:string>>"
    fields = ("label", "priority", "keyword", "pattern")
    return F.from_json(F.lit(json.dumps([dict(zip(fields, rule)) for rule in rules])), schema)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of each text: (id, n_words, names, detections).

    ``names`` holds every place of a phrase of :data:`PHRASES`, ``detections``
    the matches of all rules that are not nested in a higher-priority match;
    both are arrays of (label, priority, start, end) with positions in words.
    One row is returned per input row, repeated rows included.  A null text
    counts as empty and gives no words and empty arrays.  Other columns are
    not read and not returned, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(f"array<{DETECTION}>")
    rules, tagged_rules = _table(RULES), _table(TAGGED_RULES)
    phrases = _table([(label, NAME, phrase, phrase) for phrase, label in PHRASES.items()])

    def matches(words: Column, table: Column) -> Column:
        gated = F.filter(table, lambda r: F.contains(words, r["keyword"]))
        return F.flatten(F.transform(gated, lambda r: _word_spans(words, r["pattern"], r["label"], r["priority"])))

    def closely(words: Column) -> Column:
        tagged = F.when(reduce(or_, [words.contains(tag) for tag in TAGS]), matches(words, tagged_rules)).otherwise(none)
        return let(matches(words, phrases), lambda names: F.struct(
            names.alias("names"), _outermost(F.concat(names, matches(words, rules), tagged)).alias("detections")))

    lower = F.translate(text, _UPPER, _LOWER)
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))
    gate = let(F.lower(text), lambda t: reduce(or_, [t.contains(word) for word in GATE_WORDS]))
    scanned = F.when(gate | text.rlike(GATE_PATTERN), let(F.regexp_replace(words, "^ +", " "), closely)) \
        .otherwise(F.struct(none.alias("names"), none.alias("detections")))
    return docs.select(F.col(id_col), F.regexp_count(text, F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
                       scanned.alias("scan")).select(id_col, "n_words", "scan.names", "scan.detections")


def license_report(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One summary row per scanned text: counts, labels and a confidence between 0 and 1.

    The confidence is that of the best detection: 0.7 for a bare name, 0.9 with
    a version or variant, 1 for a sentence of the license itself or an SPDX identifier, 0 for none.
    """

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda d: d["label"]))), ",")

    best = F.array_max(F.transform("detections", lambda d: d["priority"]))
    names = F.transform("names", lambda d: d["start"].cast("long"))
    return scanned.select(
        id_col, "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(names).alias("first_word"), F.array_max(names).alias("last_word"),
        labels(F.col("names")).alias("base_labels"), labels(F.concat("names", "detections")).alias("labels"),
        F.when(best == NOTICE, 1.0).when(best == VERSION, 0.9).when(best == NAME, 0.7).otherwise(0.0).alias("score"))
