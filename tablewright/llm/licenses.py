"""License notices in documents: known phrases, and blocks of words that contain a template.

A block is a row of words half as long again as the template, across line breaks,
since notices are wrapped and indented in many ways.  It contains the template if it
has at least ``CONTAINMENT`` of its distinct words.  The join is exact and reports every
such template.  Template words are ordered by the number of documents they occur in,
rarest first; a block that misses all of the first few cannot reach the threshold.  So
only texts with one of these are looked at (prefix filter), of those only texts that
have enough of the template's words at all (length filter), and there only the words
that stand within a block's length of a rare one (positional filter).

Choosing labels is a step of its own: a template gives its label if some containing
block also has the license's name and version, where the template has them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, bare_words, document_frequency, read_table

CONTAINMENT = 0.9

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Notices and file headers that the licenses themselves recommend, as ``(label, text)``.
#: ``gpl``, ``lgpl`` and ``agpl`` stand for any version.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc-by", "Licensed under Creative Commons Attribution"),
    ("cc-by-sa", "Licensed under Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "Licensed under Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nc-sa", "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Licensed under Creative Commons Attribution-NonCommercial-NoDerivatives"),
)

#: Names of licenses whose notices differ in little else.  Each counts as one word.
NAMES = {
    "gnu general public license": "gnu-gpl",
    "gnu gpl": "gnu-gpl",
    "gnu lesser general public license": "gnu-lgpl",
    "gnu library general public license": "gnu-lgpl",
    "gnu affero general public license": "gnu-agpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial share alike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    **{f"cc {kind}": f"cc-{kind.replace(' ', '-')}" for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")},
}
_NAMES = sorted(((name.encode().split(), word.encode()) for name, word in NAMES.items()), key=lambda n: -len(n[0]))
_FIRST = frozenset(name[0] for name, _ in _NAMES)


def with_names(words: list[bytes]) -> list[bytes]:
    """The words with each of ``NAMES`` as one word; the longest name counts."""
    if _FIRST.isdisjoint(words):
        return words
    merged, i = [], 0
    while i < len(words):
        names = _NAMES if words[i] in _FIRST else ()
        size, word = next(((len(n), w) for n, w in names if words[i : i + len(n)] == n), (1, words[i]))
        merged.append(word)
        i += size
    return merged


def notice_words(raw: bytes | None) -> list[bytes]:
    """The bare words of a text, names of licenses merged."""
    return with_names(bare_words(raw))


class Template(NamedTuple):
    """A notice to look for."""

    place: int  #: its place in the list of templates
    label: str
    need: int  #: distinct words that a block must share
    length: int  #: words in a block
    words: frozenset[bytes]
    rare: frozenset[bytes]  #: the rarest, one of which a block must have
    telling: frozenset[bytes]  #: names and numbers, which tell licenses apart


class Match(NamedTuple):
    """A template that some block of a text contains."""

    place: int
    label: str
    share: float  #: of the template's words, in the best block
    named_share: float  #: the same for blocks with its names and numbers; 0 if none reaches the threshold


Index = dict[bytes, list[Template]]


def template_index(templates, frequency: dict[bytes, int], threshold: float) -> Index:
    """Templates under each of the rare words one of which a block must have."""
    index: Index = defaultdict(list)
    for place, (label, text) in enumerate(templates):
        row = notice_words(text.encode())
        words = sorted(set(row), key=lambda w: (frequency.get(w, 0), w))
        need = ceil(threshold * len(words) - 1e-9)
        rare = words[: len(words) - need + 1]
        telling = frozenset(word for word in words if b"-" in word or word.isdigit())
        template = Template(place, label, need, len(row) * 3 // 2, frozenset(words), frozenset(rare), telling)
        for word in rare:
            index[word].append(template)
    return dict(index)


def most_shared(words: list[bytes], template: Template) -> tuple[int, int]:
    """The most distinct words of the template in one block, and the most in one with its names and numbers."""
    places = [i for i, word in enumerate(words) if word in template.words]
    rare = [i for i in places if words[i] in template.rare]
    inside: Counter[bytes] = Counter()
    most = named = first = 0
    near = []
    for place in places:
        after = bisect_left(rare, place - template.length + 1)
        if after < len(rare) and rare[after] < place + template.length:
            near.append(place)
    for place in near:
        inside[words[place]] += 1
        while near[first] <= place - template.length:
            gone = words[near[first]]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            first += 1
        most = max(most, len(inside))
        if len(inside) > named and template.telling <= inside.keys():
            named = len(inside)
    return most, named


def contained_templates(words: list[bytes], index: Index) -> list[Match]:
    """All templates that some block of the text contains, in their order."""
    words = with_names(words)
    if index.keys().isdisjoint(words):
        return []
    distinct = set(words)
    found = []
    for template in {entry for word in index.keys() & distinct for entry in index[word]}:
        if len(template.words & distinct) >= template.need:
            most, named = most_shared(words, template)
            if most >= template.need:
                size = len(template.words)
                found.append(Match(template.place, template.label, most / size, named / size if named >= template.need else 0.0))
    return sorted(found)


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the phrase's words stand in a row."""
    if any(word not in words for word in phrase):
        return []
    return [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]


def scan_licenses(documents: DataFrame, templates=TEMPLATES, threshold: float = CONTAINMENT) -> DataFrame:
    """Add what :func:`license_scan_job` returns to documents with ``text``; null counts as empty.

    ``matches`` has every template that a block of the text contains, with the share of
    its words and whether its names and numbers are there; only these give a label.
    ``templates`` is a short list of notices that a person keeps, not a table that
    grows with the corpus.
    """
    vocabulary = frozenset(word for _, text in templates for word in notice_words(text.encode()))
    index = template_index(templates, document_frequency(documents, vocabulary, notice_words), threshold)
    phrases = {label: phrase.encode().split() for label, phrase in PHRASES.items()}

    @F.pandas_udf(
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double,"
        " matches array<struct<label:string,share:double,named:boolean>>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in texts:
            words = bare_words(raw)
            places = {label: phrase_places(words, phrase) for label, phrase in phrases.items()}
            base = sorted(label for label, found in places.items() if found)
            starts = [i for found in places.values() for i in found]
            found = contained_templates(words, index)
            labels = sorted({*base, *(m.label for m in found if m.named_share)})
            score = 1.0 if base else max((m.named_share for m in found), default=0.0)
            matches = [(m.label, m.share, m.named_share > 0) for m in found]
            ends = (min(starts), max(starts)) if starts else (None, None)
            rows.append((len(words), len(starts), *ends, ",".join(base), ",".join(labels), score, matches))
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
        return pd.DataFrame(rows, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    rows = documents.withColumn("_scan", scan(as_bytes(F.col("text"))))
    added = rows.schema["_scan"].dataType.names
    return rows.select(*[c for c in documents.columns if c not in added], "_scan.*")


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, where its phrases stand, and how sure they are."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
