import random

from pyspark.sql import functions as F

from tablewright.llm.licenses import NAMES, PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import ODD_TEXTS, documents
from tests.llm.test_decontaminate import word_list


def merged(text):
    text = f" {'  '.join(word_list(text))} "
    for name in sorted(NAMES, key=len, reverse=True):
        text = text.replace(f" {'  '.join(name.split())} ", f" {NAMES[name]} ")
    return text.split()


def slow(text):
    found = word_list(text)
    places = {k: [i for i in range(len(found)) if found[i : i + len(p.split())] == p.split()] for k, p in PHRASES.items()}
    starts = sorted(i for p in places.values() for i in p)
    base = {k for k, p in places.items() if p}
    shares, matches = {}, []
    row = merged(text)
    for label, template in TEMPLATES:
        length = len(merged(template)) * 3 // 2
        template = set(merged(template))
        telling = {w for w in template if "-" in w or w.isdigit()}
        most, named = 0, False
        for i in range(len(row) if len(template & set(row)) >= 0.9 * len(template) else 0):
            block = template & set(row[i : i + length])
            if len(block) >= 0.9 * len(template):
                most = max(most, len(block) / len(template))
                if telling <= block:
                    named = True
                    shares[label] = max(len(block) / len(template), shares.get(label, 0))
        if most:
            matches.append((label, most, named))
    score = 1.0 if base else max(shares.values(), default=0.0)
    ends = (starts[0], starts[-1]) if starts else (None, None)
    return len(found), len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(base | set(shares))), score, matches


def test_equals_slow_version(spark):
    rng = random.Random(12)
    pool = " ".join(t for _, t in TEMPLATES).split() + ["mit", "und", "\n", "under the MIT license", "CC-BY-NC"]
    texts = [*ODD_TEXTS, "under the mit", "under the mit under the MIT License!"]
    texts += [f"x\n{t}\ny" for _, t in TEMPLATES]
    for _ in range(80):
        part = rng.choice(TEMPLATES)[1].split()
        rng.shuffle(part)
        texts.append(" ".join([*rng.choices(pool, k=rng.randint(0, 30)), "\n", *part[: rng.randint(len(part) - 3, len(part))]]))
    docs = documents(spark, texts).withColumn("labels", F.lit("own"))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
    assert [tuple(r) for r in scan_licenses(docs).orderBy("doc_id").select(names).collect()] == [slow(t) for t in texts]
    assert scan_licenses(docs.limit(0)).collect() == []


def labels(spark, *texts):
    return [r.labels for r in scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()]


def test_wrapped_notices(spark):
    mit = """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    scattered = mit.replace(" ", " other words between ")
    assert labels(spark, mit, bsd, scattered) == ["mit", "bsd", ""]


def test_usual_file_headers(spark):
    gnu = """This {} is free software: you can redistribute it and/or modify
    it under the terms of the GNU {} License as published by
    the Free Software Foundation, either version {} of the License, or
    (at your option) any later version."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        gnu.format("program", "General Public", 3): "gpl,gpl-3",
        gnu.format("program", "General Public", 2): "gpl,gpl-2",
        gnu.format("library", "Lesser General Public", 3): "lgpl",
        gnu.format("program", "Lesser General Public", 3): "lgpl",
        gnu.format("program", "Affero General Public", 3): "agpl",
        mpl: "mpl-2",
        isc: "isc",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "a free program under the terms of its author": "",
    }
    assert labels(spark, *texts) == list(texts.values())


def test_notice_of_another_version_is_reported_without_label(spark):
    text = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.1."
    row = scan_licenses(documents(spark, [text])).first()
    assert row.labels == "" and [(m.label, m.named) for m in row.matches] == [("mpl-2", False)]
    assert 0.9 <= row.matches[0].share < 1
