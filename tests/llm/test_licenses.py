import re

import pytest

from vitrina.llm import licenses


def found(text):
    plain = b" " + b" ".join(text.encode().translate(licenses.WORDS).split()) + b" "
    return sorted({rule.label for _, _, rule in licenses.notices(plain)})


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("GNU Lesser General Public License", ["lgpl"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", ["cc-by-sa-3.0"]),
    ("Released under the MIT License. SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause", "mit"]),
    ("All rights reserved.", ["reserved"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
     'documentation files (the "Software"), to deal\nin the Software', ["mit"]),
    (" * Neither the name of the Example Society nor the names of its\n *   contributors may be used to endorse or promote "
     "products\n", ["bsd-3-clause"]),
    ('you may not use this file except in compliance with the License. You may obtain a copy of the License at', ["apache-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.",
     ["0bsd"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["mpl-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("No part of this book may be reproduced in any form.", ["reserved"]),
    ("He was licensed to submit a commit in April", []),
    ("", []),
])
def test_overlaps_leave_the_most_exact_label(text, labels):
    assert found(text) == labels


def test_no_notice_lies_inside_one_of_higher_priority():
    text = " licensed under the mit license gnu lesser general public license version 3 cc by nc 4 0 cc by".encode() * 40 + b" "
    spans = [(a, b) for a, b, _ in licenses.notices(text)]
    expected = []
    for rule in licenses.rules():
        for match in rule.pattern.finditer(text):
            if not any(a <= match.start() and match.end() <= b for a, b in expected):
                expected.append(match.span())
    assert spans == expected


def test_there_are_hundreds_of_rules_and_each_can_match_only_with_its_keyword():
    assert len(licenses.rules()) > 300
    for label, keyword, name in licenses._table(licenses.NAMES, 3):
        plain = re.sub(r"\(\?:|\)\??|\?|\[sc\]", lambda m: "s" if m[0] == "[sc]" else "", name)
        assert keyword.split()[0][:4] in plain, (label, keyword, name)


def plain(pattern):
    """A text that the pattern finds: the first of all choices, and no optional part."""
    pattern = re.sub(r" ?\(\?!.*?\)", "", pattern)
    while (less := re.sub(r"\(\?:[^()]*\)\?", "", pattern)) != pattern:
        pattern = less
    pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", pattern)
    pattern = re.sub(r"\.\{1,\d+\}\?", "somebody", pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r"\w\?", "", pattern))


def test_each_sentence_of_a_license_is_found_with_its_keyword():
    table = licenses._table(licenses.SENTENCES, 2)
    for label, sentence in table:
        text = f" before {plain(sentence)} after ".encode()
        assert b" " + licenses.sentence_keyword(sentence) in text, sentence
        assert label in {rule.label for _, _, rule in licenses.notices(text)}, sentence


def test_counts_match_brute_force(spark):
    texts = ["cc-by CC BY cc by", "general public licenses", "The General\nPublic License: all rights reserved; all rights reserved",
             "ccé by", "cc é by", None, "", "é" * 10, "cc by " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "cc by", 1)], "doc_id long, text string, score int")
    rows = licenses.find_licenses(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "cc by" if r.doc_id is None else texts[r.doc_id] or ""
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        assert (r.n_words, r.n_base) == (len(words), len(hits))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
