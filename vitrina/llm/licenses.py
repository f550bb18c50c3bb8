"""License notices in texts, by ordered signature rules.

A text is reduced to its words in small letters, and each rule is a pattern
over them: a license's name in some setting, or a sentence of its own text.  Most texts have no notice, so a rule is tried only if the text has
the rule's keyword.  Where matches overlap, those of higher priority are taken
first and any match inside a taken one is dropped: "GNU Lesser General Public
License" is not also a GPL notice, and "Apache License, Version 2.0" is not
also an Apache notice without a version.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.text import utf8
from vitrina.session import read_table

#: Phrases whose places are counted one by one, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword, and how the license is named.  Longer and more exact names come before shorter ones.
NAMES = """
agpl-3.0          | affero          | gnu affero general public licen[sc]e (?:version |v )?3(?: 0)?
agpl              | affero          | (?:gnu )?affero general public licen[sc]e
agpl-3.0          | agpl            | (?:gnu )?agpl ?v? ?3(?: 0)?(?: only| or later)?
lgpl-2.1          | lesser          | gnu lesser general public licen[sc]e (?:version |v )?2 1
lgpl-3.0          | lesser          | gnu lesser general public licen[sc]e (?:version |v )?3(?: 0)?
lgpl              | lesser          | (?:gnu )?lesser general public licen[sc]e
lgpl-2.0          | library         | gnu library general public licen[sc]e
lgpl-2.1          | lgpl            | (?:gnu )?lgpl ?v? ?2 1(?: only| or later)?
lgpl-3.0          | lgpl            | (?:gnu )?lgpl ?v? ?3(?: 0)?(?: only| or later)?
gpl-1.0           | general public  | gnu general public licen[sc]e (?:version |v )1(?: 0)?
gpl-2.0           | general public  | gnu general public licen[sc]e (?:version |v )2(?: 0)?
gpl-3.0           | general public  | gnu general public licen[sc]e (?:version |v )3(?: 0)?
gpl               | general public  | (?:gnu )?general public licen[sc]e
gpl-2.0           | gpl             | (?:gnu )?gpl ?v? ?2(?: 0)?(?: only| or later)?
gpl-3.0           | gpl             | (?:gnu )?gpl ?v? ?3(?: 0)?(?: only| or later)?
gfdl              | documentation   | gnu free documentation licen[sc]e
apache-1.1        | apache          | apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-2.0        | apache          | apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?
apache-2.0        | apache          | apache 2(?: 0)?
apache            | apache          | apache (?:software )?licen[sc]e
mit-0             | mit             | mit no attribution
mit               | mit             | (?:the )?mit(?: x11| expat)? licen[sc]e
mit               | expat           | expat licen[sc]e
bsd-4-clause      | bsd             | (?:original|4 clause|four clause) bsd
bsd-3-clause      | bsd             | (?:new|modified|revised|3 clause|three clause) bsd
bsd-3-clause      | bsd             | bsd (?:3|three) clause
bsd-2-clause      | bsd             | (?:simplified|freebsd|2 clause|two clause) bsd
bsd-2-clause      | bsd             | bsd (?:2|two) clause
0bsd              | bsd             | (?:zero clause|0 clause) bsd
bsd               | bsd             | bsd(?: style)? licen[sc]e
isc               | isc             | isc licen[sc]e
mpl-1.1           | mozilla         | mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0           | mozilla         | mozilla public licen[sc]e (?:version |v )?2(?: 0)?
mpl               | mozilla         | mozilla public licen[sc]e
epl-1.0           | eclipse         | eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl-2.0           | eclipse         | eclipse public licen[sc]e (?:version |v )?2(?: 0)?
epl               | eclipse         | eclipse public licen[sc]e
eupl              | european union  | european union public licen[sc]e
cddl              | common dev      | common development and distribution licen[sc]e
cpl-1.0           | common public   | common public licen[sc]e
artistic-2.0      | artistic        | artistic licen[sc]e (?:version |v )?2(?: 0)?
artistic          | artistic        | artistic licen[sc]e
bsl-1.0           | boost           | boost software licen[sc]e
busl              | business source | business source licen[sc]e
elastic-2.0       | elastic         | elastic licen[sc]e
sspl-1.0          | server side     | server side public licen[sc]e
zlib              | zlib            | zlib(?: libpng)? licen[sc]e
unlicense         | unlicense       | (?:the )?unlicense
wtfpl             | wtfpl           | wtfpl
postgresql        | postgresql      | postgresql licen[sc]e
python            | python          | (?:python software foundation|psf) licen[sc]e
ruby              | ruby            | ruby licen[sc]e
php               | php             | php licen[sc]e
openssl           | openssl         | openssl licen[sc]e
ofl-1.1           | font            | (?:sil )?open font licen[sc]e
odbl              | database        | open (?:data commons open )?database licen[sc]e
odc-by            | data commons    | open data commons attribution licen[sc]e
ogl-uk            | government      | open government licen[sc]e
openrail          | openrail        | (?:bigscience |creativeml )?openrail(?: m)?(?: licen[sc]e)?
llama             | llama           | llama [23](?: [123])? community licen[sc]e
cc0-1.0           | cc0             | cc0(?: 1 0)?
cc0-1.0           | public domain   | (?:creative commons )?public domain dedication
public-domain     | public domain   | (?:in|into|to) the public domain
"""
#: The parts of a Creative Commons license as its short and its long name has them.
COMMONS = {
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by": ("by", "attribution"),
}
#: How sure the words around a name make a notice.
SETTINGS = (
    (0.98, r"spdx license identifier {}"),
    (0.95, r"(?:is |are |be )?(?:licen[sc]ed|released|distributed|published|available|provided|redistributed?)"
           r"(?: and or modif(?:y|ied))?(?: it)? under (?:the )?(?:terms of )?(?:the )?{}"),
    (0.9, r"(?:subject to|governed by|covered by|accordance with) (?:the )?(?:terms of )?(?:the )?{}"),
    (0.6, r"{}"),
)
#: Notices that name no license.
NOTICES = """
reserved          | 0.9  | rights reserved  | all rights(?: are)? reserved
reserved          | 0.8  | rights reserved  | some rights reserved
reserved          | 0.8  | reproduced       | (?:may|must) not be reproduced
reserved          | 0.8  | permission       | without (?:the )?(?:prior |express )?(?:written )?permission
copyright         | 0.7  | copyright        | copyright (?:c )?(?:19|20)\\d\\d
copyright         | 0.7  | copyright        | copyright (?:c )?by
proprietary       | 0.9  | proprietary      | proprietary and confidential
proprietary       | 0.8  | confidential     | confidential information of
permissive        | 0.8  | permission       | permission is hereby granted free of charge
permissive        | 0.8  | redistribution   | redistribution and use in source and binary forms
noncommercial     | 0.7  | non              | (?:for )?non ?commercial use only
"""
#: Sentences of the licenses' own texts: openings, grants, conditions and disclaimers.  The first three words are the keyword.
SENTENCES = """
mit                | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit                | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
mit                | the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software
mit                | in no event shall the authors or copyright holders be liable for any claim damages or other liability
x11                | except as contained in this notice the name of the x consortium shall not be used in advertising
json               | the software shall be used for good not evil
isc                | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd               | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
isc                | the author disclaims all warranties with regard to this software
isc                | whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software
bsd                | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd                | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd                | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause       | neither the names? of .{1,80}? nor the names of (?:its|their|the|any) (?:copyright holders and )?contributors may be used to endorse or promote products
bsd-4-clause       | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | no express or implied licenses to any party s patent rights are granted by this license
bsd                | this software is provided by the (?:copyright holders?|regents|authors?) and contributors as is and any express or implied warranties
bsd-2-clause       | the views and conclusions contained in the software and documentation are those of the authors
apache-2.0         | you may not use this file except in compliance with the license
apache-2.0         | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0         | see the license for the specific language governing permissions and limitations under the license
apache-2.0         | terms and conditions for use reproduction and distribution
apache-2.0         | you must cause any modified files to carry prominent notices stating that you changed the files
apache-2.0         | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license
apache-2.0         | if the work includes a notice text file as part of its distribution
apache-1.1         | this product includes software developed by the apache software foundation
apache-1.1         | products derived from this software may not be called apache
gpl                | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0            | either version 2 of the license or at your option any later version
gpl-3.0            | either version 3 of the license or at your option any later version
gpl                | you should have received a copy of the gnu general public license along with this program
gpl                | this program comes with absolutely no warranty
gpl                | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0            | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0            | you may copy and distribute verbatim copies of the program s source code as you receive it in any medium
gpl-3.0            | you may convey verbatim copies of the program s source code as you receive it in any medium
gpl-3.0            | protecting users legal rights from anti circumvention law
gpl-2.0            | activities other than copying distribution and modification are not covered by this license
lgpl               | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl               | you should have received a copy of the gnu lesser general public license along with this library
lgpl-2.1           | a program that contains no derivative of any portion of the library but is designed to work with the library
lgpl-3.0           | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
lgpl-3.0           | a combined work is a work produced by combining or linking an application with the library
agpl-3.0           | your modified version must prominently offer all users interacting with it remotely through a computer network
agpl-3.0           | the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation
gfdl               | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl               | with no invariant sections no front cover texts and no back cover texts
mpl-2.0            | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0            | if a copy of the mpl was not distributed with this file you can obtain one at
mpl-2.0            | this source code form is incompatible with secondary licenses
mpl-1.1            | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.1            | the initial developer of the original code is
epl                | this program and the accompanying materials are made available under the terms of the eclipse public license
epl                | the accompanying program is provided under the terms of this eclipse public license
cpl-1.0            | the accompanying program is provided under the terms of this common public license
cddl               | the contents of this file are subject to the terms of the common development and distribution license
cddl               | when distributing covered code include this cddl header in each file
eupl               | licensed under the eupl version 1 [12]
eupl               | you may not use this work except in compliance with the licence
artistic           | the intent of this document is to state the conditions under which a package may be copied
artistic-2.0       | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
perl               | this (?:library|module|program) is free software you (?:can|may) redistribute it and or modify it under the same terms as perl itself
bsl-1.0            | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsl-1.0            | unless such copies or derivative works are solely in the form of machine executable object code
zlib               | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib               | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib               | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib               | this notice may not be removed or altered from any source distribution
libpng             | the png reference library is supplied as is
unlicense          | this is free and unencumbered software released into the public domain
unlicense          | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl              | you just do what the fuck you want to
beerware           | if we meet some day and you think this stuff is worth it you can buy me a beer in return
cc0-1.0            | to the extent possible under law .{1,120}? has waived all copyright and related or neighboring rights
cc0-1.0            | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
creative-commons   | this work is licensed under (?:a|the) creative commons
creative-commons   | by exercising the licensed rights you accept and agree to be bound by the terms and conditions of this creative commons
creative-commons   | by exercising any rights to the work provided here you accept and agree to be bound by the terms of this license
creative-commons   | you must give appropriate credit provide a link to the license and indicate if changes were made
creative-commons   | text is available under the creative commons
ofl-1.1            | this font software is licensed under the sil open font license
ofl-1.1            | neither the font software nor any of its individual components in original or modified versions may be sold by itself
ofl-1.1            | no modified version of the font software may use the reserved font name
postgresql         | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd               | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
python             | this license agreement is between the python software foundation psf and the individual or organization
python             | psf is making python available to licensee on an as is basis
php                | this product includes php software freely available from
php                | products derived from this software may not be called php
openssl            | this product includes software developed by the openssl project
openssl            | this product includes cryptographic software written by eric young
ncsa               | to deal with the software without restriction including without limitation the rights to use copy modify merge
icu                | provided that the above copyright notice s and this permission notice appear in all copies of the software and that both
unicode            | permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files and any associated documentation
freetype           | portions of this software are copyright .{1,40}? the freetype project
ijg                | this software is based in part on the work of the independent jpeg group
curl               | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
ms-pl              | this license governs use of the accompanying software if you use the software you accept this license
ms-pl              | if you bring a patent claim against any contributor over patents that you claim are infringed by the software
ruby               | you may make and give away verbatim copies of the source form of the software without restriction
vim                | there are no restrictions on distributing unmodified copies of vim
tcl                | the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose
latex              | this work may be distributed and or modified under the conditions of the latex project public license
upl-1.0            | each a larger work to which the software is contributed by such licensors
blueoak-1.0.0      | everyone who gets a copy of any part of this software from you with or without changes also gets the text of this license
mulan-psl-2.0      | you can use this software according to the terms and conditions of the mulan psl
odbl               | the open database license odbl is a license agreement intended to allow users to freely share modify and use this database
odbl               | any rights in individual contents of the database are licensed under the database contents license
pddl               | this .{1,60}? is made available under the public domain dedication and license
ogl-uk             | contains public sector information licensed under the open government licence
sspl-1.0           | if you make the functionality of the program or a modified version available to third parties as a service
elastic-2.0        | you may not provide the software to third parties as a hosted or managed service
busl               | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl               | effective on the change date or the fourth anniversary of the first publicly available distribution
polyform           | any noncommercial purpose is a permitted purpose
commons-clause     | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
openrail           | you agree not to use the model or derivatives of the model
llama              | by clicking i accept below or by using or distributing any portion or element of the llama materials
llama              | if on the .{1,20}? version release date the monthly active users of the products or services
proprietary        | this software is licensed not sold
proprietary        | you may not reverse engineer decompile or disassemble
proprietary        | by installing copying or otherwise using (?:the|this) software you agree to be bound by the terms
proprietary        | unauthorized (?:copying|reproduction|use|distribution) of this file via any medium is strictly prohibited
reserved           | no part of this (?:publication|book|work|document|website) may be reproduced
reserved           | reproduction in whole or in part without (?:written )?permission is prohibited
reserved           | this material may not be published broadcast rewritten or redistributed
"""
SENTENCE_WEIGHT = 0.97
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A pattern with its label; ``weight`` is how sure a match makes the label."""

    label: str
    keyword: bytes
    weight: float
    pattern: re.Pattern[bytes]


def _table(text: str, columns: int) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", columns - 1)] for line in text.strip().split("\n")]


def sentence_keyword(sentence: str) -> bytes:
    """The words before the first choice in a pattern, three at most."""
    return re.match(r"[a-z0-9]+(?: [a-z0-9]+){0,2}(?![^ ])|[a-z0-9]+", sentence)[0].encode()


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, those of highest priority first."""
    names = [(label, keyword, name) for label, keyword, name in _table(NAMES, 3)]
    for label, (short, long) in COMMONS.items():
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0", ""):
            full = f"{label}-{version.replace(' ', '.')}" if version else label
            after = f"(?: international| unported| generic)?(?: licen[sc]e)? (?:version )?{version}" if version else ""
            names += [(full, "cc", f"cc {short}{after}"), (full, "creative commons", f"creative commons {long}{after}")]
    made = [Rule(label, keyword.encode(), weight, re.compile(rf"(?<= )(?:{setting.format(f'(?:{name})')})(?= )".encode()))
            for weight, setting in SETTINGS for label, keyword, name in names]
    made += [Rule(label, keyword.encode(), float(weight), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()))
             for label, weight, keyword, pattern in _table(NOTICES, 4)]
    made += [Rule(label, sentence_keyword(sentence), SENTENCE_WEIGHT, re.compile(rf"(?<= )(?:{sentence})(?= )".encode()))
             for label, sentence in _table(SENTENCES, 2)]
    return tuple(sorted(made, key=lambda rule: -rule.weight))


@cache
def keywords() -> dict[bytes, tuple[int, ...]]:
    """Which rules each keyword lets through."""
    found: dict[bytes, tuple[int, ...]] = {}
    for i, rule in enumerate(rules()):
        found[rule.keyword] = found.get(rule.keyword, ()) + (i,)
    return found


def notices(text: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each notice in a text of words with single spaces around them."""
    tried = sorted(i for keyword, own in keywords().items() if b" " + keyword in text for i in own)
    taken: list[tuple[int, int, Rule]] = []
    # The outermost taken spans: none lies inside another, so both lists are sorted.
    starts, ends = [], []
    for i in tried:
        rule = rules()[i]
        for match in rule.pattern.finditer(text):
            start, end = match.span()
            before = bisect_right(starts, start)
            if before and ends[before - 1] >= end:
                continue
            taken.append((start, end, rule))
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
    return taken


def places(text: bytes, phrase: bytes) -> list[int]:
    """The number of the first word, from 0, wherever the phrase stands in such a text."""
    found, word, last = [], 0, 0
    at = text.find(b" " + phrase + b" ")
    while at >= 0:
        word += text.count(b" ", last, at)
        found.append(word)
        last, at = at, text.find(b" " + phrase + b" ", at + 1)
    return found


def license_findings(text: Column | str) -> Column:
    """A struct of what :func:`find_licenses` returns for a text."""

    @F.arrow_udf("struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, "
                 "labels: string, score: double, notices: array<string>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            words = text.translate(WORDS).split()
            plain = b" " + b" ".join(words) + b" "
            base = {label: places(plain, phrase.encode()) for phrase, label in PHRASES.items()}
            starts = [start for own in base.values() for start in own]
            taken = notices(plain)
            doubt = 1.0
            for rule in {rule for _, _, rule in taken}:
                doubt *= 1 - rule.weight
            base_labels = {label for label, own in base.items() if own}
            rows.append((
                len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {rule.label for _, _, rule in taken})),
                1 - doubt, [plain[a:b].decode() for a, b, _ in sorted(taken, key=lambda t: t[:2])]))
        columns = zip(*rows) if rows else [()] * 8
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run(text)


def find_licenses(docs: DataFrame) -> DataFrame:
    """License findings for every row of ``docs`` (``doc_id``, ``text``).

    ``n_base`` counts the places of all ``PHRASES``, ``first_word`` and
    ``last_word`` are the first and last of them.  ``base_labels`` are theirs,
    and ``labels`` adds those of the rules; both are sorted and joined with
    commas, empty if there are none.  ``score`` is how sure the rules are that
    the text has a notice, and ``notices`` are the words that matched.  A null
    text counts as empty.
    """
    return docs.select("doc_id", license_findings("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License findings for every document."""
    return find_licenses(read_table(spark, folder, "documents"))
