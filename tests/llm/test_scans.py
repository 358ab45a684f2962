"""License wording, personal data and benchmark passages against plain searches."""

import re

import pytest

from shoplens.llm import decontamination, licenses
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LICENSED = [
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "cc by cc BY-nc 4.0 (CC-BY)",
    "GNU General Public\nLicense. All rights reserved. ALL RIGHTS, reserved", "all rights all rights reserved", None, "",
    "licensed under the apache license, version 3.0", "xcc by", "general public licenses",
]


def test_phrases_stand_where_a_plain_search_finds_them(spark, docs, texts):
    every = LICENSED + texts
    rows = spark.createDataFrame(list(enumerate(every)), "doc_id long, text string")
    for row in licenses.scan_licenses(rows).collect():
        words = words_of(every[row.doc_id])
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", {"mit"}),
    ("distributed under the terms of the MIT license", {"mit"}),
    ("Released under the MITRE License.", set()),
    ("Licensed under the Apache License 2.0", {"apache-2.0"}),
    ("Licensed under the Apache Software License 2.0", set()),
    ("Copyright (c) 2020 Jane Q. Public. All rights reserved.", {"copyright", "reserved"}),
    ("Licensed under GNU", set()),
])
def test_templates_accept_only_their_mandatory_wording(text, labels):
    rules = [(label, phrase) for phrase, label in licenses.PHRASES.items()] + list(licenses.TEMPLATES)
    automaton, words = licenses.Automaton(rules), [w.encode() for w in words_of(text)]
    assert {rules[n][0] for i in range(len(words)) for n in automaton.run(words, i)} == labels


def test_license_texts_are_accepted_to_their_end_only():
    automaton = licenses.Automaton(list(licenses.TEMPLATES))

    def labels(text):
        words = [w.encode() for w in words_of(text)]
        return {licenses.TEMPLATES[n][0] for i in range(len(words)) for n in automaton.run(words, i)}

    wording = {label: text for label, text in licenses.TEMPLATES if len(text) > 500}
    plain = lambda text: re.sub(r"\{\*\d+\}", "Jane Public", re.sub(r"\[[^]]*\] ", "", text))
    mit = plain(wording["mit"]).replace("{noninfringement|non infringement}", "noninfringement")
    assert labels(mit) == {"mit"}
    assert labels(mit.replace("the software is provided", "the software shall be used for good not evil the software is provided")) == set()
    assert labels(mit.replace("subject to the following conditions", "")) == set()
    start, end = plain(licenses._BSD_START), plain(licenses._BSD_END)
    names = "Neither the name of Jane nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    notice = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by Jane."
    assert labels(f"{start} {end}") == {"bsd-2-clause"}
    assert labels(f"{start} 3. {names} {end}") == {"bsd-3-clause"}
    assert labels(f"{start} 3. {notice} 4. {names} {end}") == {"bsd-4-clause"}
    assert labels(f"{start} 3. The end-user documentation must include an acknowledgment. {end}") == set()


@pytest.mark.parametrize("wording", ["[a", "a]", "{a|b", "[only optional]", "{*3} free start"])
def test_broken_templates_are_refused(wording):
    with pytest.raises(ValueError):
        licenses.Automaton([("x", wording)])


# Invented personal data in odd forms.
PERSONAL = [
    "mail a.b+c@example.com, x@y.z@w.v @no.one a@b c@d..e me@a.b.", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.4 1.2.3",
    "4111 1111 1111 1111 4111111111111112 4111-1111-1111-1111-0 4111  1111", "+1 (555) 013-4567 +12 +49.30.5550.1234- + 1",
    "9" * 30_000 + ".1.2.3", "a" * 30_000 + "@", "+1" + "(" * 3000, "é@é.com ü 1.2.3.4é", "1 " * 50,
]


def plain_spans(text):
    """The fixed formats by their patterns as they are defined."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [
        ("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if all(int(x[-9:]) <= 255 and len(x) < 9 for x in m[0].split("."))
    ]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def contaminated(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        own = words_of(text)
        for at in range(max(1, len(own) - window + 1)) if own else ():
            part = own[at : at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(item))
    return len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [2_000_000, 40])
def test_benchmark_windows_equal_a_plain_search(spark, docs, texts, block_words):
    short = [t if t is None or len(t) < 5000 else t[:3000] for t in texts]
    items = [(1, " ".join(prose(2, 300).split()[50:75])), (2, "one two"), (3, None), (4, ""), (10, prose(2, 300)[:200]), (10, "...smile"), (None, "one"),
             (7, "the the the the the the the the the the the")]
    short += ["the " * 30, "one two " * 3]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(short)], "doc_id long, text string, items string, n_hit int")
    found = decontamination.find_contamination(
        rows, spark.createDataFrame(items, "item_id long, text string"), window=10, block_words=block_words
    ).collect()
    assert len(found) == len(short)
    for row in found:
        words = words_of(short[row.doc_id])
        n_hit, owners = contaminated(words, items, 10)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), n_hit, [o for o in owners if o != "None"])
