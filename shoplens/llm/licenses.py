"""License scan by template markup.

A template is license wording with two kinds of markup:

* ``[words]``: an optional region, present as a whole or absent;
* ``{a b|c}``: a replaceable region with listed wordings, or ``{*n}``: any
  one to ``n`` words (a holder's name, a year).

All templates are compiled into one automaton over words. A text matches
where the automaton, started at one word, reaches an accepting state: every
mandatory word must stand exactly, in order, with nothing in between. States
are sets of template positions and are built when first reached, so each
word costs one dictionary lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.text import alnum_words, id_and_text, slices

# Plain phrases that mark a rights statement; reported apart from the templates.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided"
    " that the following conditions are met [1] redistributions of source code must retain the above copyright"
    " notice this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce"
    " the above copyright notice this list of conditions and the following disclaimer in the documentation and or"
    " other materials provided with the distribution"
)
_BSD_NOTICE = (
    "all advertising materials mentioning features or use of this software must display the following"
    " {acknowledgement|acknowledgment} this product includes software developed by {*20}"
)
_BSD_NAMES = (
    "{neither the {name|names} of {*15} nor the names of {its|their|*6} contributors may|the {name|names} of {*15} may not}"
    " be used to endorse or promote products derived from this software without specific prior written permission"
)
_BSD_END = (
    "this software is provided by {*15} as is and any express or implied warranties including but not limited to"
    " the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall"
    " {*15} be liable for any direct indirect incidental special exemplary or consequential damages including but not"
    " limited to procurement of substitute goods or services loss of use data or profits or business interruption"
    " however caused and on any theory of liability whether in contract strict liability or tort including negligence"
    " or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

# (label, wording). Punctuation and case do not count; "2.0" reads as the words 2 and 0.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license [version] 2.0 [the license]"),
    ("mit", "{released|licensed|distributed|available|provided} under the [terms of the] mit license"),
    ("bsd", "{released|licensed|distributed|available} under [the terms of] {a|the} [{2|3} clause] bsd [style] license"),
    ("cc-by-nc", "licensed under [a] {cc|creative commons} {by|attribution} {nc|noncommercial} [{sa|nd}] {1|2|3|4}.0 [international] [license]"),
    ("cc-by-sa", "licensed under [a] {cc|creative commons} {by|attribution} {sa|sharealike} {1|2|3|4}.0 [international] [license]"),
    ("gpl-notice", "licensed under the [terms of the] gnu [{lesser|affero}] general public license [as published by the free software foundation] [{version|v} {1|2|3}] [or [at your option] any later version]"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v. 2.0"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files the software to deal in the software without restriction including"
        " without limitation the rights to use copy modify merge publish distribute sublicense and or sell"
        " copies of the software and to permit persons to whom the software is furnished to do so subject to"
        " the following conditions the above copyright notice and this permission notice [including the next"
        " paragraph] shall be included in all copies or substantial portions of the software the software is"
        " provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and {noninfringement|non infringement}"
        " in no event shall {*12} be liable for any claim damages or other liability whether in an action of"
        " contract tort or otherwise arising from out of or in connection with the software or the use or other"
        " dealings in the software",
    ),
    (
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee"
        " is hereby granted provided that the above copyright notice and this permission notice appear in all copies"
        " the software is provided as is and {*12} {disclaims|disclaim} all warranties with regard to this software"
        " including all implied warranties of merchantability and fitness in no event shall {*12} be liable for any"
        " special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data"
        " or profits whether in an action of contract negligence or other tortious action arising out of or in"
        " connection with the use or performance of this software",
    ),
    ("bsd-2-clause", f"{_BSD_START} {_BSD_END}"),
    ("bsd-3-clause", f"{_BSD_START} [3] {_BSD_NAMES} {_BSD_END}"),
    ("bsd-4-clause", f"{_BSD_START} [3] {_BSD_NOTICE} [4] {_BSD_NAMES} {_BSD_END}"),
    ("copyright", "copyright [c] {*8} all rights reserved"),
)

_MARKS = re.compile(r"[\[\]{}|]|\*\d+|[^\s\[\]{}|*]+")
ANY = None


class Automaton:
    """One automaton for many templates; ``run`` reports what starts at a word."""

    def __init__(self, templates: list[tuple[str, str]]):
        self._edges: list[list[tuple[bytes | None, int]]] = []  # per position: (word or ANY, next)
        self._skips: list[list[int]] = []  # per position: reachable without a word
        self._accepts: dict[int, int] = {}
        starts = []
        for number, (_, wording) in enumerate(templates):
            first = self._position()
            last, rest = self._sequence(_MARKS.findall(wording.lower()), first)
            if rest:
                raise ValueError(f"unbalanced markup in template: {wording}")
            self._accepts[last] = number
            starts.append(first)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._known: list[set] = []  # per state: words that some template names there
        self._next: list[dict[bytes, int]] = []
        self.accepting: list[tuple[int, ...]] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closure(starts))
        if self.accepting[self.start]:
            raise ValueError("a template has no mandatory word")
        firsts = [word for p in self._sets[self.start] for word, _ in self._edges[p]]
        if ANY in firsts:
            raise ValueError("a template starts with a free region")
        self.first_words = frozenset(firsts)

    def _position(self) -> int:
        self._edges.append([])
        self._skips.append([])
        return len(self._edges) - 1

    def _sequence(self, marks: list[str], at: int) -> tuple[int, list[str]]:
        """Add marks after position ``at`` up to a closing mark; the last position and what is left."""
        while marks and marks[0] not in ("]", "}", "|"):
            mark, marks = marks[0], marks[1:]
            if mark == "[":
                end, marks = self._sequence(marks, at)
                marks = self._closed(marks, "]")
                joined = self._position()
                self._skips[end].append(joined)
                self._skips[at].append(joined)
                at = joined
            elif mark == "{":
                joined = self._position()
                while True:
                    branch = self._position()
                    self._skips[at].append(branch)
                    end, marks = self._sequence(marks, branch)
                    self._skips[end].append(joined)
                    if marks[:1] != ["|"]:
                        break
                    marks = marks[1:]
                marks = self._closed(marks, "}")
                at = joined
            elif mark[0] == "*":
                joined = self._position()
                for _ in range(int(mark[1:])):
                    after = self._position()
                    self._edges[at].append((ANY, after))
                    self._skips[after].append(joined)
                    at = after
                at = joined
            else:
                for word in alnum_words(mark.encode()):
                    after = self._position()
                    self._edges[at].append((word, after))
                    at = after
        return at, marks

    @staticmethod
    def _closed(marks: list[str], mark: str) -> list[str]:
        if marks[:1] != [mark]:
            raise ValueError(f"missing {mark} in a template")
        return marks[1:]

    def _closure(self, positions) -> frozenset:
        seen, todo = set(), list(positions)
        while todo:
            p = todo.pop()
            if p not in seen:
                seen.add(p)
                todo.extend(self._skips[p])
        return frozenset(seen)

    def _state(self, positions: frozenset) -> int:
        if positions not in self._states:
            self._states[positions] = len(self._sets)
            self._sets.append(positions)
            self._known.append({word for p in positions for word, _ in self._edges[p]})
            self._next.append({})
            self.accepting.append(tuple(sorted(self._accepts[p] for p in positions if p in self._accepts)))
        return self._states[positions]

    def _step(self, state: int, word: bytes) -> int:
        key = word if word in self._known[state] else b""  # all other words act alike
        after = self._next[state].get(key)
        if after is None:
            reached = [q for p in self._sets[state] for w, q in self._edges[p] if w is ANY or w == key]
            after = self._next[state][key] = self._state(self._closure(reached))
        return after

    def run(self, words: list[bytes], at: int) -> dict[int, int]:
        """Templates that match from word ``at``, each with the end of its longest match."""
        found, state = {}, self.start
        for i in range(at, len(words)):
            state = self._step(state, words[i])
            if state == self.dead:
                break
            for number in self.accepting[state]:
                found[number] = i + 1
        return found


def scan_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """License wording in every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (smallest and largest start of
    those places), ``base_labels`` (of phrases), ``labels`` (of phrases and
    templates), ``score`` (share of the words that stand in a match) and
    ``matches`` (label, first word, end). A null or empty text has no words,
    score 0 and empty labels; repeated rows each get their row; an empty
    table gives an empty result.
    """
    rules = [(label, phrase) for phrase, label in phrases.items()] + list(templates)
    n_phrases = len(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(rules)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["body"].to_pylist()):
                words = alnum_words(text)
                matches, base, covered, upto = [], [], 0, 0
                if not automaton.first_words.isdisjoint(words):
                    for at, word in enumerate(words):
                        if word not in automaton.first_words:
                            continue
                        for number, end in automaton.run(words, at).items():
                            matches.append({"label": rules[number][0], "first": at, "end": end})
                            if number < n_phrases:
                                base.append((at, rules[number][0]))
                            covered += max(0, end - max(at, upto))
                            upto = max(upto, end)
                starts = [at for at, _ in base]
                rows.append({
                    "doc_id": doc_id,
                    "n_words": len(words),
                    "n_base": len(base),
                    "first_word": min(starts, default=None),
                    "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted({label for _, label in base})),
                    "labels": ",".join(sorted({m["label"] for m in matches})),
                    "score": covered / len(words) if words else 0.0,
                    "matches": matches,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
        ("labels", pa.string()), ("score", pa.float64()),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))),
    ])
    return id_and_text(docs).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
        " labels string, score double, matches array<struct<label:string,first:long,end:long>>",
    )
