"""License texts found by template markup.

A template is wording with ``<<beginOptional>> ... <<endOptional>>`` regions, which may be
missing, and ``<<var;name=...;most=N>>`` regions, which stand for up to N words of any kind.
It compiles to an automaton over words. A place in a text matches if all mandatory wording
stands there exactly, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and anything outside ASCII; A-Z count as a-z.
SEPARATORS = bytes(
    32 if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F else b + 32 if 0x41 <= b <= 0x5A else b
    for b in range(256)
)
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)([^>]*)>>")

# Short names of licenses, for which every place is reported.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

CC_NAMES = (
    "<<beginOptional>>creative commons<<endOptional>> <<beginOptional>>cc<<endOptional>> by",
    "<<beginOptional>>creative commons<<endOptional>> attribution",
)
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def grants(*names: str) -> tuple[str, ...]:
    """The usual ways to put something under a license of one of these names."""
    opening = "under <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>> <<beginOptional>>a<<endOptional>>"
    return tuple(f"{verb} {opening} {name}" for verb in ("licensed", "released", "distributed", "available") for name in names)


# Grants, notices and the whole wording of license texts, each in one or more forms.
TEMPLATES = {
    "mit-grant": grants("mit license"),
    "apache-2.0-grant": grants("apache license <<beginOptional>>version<<endOptional>> 2.0"),
    "gpl-grant": grants(
        "gnu <<var;name=kind;most=1>> general public license"
        " <<beginOptional>>version <<var;name=version;most=2>><<endOptional>>"
    ),
    "cc-grant": (
        *grants(*(f"{name} <<var;name=terms;most=4>> {version}" for name in CC_NAMES for version in CC_VERSIONS)),
        *(f"cc by <<var;name=terms;most=2>> {version}" for version in CC_VERSIONS),
        *(f"creative commons attribution <<var;name=terms;most=4>> {version}" for version in CC_VERSIONS),
    ),
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files <<beginOptional>>the software<<endOptional>> to deal in the software"
    " without restriction including without limitation the rights to use copy modify merge publish distribute"
    " sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
    " subject to the following conditions the above copyright notice and this permission notice"
    " <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or substantial"
    " portions of the software the software is provided as is without warranty of any kind express or implied"
    " including but not limited to the warranties of merchantability fitness for a particular purpose and"
    " noninfringement in no event shall <<var;name=holder;most=20>> be liable for any claim damages or other liability"
    " whether in an action of contract tort or otherwise arising from out of or in connection with the software or the"
    " use or other dealings in the software",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met <<var;name=bullet;most=1>> redistributions of source code must"
    " retain the above copyright notice this list of conditions and the following disclaimer"
    " <<var;name=bullet;most=1>> redistributions in binary form must reproduce the above copyright notice this list of"
    " conditions and the following disclaimer in the documentation and or other materials provided with the"
    " distribution <<beginOptional>><<var;name=bullet;most=1>> neither the name of <<var;name=holder;most=20>> may be"
    " used to endorse or promote products derived from this software without specific prior written permission"
    "<<endOptional>> this software is provided by <<var;name=holder;most=20>> as is and any express or implied"
    " warranties including but not limited to the implied warranties of merchantability and fitness for a particular"
    " purpose are disclaimed in no event shall <<var;name=holder;most=20>> be liable for any direct indirect incidental"
    " special exemplary or consequential damages including but not limited to procurement of substitute goods or"
    " services loss of use data or profits or business interruption however caused and on any theory of liability"
    " whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use"
    " of this software even if advised of the possibility of such damage",
    "isc-text": "permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software"
    " for any purpose with or without fee is hereby granted provided that the above copyright notice and this"
    " permission notice appear in all copies the software is provided as is and <<var;name=holder;most=20>> disclaims"
    " all warranties with regard to this software including all implied warranties of merchantability and fitness in no"
    " event shall <<var;name=holder;most=20>> be liable for any special direct indirect or consequential damages or any"
    " damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or"
    " other tortious action arising out of or in connection with the use or performance of this software",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the"
    " gnu <<var;name=kind;most=1>> general public license as published by the free software foundation",
}


def words_of(text: str | None) -> list[bytes]:
    """The text's words as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


@dataclass
class Automaton:
    """States are places in the template. ``steps`` lead on over a certain word, ``any_word``
    over any; a match may end in an ``accepting`` state."""

    steps: list[dict[bytes, set[int]]]
    any_word: list[set[int]]
    accepting: set[int]
    first: set[bytes]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        # Free moves first: they jump over optional regions.
        steps: list[dict[bytes, set[int]]] = [{}]
        any_word: list[set[int]] = [set()]
        free: list[set[int]] = [set()]

        def state() -> int:
            steps.append({})
            any_word.append(set())
            free.append(set())
            return len(steps) - 1

        here, opened, at = 0, [], 0
        for mark in [*MARKUP.finditer(template), None]:
            for word in words_of(template[at : mark.start() if mark else len(template)]):
                after = state()
                steps[here][word] = {after}
                here = after
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(here)
            elif mark[1] == "endOptional":
                after = state()
                free[here].add(after)
                free[opened.pop()].add(after)
                here = after
            else:
                start, most = [here], int(re.search(r"most=(\d+)", mark[2])[1])
                for _ in range(most):
                    after = state()
                    any_word[start[-1]].add(after)
                    start.append(after)
                here = state()
                for place in start:
                    free[place].add(here)
        if opened:
            raise ValueError(f"an optional region is not closed: {template}")

        def reach(states: set[int]) -> set[int]:
            found, waiting = set(states), list(states)
            while waiting:
                new = free[waiting.pop()] - found
                found |= new
                waiting += new
            return found

        closed = [reach({n}) for n in range(len(steps))]
        merged: list[dict[bytes, set[int]]] = []
        for states in closed:
            merged.append({})
            for n in states:
                for word, after in steps[n].items():
                    merged[-1].setdefault(word, set()).update(after)
        any_word = [set().union(*(any_word[n] for n in states)) for states in closed]
        accepting = {n for n, states in enumerate(closed) if here in states}
        if any_word[0] or 0 in accepting:
            raise ValueError(f"a template must start with a word of its own: {template}")
        return cls(merged, any_word, accepting, set(merged[0]))

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match from ``start`` ends, or -1."""
        states, end = {0}, -1
        for at in range(start, len(words)):
            after: set[int] = set()
            for n in states:
                after |= self.steps[n].get(words[at], set()) | self.any_word[n]
            if not after:
                break
            if after & self.accepting:
                end = at + 1
            states = after
        return end

    def places(self, words: list[bytes], present: set[bytes]) -> Iterator[tuple[int, int]]:
        """Start and end of every match, from wherever its first word stands."""
        for word in self.first & present:
            start = -1
            for _ in range(words.count(word)):
                start = words.index(word, start + 1)
                if (end := self.match(words, start)) > 0:
                    yield start, end


def _outer_first(place: tuple[int, int]) -> tuple[int, int]:
    return place[0], -place[1]


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """License wording in every whole text, one row per input row.

    Returns the id, ``n_words``, ``n_base`` (places of all ``phrases``), ``first_word`` and
    ``last_word`` (the smallest and largest word number where one starts, from 0; NULL without
    any), ``base_labels`` (labels of the phrases found), ``labels`` (those of the templates
    too; both sorted and joined by commas, empty if none), ``score`` (the share of the text's
    words inside matched wording) and ``matches`` (label, start and end of each match, in
    words). NULL texts count as empty. Repeated rows give repeated results.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    base = {label: Automaton.compile(phrase) for label, phrase in phrases.items()}
    full = {
        label: [Automaton.compile(form) for form in ([forms] if isinstance(forms, str) else forms)]
        for label, forms in templates.items()
    }
    triggers = set().union(*(automaton.first for automaton in [*base.values(), *chain(*full.values())]))

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        present = triggers.intersection(words)
        if not present:
            return len(words), 0, None, None, "", "", 0.0, []
        starts, found = [], []
        for label, automaton in base.items():
            places = list(automaton.places(words, present))
            starts += [start for start, _ in places]
            found += [(label, *place) for place in places]
        named = ",".join(sorted({label for label, _, _ in found}))
        for label, forms in full.items():
            reached = 0
            # A form inside another one of the same license is no match of its own.
            for start, end in sorted({place for form in forms for place in form.places(words, present)}, key=_outer_first):
                if end > reached:
                    found.append((label, start, end))
                    reached = end
        covered, reached = 0, 0
        for start, end in sorted(place[1:] for place in found):
            covered += max(0, end - max(start, reached))
            reached = max(reached, end)
        return (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            named,
            ",".join(sorted({label for label, _, _ in found})),
            covered / max(len(words), 1),
            [{"label": label, "start": start, "end": end} for label, start, end in sorted(found, key=lambda m: m[1:])],
        )

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]

    def scan_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(text) for text in batch["text"]], columns=columns)
            found["first_word"] = found["first_word"].astype("Int64")
            found["last_word"] = found["last_word"].astype("Int64")
            found.insert(0, "id", batch["id"].to_numpy())
            yield found

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(
        scan_all,
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, matches array<struct<label:string,start:long,end:long>>",
    ).withColumnRenamed("id", id_col)
