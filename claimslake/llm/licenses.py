"""License scans: templates with markup, compiled into automata over words.

A template is a license's wording with two kinds of markup, as license lists publish it:

* ``<<beginOptional>> ... <<endOptional>>``: wording that may be left out;
* ``<<var;name=...;match=N>>``: replaceable wording, up to N words.

A text is accepted where all mandatory words follow one another exactly; case, punctuation
and line breaks do not matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from claimslake.llm.texts import map_rows

#: Words whose presence in a row names a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> "
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions "
    "in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")

#: License notices and texts as templates, by label: one or several each.
TEMPLATES = {
    "mit": ("<<beginOptional>>Released<<endOptional>> under the <<beginOptional>>terms of the "
            "<<endOptional>>MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice <<beginOptional>>"
            "(including the next paragraph)<<endOptional>> shall be included in all copies or "
            "substantial portions of the Software. <<beginOptional>>The Software is provided as is, "
            "without warranty of any kind, express or implied, including but not limited to the "
            "warranties of merchantability, fitness for a particular purpose and noninfringement. "
            "In no event shall the authors or copyright holders be liable for any claim, damages or "
            "other liability, whether in an action of contract, tort or otherwise, arising from, "
            "out of or in connection with the Software or the use or other dealings in the "
            "Software.<<endOptional>>"),
    "isc": "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this "
           "software for any purpose with or without fee is hereby granted, provided that the above "
           "copyright notice and this permission notice appear in all copies. <<beginOptional>>The "
           "software is provided as is and <<var;name=holder;match=6>> disclaims all warranties with "
           "regard to this software including all implied warranties of merchantability and fitness. "
           "In no event shall <<var;name=holder;match=6>> be liable for any special, direct, "
           "indirect, or consequential damages or any damages whatsoever resulting from loss of use, "
           "data or profits, whether in an action of contract, negligence or other tortious action, "
           "arising out of or in connection with the use or performance of this "
           "software.<<endOptional>>",
    "bsd-2": _BSD_CONDITIONS + "This software is provided by",
    "apache-2": "Licensed under the Apache License, Version 2<<beginOptional>>.0<<endOptional>>",
    "bsd-3": _BSD_CONDITIONS + "<<beginOptional>>3.<<endOptional>> Neither the name of "
             "<<var;name=holder;match=12>> nor the names of <<var;name=owner;match=3>> contributors "
             "may be used to endorse or promote products derived from this software without specific "
             "prior written permission",
    "cc-by": "licensed under <<beginOptional>>a <<endOptional>>Creative Commons Attribution "
             "<<var;name=version;match=2>> <<beginOptional>>International<<endOptional>> License",
    "cc-by-nc": "Licensed under CC BY-NC <<var;name=version;match=2>>",
    "gpl-2": "under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License"
             "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>, "
             "<<beginOptional>>either <<endOptional>>version 2",
    "gpl-3": "under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License"
             "<<beginOptional>> as published by the Free Software Foundation<<endOptional>>, "
             "<<beginOptional>>either <<endOptional>>version 3",
    "mpl-2": ("subject to the terms of the Mozilla Public License, <<beginOptional>>v.<<endOptional>> "
              "<<beginOptional>>version<<endOptional>> 2.0",
              "subject to the terms of the Mozilla Public License, v2.0"),
}

#: Words are runs of ASCII letters and digits and of any other non-ASCII characters.
_word = re.compile(rb"[0-9a-z\x80-\xff]+")
_markup = re.compile(r"<<(beginOptional|endOptional|var)[^>]*?(?:match=(\d+))?>>")
_is_word_byte = bytes(120 if _word.match(bytes([byte])) else 32 for byte in range(256))

COLUMNS = ("n_words long, places array<struct<label:string,first:long,last:long,"
           "base:boolean>>, score double")


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes with only A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def words_of(text: str | None) -> list[bytes]:
    return _word.findall(lowered(text))


def count_words(text: bytes) -> int:
    return (b" " + text.translate(_is_word_byte)).count(b" x")


@dataclass
class TokenAutomaton:
    """States 0..n with word transitions, free transitions and an accepting last state."""

    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    anything: dict[int, int] = field(default_factory=dict)
    free: dict[int, list[int]] = field(default_factory=dict)
    mandatory: set[bytes] = field(default_factory=set)

    def _state(self) -> int:
        self.words.append({})
        return len(self.words) - 1

    @classmethod
    def compile(cls, template: str) -> TokenAutomaton:
        """The automaton of a template's wording and markup."""
        automaton, opened, at, start = cls(), [], 0, 0
        for mark in [*_markup.finditer(template), None]:
            for word in words_of(template[start:mark.start() if mark else None]):
                after = automaton._state()
                automaton.words[at][word] = after
                if not opened:
                    automaton.mandatory.add(word)
                at = after
            if mark is None:
                break
            start = mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                automaton.free.setdefault(opened.pop(), []).append(at)
            else:
                skipped = []
                for _ in range(int(mark[2] or 1)):
                    after = automaton._state()
                    automaton.anything[at] = after
                    skipped.append(at)
                    at = after
                for state in skipped:
                    automaton.free.setdefault(state, []).append(at)
        return automaton

    def _with_free(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.free.get(waiting.pop(), ()):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def longest_match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted run of words from ``start`` ends (exclusive)."""
        accepting, end = len(self.words) - 1, None
        states = self._with_free({0})
        for place in range(start, len(words) + 1):
            if accepting in states:
                end = place
            if place == len(words):
                break
            word = words[place]
            states = self._with_free(
                {self.words[s][word] for s in states if word in self.words[s]}
                | {self.anything[s] for s in states if s in self.anything})
            if not states:
                break
        return end

    def first_words(self) -> set[bytes]:
        return {word for state in self._with_free({0}) for word in self.words[state]}


def _structs(places: list[tuple]) -> list[dict]:
    names = ("first", "last", "label", "base")
    ordered = sorted((first, last, label, base) for label, first, last, base in places)
    return [dict(zip(names, place)) for place in ordered]


class LicenseScanner:
    """Finds phrases and template matches in whole texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str | tuple[str, ...]]):
        between = rb"[^0-9a-z\x80-\xff]+"
        self.phrases = [
            (words_of(phrase), re.compile(rb"(?<![0-9a-z\x80-\xff])(?=" + between.join(
                map(re.escape, words_of(phrase))) + rb"(?![0-9a-z\x80-\xff]))"), label)
            for phrase, label in phrases.items()]
        self.templates = [(TokenAutomaton.compile(template), label)
                          for label, wordings in templates.items()
                          for template in ((wordings,) if isinstance(wordings, str) else wordings)]

    def scan(self, text: str | None) -> tuple[int, list[dict], float]:
        """Word count; every place (label, first and last word, whether from a phrase); and
        the share of the text's words that lie in one."""
        data = lowered(text)
        total, places = count_words(data), []
        for words, pattern, label in self.phrases:
            if all(word in data for word in words):
                first = counted = 0
                for match in pattern.finditer(data):
                    first += count_words(data[counted:match.start()])
                    counted = match.start()
                    places.append((label, first, first + len(words) - 1, True))
        possible = [(automaton, label) for automaton, label in self.templates
                    if all(word in data for word in automaton.mandatory)]
        words = _word.findall(data) if possible else []
        for automaton, label in possible:
            firsts, end = automaton.first_words(), 0
            for start, word in enumerate(words):
                if start >= end and word in firsts:
                    found = automaton.longest_match(words, start)
                    if found is not None:
                        end = found
                        places.append((label, start, end - 1, False))
        covered = {place for _, first, last, _ in places for place in range(first, last + 1)}
        return total, _structs(places), len(covered) / max(total, 1)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """One row per document: its word count, the places of license wording (label, first and
    last word counted from 0, whether a plain phrase gave it) and the share of words in them.

    Only ``doc_id`` and the whole ``text`` are read. NULL and empty texts have no words and no
    places; repeated rows get a row each. Phrases and templates default to those above.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def prepare():
        return LicenseScanner(phrases, templates).scan

    return map_rows(docs, ["text"], COLUMNS, prepare)
