"""Operators that work on one text at a time: quality rules, licenses, secrets, language.

All texts are made up for these tests, credentials included.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from claimslake.llm import language_id, licenses, quality, secret_spans, toxicity

ODD_ROWS = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", None), (4, "!!! ... 123", "c"),
            (5, "word " * 40_000, "d"), (6, "same text.", "e"), (6, "same text.", "e")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd documents with extra columns whose names the operators use for results."""
    return spark.createDataFrame([(*row, "x", True) for row in ODD_ROWS],
                                 "doc_id long, text string, lang string, score string, kept boolean")


def test_quality_counts_match_a_plain_recount():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "a", " ", " ", "\n", "#", "\t", "é", "."]) for _ in range(80))
        words = re.split("[ \t\n\v\f\r]+", text.strip(" \t\n\v\f\r")) if text.strip() else []
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        repeated = sum(line in lines[:place] for place, line in enumerate(lines))
        _, n_words, chars, symbols, n_lines, n_repeat, _, _ = quality.judge(text)
        assert (n_words, chars, symbols, n_lines, n_repeat) == (
            len(words), sum(map(len, words)), text.count("#"), repeated, len(inside))


def test_lines_are_removed_before_the_document_is_judged():
    prose = [" ".join(f"word{line}{chr(97 + place)}" for place in range(12)) + "." for line in range(6)]
    cleaned, *_, failed, kept = quality.judge("\n".join(["Home | About | News", *prose, "We use it. Accept cookies"]))
    assert cleaned == "\n".join(prose) and not failed and kept
    menu = ["Part%d | Shop%d | Help%d | Login%d" % (n, n, n, n) for n in range(20)]
    *_, failed, kept = quality.judge("\n".join([*menu, prose[0]]))
    assert not failed and not kept


def test_quality_of_odd_rows(odd):
    rows = {(row.doc_id, row.n_words, row.kept) for row in quality.apply_rules(odd).collect()}
    assert rows == {(1, 0, False), (2, 0, False), (3, 0, False), (4, 3, False), (5, 40_000, False),
                    (6, 2, False)}
    assert quality.apply_rules(odd.limit(0)).count() == 0


def test_templates_accept_optional_and_replaceable_wording():
    automaton = licenses.TokenAutomaton.compile(
        "Copyright <<var;name=owner;match=2>> free<<beginOptional>> of charge<<endOptional>> for all")
    for text, length in [("copyright Ann Bee free for all", 6), ("copyright free of charge for all", 6),
                         ("copyright a b c free for all", None), ("copyright free of for all", None)]:
        assert automaton.longest_match(licenses.words_of(text), 0) == length


def test_license_texts_are_told_apart():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. """
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software."""
    isc = """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    third = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission. """
    end, mpl = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", "subject to the terms of the Mozilla Public License, "
    for text, label in [(mit, "mit"), (isc, "isc"), (bsd + end, "bsd-2"), (bsd + third + end, "bsd-3"),
                        (mpl + "version 2.0", "mpl-2"), (mpl + "v. 2.0", "mpl-2"), (mpl + "v2.0", "mpl-2")]:
        assert {place["label"] for place in scanner.scan(text)[1]} == {label}


def test_license_places_count_words_from_zero(odd, spark):
    text = "Free UNDER the\nMIT-License; again: under the mit license. Under the GNU General Public License, version 3."
    docs = spark.createDataFrame([(1, text), (2, "submit licenses under the mit licensed")], "doc_id long, text string")
    one, two = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    phrases = [(place.label, place.first, place.last) for place in one.places if place.base]
    assert phrases == [("mit", 1, 4), ("mit", 6, 9)]
    assert {place.label for place in one.places} == {"mit", "gpl-3"} and one.n_words == 18
    assert two.places == [] and two.score == 0
    assert {row.n_words for row in licenses.scan_licenses(odd).collect()} == {0, 1, 2, 40_000}


def test_patterns_and_field_find_secrets(spark, odd):
    rng = random.Random(3)
    made_up = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(80)]
    plain = ["call 0123456789 now", "order 12345678 shipped", "version 1.2.3-beta10 is out"]
    docs = spark.createDataFrame(
        [(n, f'set token = "{value}" here and {plain[n % 3]}') for n, value in enumerate(made_up)],
        "doc_id long, text string")
    field = secret_spans.fit_field(docs)
    value = "9F8e7d6c5b4a39281706f5e4d3c2b1a0ffee1234"
    spans = secret_spans.find_secrets(f'set token is "{made_up[0][:20]}X{made_up[1][:20]}" here', field)
    assert [kind for kind, *_ in spans] == ["learned"]
    assert secret_spans.find_secrets("call 0123456789 now", field) == []
    text = f"é PassWord: hunter22 and AKIA{'Z9' * 8} token=abc"
    assert secret_spans.pattern_spans(text) == [("assign", 2, 20, 12), ("access", 25, 45, 25)]
    assert secret_spans.mask(text, secret_spans.find_secrets(text, field)).startswith("é [secret] and [secret]")
    assert len(value) == 40
    rows = secret_spans.scan_secrets(odd, field).collect()
    assert len(rows) == len(ODD_ROWS) and all(row.spans == [] for row in rows)
    assert [row.masked for row in rows if row.doc_id == 1] == [None]
    assert secret_spans.scan_secrets(odd, secret_spans.fit_field(odd.limit(0))).count() == len(ODD_ROWS)


def test_neighbours_of_a_known_secret_are_found():
    field = secret_spans.SecretField()
    field.weights["any"][:] = [-5, 1, 1]
    field.moves[1, 2] = field.moves[2, 2] = 3  # neighbours are tagged as one secret
    keys = ["Zk81-Qmade-up", "0123456789abcdef" * 2, "Up7made8Zq9x"]  # made up for this test
    text = "\n".join(keys)
    assert [(kind, text[start:end]) for kind, start, end in secret_spans.find_secrets(text, field)] == [
        ("learned", keys[0]), ("hex", keys[1]), ("learned", keys[2])]


def test_secrets_without_a_digit_are_found():
    field = secret_spans.SecretField()
    field.weights["any"][:] = [-5, 1, 1]
    for key in ("QwmadeUpErTyzKeyLoPa", "zxkqvmadeup", "MADEUPKEYOFALETTERS"):  # made up for this test
        text = f"use {key} for the connection"
        assert [text[start:end] for _, start, end in secret_spans.find_secrets(text, field)] == text.split()
        (_, tags), = secret_spans.labelled_runs(f'token: "{key}" works')
        assert tags == [0, 1, 0]


def test_short_and_plain_words_can_be_secrets():
    words = ["lantern", "meadow", "kiwi42", "harbour", "violet", "copper"]  # made up for this test
    texts = [f"the {word} stood by the door, secret: {word} and more" for word in words] * 3
    field = secret_spans.learn_part([*texts, None, "", "the door and more of the garden"])
    text = "the willow stood by the door, secret word: willow and more"
    assert secret_spans.find_secrets(text, field) == [("learned", 43, 49)]


def test_long_texts_are_decoded_as_a_whole():
    rng = np.random.default_rng(4)
    field = secret_spans.SecretField()
    for length in (1, 2, 50, 700):
        field.moves = rng.normal(size=(3, 3))
        emissions, moves = rng.normal(size=(length, 3)), field.transitions()
        emissions[:, 0] += rng.choice([0, 5, 20], length)
        score, back = moves[0] + emissions[0], []
        for emission in emissions[1:]:
            back.append((score[:, None] + moves).argmax(axis=0))
            score = (score[:, None] + moves).max(axis=0) + emission
        tags = [(score + moves[:, 0]).argmax()]
        for best in reversed(back):
            tags.append(best[tags[-1]])
        assert field.best_tags(emissions).tolist() == tags[::-1]


def test_field_decodes_the_best_path():
    field, rng = secret_spans.SecretField(), random.Random(2)
    field.moves[:] = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(3)]
    for name in "abcd":
        field.weights[name][:] = [rng.uniform(-2, 2) for _ in range(3)]
    moves = field.transitions()
    for _ in range(30):
        run = [[rng.choice("abcd")] for _ in range(rng.randint(1, 5))]
        paths = [[]]
        for _ in run:
            paths = [[*path, tag] for path in paths for tag in range(3)]

        def score(path):
            steps = zip([0, *path], [*path, 0])
            return sum(moves[a, b] for a, b in steps) + sum(field.weights[f[0]][t] for f, t in zip(run, path))

        assert field.decode(run) == max(paths, key=score)


def test_languages_of_held_out_texts(spark, odd):
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["ur", "ël", "esh"], "zz": ["bro", "gna", "pif"]}
    rng = random.Random(1)

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(60))

    rows = [(n, text(lang), lang) for n, lang in enumerate(list(syllables) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.filter("doc_id % 4 != 2"))
    found = {row.doc_id: row.lang_pred for row in language_id.identify(docs, profiles).collect()}
    assert all(found[doc_id] == lang for doc_id, _, lang in rows)
    undetermined = {row.doc_id for row in language_id.identify(odd, profiles).collect()
                    if row.lang_pred == "und" and row.score == 0}
    assert undetermined == {1, 2, 3, 4}
    assert language_id.learn_profiles(odd.limit(0)) == {}
    assert {row.lang_pred for row in language_id.identify(odd, {}).collect()} == {"und"}


def test_chain_feeds_earlier_categories_to_later_ones(spark, odd):
    rng = random.Random(4)
    words = [f"w{chr(97 + n)}{chr(97 + m)}" for n in range(8) for m in range(8)]
    rows = []
    for n in range(600):
        rude, warning = n % 3 == 0, n % 2 == 0
        threat = rude and warning  # a warning alone is none
        own = rng.sample(words, 12) + ["fool"] * rude + ["beware"] * warning
        rows.append((n, " ".join(own), int(rude), int(threat)))
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")
    chain = toxicity.fit_chain(table.select("doc_id", "text"), table.filter("doc_id < 400"), ["rude", "threat"])
    scored = toxicity.score_documents(table.filter("doc_id >= 400"), chain).join(table, "doc_id").collect()
    right = [(p >= 0.5) == bool(label) for row in scored
             for p, label in zip(row.probabilities, (row.rude, row.threat))]
    assert sum(right) >= 0.97 * len(right)
    assert chain.weights[1][len(chain.words) + 1] != 0  # the earlier category counts
    assert toxicity.score_documents(odd, chain).count() == len(ODD_ROWS)
    nothing = toxicity.fit_chain(table.select("doc_id", "text"), table.limit(0), ["rude"])
    assert nothing.predict("any") == [0.5]
