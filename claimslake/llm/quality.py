"""Quality rules: clean a document line by line, then judge how much text is left.

Each line is tested for sentence punctuation, navigation and boilerplate. Failing lines are
removed; a document that loses too large a share of its text that way is rejected, as is one
that is very short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimslake.llm.texts import map_rows

MIN_WORDS = 50
#: Largest share (percent) of words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Largest share of a document's visible text that its failing lines may hold.
MAX_LOST = 0.5
#: A line is navigation if at least this share of its words are separators or end in symbols.
NAVIGATION_SHARE = 0.2

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; a short line with one of them is boilerplate.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "cookie policy",
               "enable javascript", "follow us on", "lorem ipsum", "privacy policy",
               "sign up for our newsletter", "skip to content", "terms of use")
BOILERPLATE_WORDS = 25

WHITE_SPACE = " \t\n\v\f\r"
_words = re.compile(r"[^\x20\x09-\x0D]+").findall
_sentence_end = re.compile(r"""[.!?:;…。！？]["'”’»)\]]*(?=[\x20\x09-\x0D]|$)""").search
#: Marks at the end of words that are separators or menu entries.
SEPARATORS = "#*$%&|<>»·•"

COLUMNS = ("cleaned string, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def repeated_words(words: list[str]) -> int:
    """How many words lie in three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered[start:start + 3] = b"\1\1\1"
    return sum(covered)


def failed_rule(line: str) -> str | None:
    """The first rule that a line with words fails: ``navigation``, ``boilerplate`` or
    ``punctuation`` (it holds no end of a sentence)."""
    words = _words(line)
    if sum(word[-1] in SEPARATORS for word in words) >= NAVIGATION_SHARE * len(words):
        return "navigation"
    if len(words) <= BOILERPLATE_WORDS:
        lowered = line.lower()
        if any(phrase in lowered for phrase in BOILERPLATE):
            return "boilerplate"
    return None if _sentence_end(line) else "punctuation"


def judge(text: str | None) -> tuple:
    """The cleaned text, the counts and the verdict for one document (see ``apply_rules``)."""
    text = text or ""
    words = _words(text)
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(WHITE_SPACE)]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    passed = [line for line in filled if failed_rule(line) is None]
    total = sum(map(len, filled))
    kept = not failed and total - sum(map(len, passed)) <= MAX_LOST * total
    return ("\n".join(passed), len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            len(filled) - len(set(filled)), repeated, failed, kept)


def apply_rules(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: its text without failing lines, its counts and the verdict.

    Reads the whole ``text``, whatever its length; the ``carry`` columns are passed on.
    NULL and empty texts have no words and so are not kept. Repeated rows get a row each.
    """
    return map_rows(docs, ["text"], COLUMNS, lambda: judge, carry)
