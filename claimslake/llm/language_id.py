"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent one- to three-character n-grams. A
document gets the language whose ranking is nearest to that of its own most frequent n-grams,
by the sum of how far each is out of place. N-grams are counted in hashed slots, so that one
vector operation counts a whole text.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake.llm.texts import map_rows, python_rows, record_batch

SLOT_BITS = 16
#: N-grams in a profile.
PROFILE_LENGTH = 400
#: The answer for a text without a letter.
UNDETERMINED = "und"

#: Odd multipliers that mix the characters of an n-gram into its slot.
MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F),
          np.uint64(0x165667B19E3779F9))
SPACE = np.uint64(32)


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool)


def ngram_slots(text: str | None) -> np.ndarray:
    """The slot of every n-gram (1 to 3 characters) of a whole text, lower-cased, with
    anything but letters read as one space; empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[codes]
    if not is_letter.any():
        return np.empty(0, np.int64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.where(is_letter, codes, 32)[keep].astype(np.uint64)
    codes = np.concatenate([[SPACE], codes, [SPACE]])
    mixed = [codes * mixer for mixer in MIXERS]
    pairs = mixed[0][:-1] + mixed[1][1:]
    slots = np.concatenate([mixed[0][codes != SPACE], pairs, pairs[:-1] + mixed[2][2:]])
    return (slots >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def most_frequent(slots: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent slots, most frequent first, ties to the smaller slot."""
    counts = np.bincount(slots)
    found = np.flatnonzero(counts)
    return found[np.argsort(-counts[found], kind="stable")[:length]]


def learn_profiles(docs: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """The profile of each language in ``lang``, from all of its texts.

    Rows with a NULL language or no letters teach nothing; an empty table gives no profile.
    Each task adds up its own texts, so what is shuffled and what reaches the driver depends
    on the number of languages, not of documents.
    """
    schema = StructType.fromDDL("lang string, slot int, n long")
    arrow = to_arrow_schema(schema)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for rows in python_rows(batches):
            for text, lang in rows:
                total = totals.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                counts = np.bincount(ngram_slots(text))
                total[:len(counts)] += counts
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield record_batch([(lang, slot, n) for slot, n in
                                zip(found.tolist(), total[found].tolist())], arrow)

    counts = (docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("text", "lang").mapInArrow(count, schema)
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot"))
    profiles: dict[str, list[int]] = {}
    for row in (counts.withColumn("place", place).filter(F.col("place") <= length)
                .orderBy("lang", "place").collect()):
        profiles.setdefault(row.lang, []).append(row.slot)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH,
             carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` for every document, from its whole ``text`` alone, beside
    the ``carry`` columns.

    The score is 1 when the document's ranking equals the profile and 0 when they share
    nothing. A NULL text, one without a letter, and any text when no profile was learned get
    ``und`` with score 0; ties go to the language that sorts first.
    """
    names = sorted(profiles)

    def prepare():
        places = np.full((len(names), 1 << SLOT_BITS), length, np.int32)
        for row, name in zip(places, names):
            row[profiles[name]] = np.arange(len(profiles[name]))

        def predict(text):
            top = most_frequent(ngram_slots(text), length)
            if not names or not len(top):
                return UNDETERMINED, 0.0
            found = places[:, top]
            away = np.where(found == length, length, abs(found - np.arange(len(top)))).sum(axis=1)
            best = int(away.argmin())
            return names[best], 1 - float(away[best]) / (length * len(top))

        return predict

    return map_rows(docs, ["text"], "lang_pred string, score double", prepare, carry)
