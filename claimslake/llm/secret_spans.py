"""Secret scans: fixed patterns, and a linear-chain conditional random field.

The field tags every token of a text as the begin (B) or inside (I) of a secret or as outside
(O), from its shape, the two tokens before it and features of the whole file, and finds the best
tags of the whole text at once.

The field learns from the values that the patterns find in a bounded sample of documents, from
every token of their whole texts, and finds others like them that stand in another form. Parts
of the sample are learned side by side, and the field's weights are the means of theirs.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain
from math import isqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.texts import map_row_lists, python_rows, record_batch

#: Documents to learn from: all of them up to this many, else those with the smallest
#: hashed ids.
TRAINING_DOCUMENTS = 20_000
#: Parts of these documents that are learned side by side.
PARTS = 8
EPOCHS = 30
RATE = 0.5
PENALTY = 1e-4
TOLERANCE = 1e-6
#: Tokens learned from or tagged at once, in whole texts: a longer text is taken alone.
TOKENS_AT_ONCE = 200_000
#: Different tokens whose scores a task remembers.
REMEMBERED_TOKENS = 300_000

KINDS = ("assign", "access", "hex", "learned")
ASSIGNED_CHARS, ACCESS_CHARS, HEX_CHARS = 6, 20, 24
KEYWORDS = ("password", "passwd", "secret", "token", "api")
_assign = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]+")
_hex = re.compile(r"[0-9a-f]{%d,}" % HEX_CHARS)

#: A token with the quote before it and the colon after it, which tell how it is used.
_token = re.compile(r"""["']?[A-Za-z0-9+/_.=-]+(?:["']?:)?""")
_repeated, _digit = re.compile(r"(.)\1+"), re.compile("[0-9]")
CLASSES = str.maketrans(ascii_lowercase + ascii_uppercase + digits, 26 * "a" + 26 * "A" + 10 * "0")
MARKS = "\"':"
#: Scores of what must not be, and of a place between two texts.
NEVER = -1e9
BETWEEN = (0, NEVER, NEVER)
MASK = "[secret]"
SPAN = "struct<kind:string,start:int,end:int>"


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every match of the patterns."""
    found, lowered = [], text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *match.span(), match.start(2)) for match in _assign.finditer(text)
                  if match.end(2) - match.start(2) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [("access", *match.span(), match.start()) for match in _access.finditer(text)
                  if match.end() - match.start() >= ACCESS_CHARS]
    found += [("hex", *match.span(), match.start()) for match in _hex.finditer(text)]
    return found


class Covered:
    """The stretches of a text that some spans (start, end) cover."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        """Whether a character from ``start`` to before ``end`` is covered."""
        place = bisect_right(self.ends, start)
        return place < len(self.starts) and self.starts[place] < end


def token_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every token, without the marks around it."""
    spans = []
    for match in _token.finditer(text):
        token = match.group()
        start = match.start() + (token[0] in MARKS)
        spans.append((start, start + len(token.strip(MARKS))))
    return spans


def shape(token: str) -> str:
    """Runs of lower-case letters, capitals and digits as ``a``, ``A`` and ``0``; others as is."""
    return _repeated.sub(r"\1", token.translate(CLASSES))[:6]


def file_features(text: str) -> list[str]:
    """What the whole text looks like: settings have many assignments per line."""
    lines = text.count("\n") + 1
    return [f"file assignments {min(3, 4 * (text.count('=') + text.count(': ')) // lines)}"]


def token_features(marked: str) -> list[str]:
    """Shape, length and alphabet of one token."""
    token = marked.strip(MARKS)
    share = 4 * len(_digit.findall(token)) // len(token)
    return ["any", f"shape {shape(token)}", f"length {min(8, len(token) // 6)}",
            f"digits {share}",
            f"hex {not token.strip('0123456789abcdef')}", f"quoted {marked[0] in MARKS}"]


def context_features(marked: str) -> list[str]:
    """What a token tells about each of the two tokens after it."""
    return [f"assigned {marked[-1] in ':='}", f"word {marked.strip(MARKS).lower()}"]


def chain_scores(scores: np.ndarray, moves: np.ndarray, join: np.ufunc) -> np.ndarray:
    """For every place and tag, the sum (``np.add``) or the best (``np.maximum``) over all ways
    to tag the places before it, which start outside; each place up to a factor.

    ``scores`` (places by tags) and ``moves`` (tag by next tag) are multiplied along a way. The
    places are cut into stretches that are walked side by side: first from each tag, which
    tells how a stretch turns the scores before it into those at its end, then from the scores
    that really stand before it.
    """
    places = len(scores)
    steps = isqrt(places) // 2 + 1
    stretches = -(-places // steps)
    padded = np.ones((stretches * steps, 3))
    padded[:places] = scores
    by_step = np.ascontiguousarray(padded.reshape(stretches, steps, 3).transpose(1, 2, 0))

    def advance(state, moves):
        return join(join(state[:, 0, None] * moves[0], state[:, 1, None] * moves[1]),
                    state[:, 2, None] * moves[2])

    def walk(state):  # starts by tags by stretches
        for here in by_step:
            state = advance(state, moves[:, :, None]) * here
            state /= state.max(axis=(0, 1))
            yield state

    for whole in walk(np.repeat(np.eye(3)[:, :, None], stretches, axis=2)):
        pass
    joined = 1
    while joined < stretches:  # every stretch with as many before it, then with twice as many
        both = advance(whole[..., :-joined], whole[..., joined:])
        whole = np.concatenate([whole[..., :joined], both / both.max(axis=(0, 1))], axis=2)
        joined *= 2
    before = np.eye(1, 3)[:, :, None].repeat(stretches, axis=2)
    before[..., 1:] = whole[:1, :, :-1]
    found = np.empty((steps, 3, stretches))
    for step, state in enumerate(walk(before)):
        found[step] = state[0]
    return found.transpose(2, 0, 1).reshape(-1, 3)[:places]


def both_ways(emissions: np.ndarray, moves: np.ndarray, join: np.ufunc) -> tuple[np.ndarray, ...]:
    """``chain_scores`` of every place, the same of the places after it for its own tags, and
    those of the next place from the end of the chain, which is outside."""
    scores = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    factors = np.exp(moves)
    ahead = chain_scores(scores, factors, join)
    behind = chain_scores(scores[::-1], factors.T, join)[::-1]
    following = np.vstack([behind[1:], [[1.0, 0.0, 0.0]]])
    after = join(join(following[:, :1] * factors[:, 0], following[:, 1:2] * factors[:, 1]),
                 following[:, 2:] * factors[:, 2])
    return ahead, after, following


class SecretField:
    """Emission weights per feature and transition weights between tags."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
        self.moves = np.zeros((3, 3))

    def emissions(self, run: list[list[str]]) -> np.ndarray:
        zero = np.zeros(3)
        return np.array([sum((self.weights.get(name, zero) for name in names), zero)
                         for names in run])

    def transitions(self) -> np.ndarray:
        """The learned weights; the inside of a secret cannot follow the outside."""
        moves = self.moves.copy()
        moves[0, 2] = NEVER
        return moves

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """The tags of the best path; it starts and ends outside.

        Where being outside scores higher by more than all moves around a place could make up
        for, the best path is outside. Of such places in a row, one is enough to find the rest
        of the path."""
        moves = self.transitions()
        allowed = moves[moves > NEVER]
        outside, begin, inside = emissions.T
        needed = np.full(len(emissions), 3 * (allowed.max() - allowed.min()))
        needed[:-1] += np.maximum(inside - begin, 0)[1:]  # the next place may have to begin a secret
        open_places = outside - np.maximum(begin, inside) <= needed
        kept = open_places.copy()
        kept[1:] |= open_places[:-1]
        tags = np.zeros(len(emissions), np.int8)
        if open_places.any():
            ahead, after, _ = both_ways(emissions[kept], moves, np.maximum)
            tags[kept] = (ahead * after).argmax(axis=1)
        return tags

    def decode(self, run: list[list[str]]) -> list[int]:
        """The best tags of tokens given by their features."""
        return self.best_tags(self.emissions(run)).tolist()


def labelled_runs(text: str | None) -> list[tuple[list[str], list[int]]]:
    """All tokens of a text, with their marks, as one run, tagged by the values that the
    patterns find; nothing for a text without tokens."""
    tokens = _token.findall(text or "")
    tags = [0] * len(tokens)
    if tokens and (found := pattern_spans(text)):
        values = Covered((value, end) for _, _, end, value in found)
        inside = [values.touches(*span) for span in token_spans(text)]
        tags = [0 if not now else 1 if not before else 2
                for before, now in zip([False, *inside], inside)]
    return [(tokens, tags)] if tokens else []


class Numbers(dict):
    """Numbers from 0 for different keys, in the order of their first use."""

    def __missing__(self, key):
        self[key] = len(self)
        return self[key]


def spread(values: np.ndarray, entries: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` per entry, for entries from 0 to before ``size``."""
    return np.stack([np.bincount(entries, column, size) for column in values.T], axis=1)


class TrainingTexts:
    """All tokens of some texts as numbers, with two empty places before, between and after them.

    ``slots`` tell which features a place gets: per slot a table of features, the table's row
    for every place, and how many places later the features count."""

    def __init__(self, texts: Iterable[str | None]):
        numbers, telling = Numbers({None: 0}), set()
        gap = np.zeros(2, np.int32)
        tokens, tags, levels, self.cuts, size = [gap], [gap], [gap], [0], 0
        files = Numbers({(): 0})
        for run, run_tags, text in ((*run, text) for text in texts for run in labelled_runs(text)):
            tokens += [np.fromiter(map(numbers.__getitem__, run), np.int32, len(run)), gap]
            tags += [np.array(run_tags, np.int32), gap]
            levels += [np.full(len(run), files[tuple(file_features(text))], np.int32), gap]
            size += len(run) + 2
            if size - self.cuts[-1] >= TOKENS_AT_ONCE:
                self.cuts.append(size)
            telling.update(context_features(run[place - back])[-1] for place in np.flatnonzero(run_tags)
                           for back in (1, 2) if place >= back)
        if size > self.cuts[-1]:
            self.cuts.append(size)
        self.tags = np.concatenate(tags)
        numbered = np.concatenate(tokens)
        self.empty = numbered == 0
        kinds, contexts = Numbers({(): 0}), Numbers({(): 0})
        kind_of, context_of = np.zeros((2, len(numbers)), np.int32)
        for token, number in list(numbers.items())[1:]:
            kind_of[number] = kinds[tuple(token_features(token))]
            # Words that stand before no secret tell nothing and are no features.
            context_of[number] = contexts[tuple(
                name for name in context_features(token) if name in telling or not name.startswith("word "))]
        self.names = Numbers({None: 0})
        of_kind, of_context, of_file = map(self._table, (kinds, contexts, files))
        context = context_of[numbered]
        self.slots = [(of_kind, kind_of[numbered], 0), (of_context, context, 1), (of_context, context, 2),
                      (of_file, np.concatenate(levels), 0)]

    def _table(self, rows: Iterable[tuple[str, ...]]) -> np.ndarray:
        """Numbers of the features of every row; 0 fills up short rows."""
        numbered = [[self.names[name] for name in row] for row in rows]
        width = max(map(len, numbered))
        return np.array([row + [0] * (width - len(row)) for row in numbered], np.int32).reshape(-1, width)


def learn_part(texts: Iterable[str | None]) -> SecretField:
    """Learn a field from every token of some texts: gradient steps on the conditional
    log-likelihood of their tags, each weight at a rate of its own (Adagrad), until a pass over
    the texts improves it by less than ``TOLERANCE`` per token."""
    known, field = TrainingTexts(texts), SecretField()
    size = len(known.names)
    weights, squares, move_squares = np.zeros((size, 3)), np.full((size, 3), 1e-8), np.full((3, 3), 1e-8)
    counts = np.bincount(known.tags[~known.empty], minlength=3) + 1
    weights[known.names["any"]] = np.log(counts / counts.sum())

    def step(start: int, end: int) -> float:
        """One gradient step on some places; how likely their tags were before it, as a logarithm."""
        tags, emissions = known.tags[start:end], np.zeros((end - start, 3))
        for table, rows, later in known.slots:
            emissions[later:] += weights[table].sum(axis=1)[rows[start:end - later]]
        emissions[known.empty[start:end]] = BETWEEN
        moves = field.transitions()
        ahead, after, following = both_ways(emissions, moves, np.add)
        ahead /= (ahead * after).sum(axis=1, keepdims=True)
        likely = ahead * after
        change = np.eye(3)[tags] - likely
        gradient = -PENALTY * weights
        for table, rows, later in known.slots:
            by_row = spread(change[later:], rows[start:end - later], len(table))
            gradient += spread(by_row.repeat(table.shape[1], axis=0), table.ravel(), size)
        gradient[0] = 0
        squares[:] += gradient ** 2
        weights[:] += RATE * gradient / np.sqrt(squares)
        seen = np.bincount(3 * tags[:-1] + tags[1:], minlength=9).reshape(3, 3)
        gradient = seen - np.exp(moves) * (ahead[:-1].T @ following[:-1]) - PENALTY * field.moves
        move_squares[:] += gradient ** 2
        field.moves += RATE * gradient / np.sqrt(move_squares)
        return np.log(np.maximum(likely[np.arange(len(tags)), tags], 1e-300)).sum()

    before = -np.inf
    for _ in range(EPOCHS):
        reached = sum(step(start, end + 2) for start, end in zip(known.cuts, known.cuts[1:]))
        if 0 <= reached - before < TOLERANCE * len(known.tags):
            break
        before = reached
    field.weights.update((name, weights[number]) for name, number in known.names.items() if name)
    return field


def fit_field(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> SecretField:
    """Learn a field from at most ``documents`` documents (see the module's description).

    Without any secret in them, it tags nothing."""
    chosen = (docs.select("doc_id").dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    schema = pa.schema({"name": pa.string(), "weights": pa.list_(pa.float64())})

    def learn(batches):
        texts = (text for rows in python_rows(batches) for _, text in rows)
        for first in texts:  # a part without documents has no say
            part = learn_part(chain([first], texts))
            yield record_batch([(None, part.moves.ravel()), *part.weights.items()], schema)

    learned = (sample.repartition(PARTS, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(learn, "name string, weights array<double>").collect())
    field, parts = SecretField(), sum(row.name is None for row in learned)
    for name, weights in learned:
        if name is None:
            field.moves += np.reshape(weights, (3, 3)) / parts
        else:
            field.weights[name] = field.weights[name] + np.array(weights) / parts
    return field


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced, overlapping ones by one mark."""
    pieces, at = [], 0
    for _, start, end in spans:
        if start >= at:
            pieces += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


class FeatureSums(dict):
    """The summed weights of features that come together."""

    def __init__(self, field: SecretField):
        self.field = field

    def __missing__(self, names: tuple[str, ...]) -> list[float]:
        self[names] = self.field.emissions([names])[0].tolist()
        return self[names]


class Tagger(dict):
    """Tags every token of whole texts by a field. Holds a number for every token met, and its
    scores for itself and for the tokens after it."""

    def __init__(self, field: SecretField):
        self.field = field
        self.sums = FeatureSums(field)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.scores = array("d", [*BETWEEN, 0, 0, 0])  # of the places between texts

    def __missing__(self, marked: str) -> int:
        for names in (token_features(marked), context_features(marked)):
            self.scores.extend(self.sums[tuple(name for name in names if name in self.field.weights)])
        self[marked] = len(self) + 1
        return self[marked]

    def secret_tokens(self, texts: Sequence[str]) -> list[list[tuple[int, int]]]:
        """Start and end of the tokens of each text that belong to a secret."""
        found, waiting, size = [], [], 0
        for text in texts:
            tokens = _token.findall(text)
            waiting.append((text, np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))))
            size += len(tokens)
            if size >= TOKENS_AT_ONCE:
                found += self._decoded(waiting)
                waiting, size = [], 0
        return found + self._decoded(waiting)

    def _decoded(self, numbered: list[tuple[str, np.ndarray]]) -> list[list[tuple[int, int]]]:
        gap, scores = np.zeros(2, np.int32), np.frombuffer(self.scores).reshape(-1, 6)
        tokens = np.concatenate([gap, *(part for _, numbers in numbered for part in (numbers, gap))])
        emissions = scores[tokens, :3]
        for later in (1, 2):
            emissions[later:] += scores[tokens[:-later], 3:]
        starts = np.cumsum([2, *(len(numbers) + 2 for _, numbers in numbered)])
        for start, (text, numbers) in zip(starts, numbered):
            emissions[start:start + len(numbers)] += self.field.emissions([file_features(text)])
        secret = self.field.best_tags(emissions) > 0
        del scores
        if len(self) > REMEMBERED_TOKENS:
            self.forget()
        found = []
        for start, (text, numbers) in zip(starts, numbered):
            tagged = np.flatnonzero(secret[start:start + len(numbers)])
            spans = token_spans(text) if len(tagged) else []
            found.append([spans[place] for place in tagged])
        return found


def scan_texts(texts: Sequence[str | None], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of the secrets of whole texts, in code points, by start and kind."""
    texts, scanned = [text or "" for text in texts], []
    for text, tokens in zip(texts, tagger.secret_tokens(texts)):
        found = [(kind, start, end) for kind, start, end, _ in pattern_spans(text)]
        known = Covered((start, end) for _, start, end in found)
        # A span per token: a neighbour that a pattern found does not hide the others.
        found += [("learned", *token) for token in tokens if not known.touches(*token)]
        scanned.append(sorted(found, key=lambda span: (span[1], KINDS.index(span[0]))))
    return scanned


def find_secrets(text: str | None, field: SecretField) -> list[tuple[str, int, int]]:
    """``scan_texts`` of one text."""
    return scan_texts([text], Tagger(field))[0]


def scan_secrets(docs: DataFrame, field: SecretField,
                 carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``spans`` (kind, start, end) and ``masked`` for every whole ``text``, beside the
    ``carry`` columns.

    Kinds are ``assign`` (a keyword with its value), ``access`` (a key id), ``hex`` (a long
    hexadecimal number) and ``learned`` (found by the field alone, outside the others).
    ``masked`` is the text with every secret replaced by ``[secret]``. NULL and empty texts
    have no spans and stay as they are; repeated rows get a row each.
    """
    weights, moves = dict(field.weights), field.moves

    def prepare():
        trained = SecretField()
        trained.weights.update(weights)
        trained.moves = moves

        tagger = Tagger(trained)

        def scan(texts):
            return [([dict(zip(("kind", "start", "end"), span)) for span in spans], mask(text, spans))
                    for text, spans in zip(texts, scan_texts(texts, tagger))]

        return scan

    return map_row_lists(docs, ["text"], f"spans array<{SPAN}>, masked string", prepare, carry)
