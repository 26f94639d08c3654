"""Find and mask personal data: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what has a fixed form. A linear-chain conditional random field finds what
doesn't, such as phone numbers without a country code: it labels words by their shape and
their neighbours' shapes, and is trained here from a small table of labelled lines. Only
words near a digit or an ``@`` can be personal data of these kinds, so only those are
labelled, many runs at a time.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import edited, in_parts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# A number can only start where no digit precedes it, which keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile("[0-9]")
_MARKED = re.compile("[0-9@]")
_WORD = re.compile(r"\S+")


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in text.split(".")))


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """What has a fixed form, by kind and then place; ends are exclusive."""
    found = _emails(text)
    if _DIGITS.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def labelled_lines(n: int = 600, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Training lines, made up by a rule: filler words around one labelled or harmless number."""
    draw = random.Random(seed)
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    word = lambda: "".join(draw.choice(("ta", "re", "on", "li", "es", "mo", "der", "ing", "qu", "é")) for _ in range(draw.randint(1, 4)))

    def card(gap: str) -> str:
        digits = next(d for d in iter(lambda: draw.choice("3456") + number(15), "") if passes_luhn(d))
        return gap.join(digits[i : i + 4] for i in range(0, 16, 4))

    personal = {
        "email": [lambda: f"{word()}.{number(2)}@{word()}{number(1)}.example.com", lambda: f"{word()}@{word()}.example.org", lambda: f"{word()}_{word()}@example.net"],
        "ip": [lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4))],
        "card": [lambda: card(""), lambda: card(" "), lambda: card("-")],
        "phone": [lambda: f"+{draw.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"+{number(2)} {number(3)} {number(6)}"],
    }
    harmless = [
        lambda: number(draw.randint(1, 12)), lambda: next(d for d in iter(lambda: number(16), "") if not passes_luhn(d)), lambda: f"{number(1)}.{number(1)}", lambda: f"{number(1)}.{number(2)}.{number(1)}",
        lambda: f"20{number(2)}-0{draw.randint(1, 9)}-1{number(1)}", lambda: f"{draw.randint(10, 23)}:{draw.randint(10, 59)}", lambda: f"${number(3)}.{number(2)}", lambda: f"{number(3)}-{number(3)}",
        lambda: f"{number(4)}-{number(4)}", lambda: f"({number(4)})", lambda: f'token = "{draw.getrandbits(160):040x}"', lambda: f"@{word()}", lambda: f"{word()}{number(2)}", lambda: f"{number(4)}, {number(4)}", lambda: f"{number(2)} {number(3)} {number(3)}",
    ]
    lines = []
    for i in range(n):
        kind = KINDS[i // 2 % len(KINDS)] if i % 2 else None
        value = draw.choice(personal[kind] if kind else harmless)()
        before = " ".join(word() for _ in range(draw.randint(0, 3)))
        text = f"{before} {value}".strip()
        end = len(text)
        text += draw.choice(("", ".", ",", "")) + "".join(f" {word()}" for _ in range(draw.randint(0, 3)))
        lines.append((text, [(kind, end - len(value), end)] if kind else []))
    return lines


_WEIGHTS = 1 << 13
#: Words that are labelled side by side, which bounds memory; a longer run is labelled alone.
_WORDS_AT_ONCE = 1 << 18
_EDGE = ".,;:!?\"'()[]{}<>*#$%&|"


def _shape(word: str) -> str:
    """Letters as one a or A, digits as 0; digit runs keep their length up to 6."""
    return _usual_shape(word) if len(word) <= 64 else _usual_shape.__wrapped__(word)  # long words are rare and not worth remembering


@lru_cache(1 << 16)
def _usual_shape(word: str) -> str:
    shape = re.sub("[A-Z]", "A", re.sub(r"[^\W\d_A-Z]+", "a", word))
    shape = re.sub("0{7,}", "0000000", re.sub("[0-9]", "0", re.sub("A+", "A", shape)))
    return shape + "!" * (len(word) <= 19 and word.strip(_EDGE).isascii() and word.strip(_EDGE).isdigit() and _is_card(word))


@lru_cache(1 << 16)
def _features(before: str, word: str, after: str) -> tuple[int, ...]:
    """Places in the weight table for a word's shape, its neighbours' and their pairs."""
    bare = word.strip(_EDGE)
    names = (f"w{word}", f"b{bare}", f"p{before}", f"n{after}", f"pw{before} {bare}", f"wn{bare} {after}", f"d{min(word.count('0'), 12)}", f"@{'@' in word}{'.' in bare}")
    return tuple(crc32(n.encode("utf-8", "replace")) % _WEIGHTS for n in names)


class WordLabeller:
    """A linear-chain conditional random field over word shapes."""

    states = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))

    def __init__(self) -> None:
        self.weights = np.zeros((_WEIGHTS, len(self.states)))
        self.moves = np.array([[-20.0 if b[0] == "I" and a[1:] != b[1:] else 0.0 for b in self.states] for a in self.states])
        self.starts = np.array([-20.0 if s[0] == "I" else 0.0 for s in self.states])

    @staticmethod
    def _places(words: list[str]) -> np.ndarray:
        shapes = ["^", *map(_shape, words), "$"]
        return np.array([_features(*x) for x in zip(shapes, shapes[1:], shapes[2:])])

    def train(self, lines: list[tuple[str, list[Span]]], rounds: int = 120, rate: float = 0.5) -> WordLabeller:
        """Climb the likelihood of the labels, all lines of one length at a time."""
        groups = defaultdict(list)
        for text, spans in lines:
            words, states = [], []
            for m in _WORD.finditer(text):
                inside = next(((k, a) for k, a, b in spans if m.start() < b and m.end() > a), None)
                words.append(m[0])
                states.append(self.states.index(f"{'B' if m.start() <= inside[1] else 'I'}-{inside[0]}") if inside else 0)
            groups[len(words)].append((self._places(words), states))
        groups = [(np.array([p for p, _ in g]), np.array([s for _, s in g])) for n, g in groups.items() if n]
        tables = [self.weights, self.moves, self.starts]
        seen = [np.full_like(t, 1e-6) for t in tables]
        blocked = self.moves < -10, self.starts < -10
        for _ in range(rounds):
            steps = [-1e-3 * self.weights, np.zeros_like(self.moves), np.zeros_like(self.starts)]
            for places, states in groups:
                self._gradient(places, states, steps)
            steps[1][blocked[0]] = steps[2][blocked[1]] = 0
            for table, step, total in zip(tables, steps, seen):
                total += step**2
                table += rate * step / np.sqrt(total)
        return self

    def _gradient(self, places: np.ndarray, states: np.ndarray, steps: list[np.ndarray]) -> None:
        """Add what the labels show minus what the model expects (forward-backward)."""
        n, length = states.shape
        k = len(self.states)
        scores = self.weights[places].sum(axis=2)
        ahead, back = np.empty((length, n, k)), np.zeros((length, n, k))
        ahead[0] = self.starts + scores[:, 0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.moves, axis=1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + back[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        chances = np.exp(ahead + back - total[None, :, None])
        rows = np.arange(n)
        for t in range(length):
            off = -chances[t]
            off[rows, states[:, t]] += 1
            np.add.at(steps[0], places[:, t], off[:, None, :])
            if t == 0:
                steps[2] += off.sum(axis=0)
            else:
                pair = ahead[t - 1][:, :, None] + self.moves + (scores[:, t] + back[t])[:, None, :] - total[:, None, None]
                steps[1] -= np.exp(pair).sum(axis=0)
                np.add.at(steps[1], (states[:, t - 1], states[:, t]), 1)

    def label(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest states of each run of words (Viterbi), many runs side by side.

        The longest come first, so those that go on at any word are the first ones.
        """
        found: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        order = sorted((i for i, words in enumerate(runs) if words), key=lambda i: -len(runs[i]))
        at = 0
        while at < len(order):
            some = order[at : at + max(1, _WORDS_AT_ONCE // len(runs[order[at]]))]
            at += len(some)
            lengths = np.array([len(runs[i]) for i in some])
            first = np.cumsum(lengths) - lengths
            going = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
            scores = sum(self.weights[p] for p in np.concatenate([self._places(runs[i]) for i in some]).T)
            came = np.zeros(scores.shape, np.int8)
            best = self.starts + scores[first]
            for t, n in enumerate(going[1:], 1):
                paths = best[:n, :, None] + self.moves
                came[first[:n] + t] = paths.argmax(axis=1)
                best[:n] = paths.max(axis=1) + scores[first[:n] + t]
            states, last = np.empty(len(scores), int), best.argmax(axis=1)
            for t, n in reversed([*enumerate(going)]):
                states[first[:n] + t] = last[:n]
                last[:n] = came[first[:n] + t, last[:n]]
            for i, a, n in zip(some, first.tolist(), lengths.tolist()):
                found[i] = states[a : a + n]
        return found


#: Words around a digit or ``@`` that are labelled with it.
_AROUND = 2


def _runs(text: str) -> list[list[re.Match]]:
    """Runs of words near a digit or ``@``, each within a line."""
    runs: list[list[re.Match]] = []
    start = 0
    while start < len(text):
        marked = _MARKED.search(text, start)
        if not marked:
            break
        a = text.rfind("\n", 0, marked.start()) + 1
        b = text.find("\n", marked.start())
        start = len(text) if b < 0 else b + 1
        words = [*_WORD.finditer(text, a, start)]
        near = np.convolve([bool(_MARKED.search(w[0])) for w in words], np.ones(2 * _AROUND + 1), "full")[_AROUND : _AROUND + len(words)] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, near, False]))
        runs += [words[y:z] for y, z in edges.reshape(-1, 2).tolist()]
    return runs


def _valid(kind: str, text: str) -> bool:
    """What the field finds must at least have the right characters."""
    digits = len(_digits(text))
    return {"email": "@" in text[1:-1], "ip": text.count(".") == 3 and digits >= 4 and _is_ip(text) if re.fullmatch(r"[0-9.]+", text) else False, "card": _is_card(text), "phone": 9 <= digits <= 15 and not re.search(r"[^\x20().0-9+/-]", text)}[kind]


def find_all(texts: list[str], labeller: WordLabeller) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of fixed form, and those that the labeller adds outside them."""
    base = [pattern_spans(t) for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) for run in _runs(t)]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, run), states in zip(runs, labeller.label([[w[0] for w in run] for _, run in runs])):
        if not states.any():
            continue
        names = [labeller.states[s] for s in states] + ["O"]
        at = 0
        while at < len(run):
            end = at + 1
            if names[at] != "O":
                while names[end][0] == "I":
                    end += 1
                a, b = run[at].start(), run[end - 1].end()
                while a < b and texts[i][a] in _EDGE.replace("(", ""):
                    a += 1
                while a < b and texts[i][b - 1] in _EDGE:
                    b -= 1
                kind = names[at][2:]
                if a < b and _valid(kind, texts[i][a:b]) and all(b <= x or a >= y for _, x, y in base[i]):
                    added[i].append((kind, a, b))
            at = end
    return [*zip(base, added)]


def find_personal_data(docs: DataFrame, text_col: str = "text", lines: list[tuple[str, list[Span]]] | None = None) -> DataFrame:
    """``row`` (all columns of the document) and its ``spans``, ordered by kind and place.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``fixed``,
    which tells patterns' finds from the labeller's. Spans of the labeller lie outside the
    others. Null and empty texts have none. ``lines`` replaces the training table.
    """
    labeller = docs.sparkSession.sparkContext.broadcast(WordLabeller().train(labelled_lines() if lines is None else lines))
    kind = "array<struct<kind: string, start: int, end: int, fixed: boolean>>"

    def spans(batches):
        for part in in_parts(batches):
            found = [
                [dict(kind=k, start=a, end=b, fixed=fixed) for k, a, b, fixed in sorted([(*s, True) for s in base] + [(*s, False) for s in more], key=lambda s: (KINDS.index(s[0]), s[1]))]
                for base, more in find_all([t or "" for t in part.column(0).field(text_col).to_pylist()], labeller.value)
            ]
            yield pa.record_batch([part.column(0), pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])))], ["row", "spans"])

    given = docs.select(F.struct("*").alias("row"))
    return given.mapInArrow(spans, given.select("row", F.expr(f"cast(null as {kind})").alias("spans")).schema)


def _masked(text: str, spans: list[dict]) -> str:
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind'].upper()}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, with each piece of personal data replaced by its kind, such as ``<EMAIL>``."""
    return edited(find_personal_data(docs, text_col), text_col, "spans", _masked)
