"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the regular forms.  A linear-chain conditional random field over
word shapes finds others, such as phone numbers without a country code or card
numbers with unusual separators.  It is trained on the labelled lines below and
decodes runs of neighbouring words that hold a digit or an at sign; all other
words are never part of a find, but their shapes count as context.  A find of the field
must pass the same checks of digits as the patterns' and must not overlap theirs.

Positions count characters.  A null text has no finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Invented lines with their personal data marked as [kind:text].
LABELLED = """\
call me on [phone:(201) 555-0147] after six
phone [phone:555-013-2214] or write
tel. [phone:020 7946 0958] in the mornings
my number is [phone:07700 900 482], thanks
fax [phone:0044 20 7946 0321] please
reach us at [phone:415.555.0188] today
ring [phone:(312)555-0103] and ask
office: [phone:1-800-555-0199]
write to [email:ann@localhost] about it
mail [email:jörg@example.org] for details
ask [email:<sales@example.com>] first
contact [email:o'neil@example.net] soon
paid with [card:4111.1111.1111.1111] on friday
card [card:5500/0000/0000/0004] expired
charge [card:4012_8888_8888_1881] again
number [card:3400-000000-00009] was used
host [ip:192.168.0.12:8080] is down
see [ip:10.0.0.7/24] in the log
from [ip:203.0.113.9:443] to the server
version 2.0 came out in 2019
licensed under version 4.0 of 2007-01-01
the meeting is at 10:30 on 12/05/2021
it costs 1,299.00 or 15 % less
token = 9f86d081884c7d659a2feaa0c55ad015
key AKIA4EXAMPLE7KEY2 was revoked
order 20394 of 7 items and 12 parts
in 1998 there were 3 of 45 left
section 3.2.1 and table 4 on page 118
between 1914-1918 and 1939-1945
born 1984-02-29 in room 12b
about 1 000 000 people and 25 towns
isbn 978-3-16-148410-0 second edition
scores of 21-19 and 15-21
follow @someone or see @ 5
"""


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in number[-2::-2]]
    return (sum(doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """The checks beyond a pattern."""
    number = digits(text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(number) <= 19 and luhn(number)
    return kind == "email" or 9 <= len(number) <= 15


def pattern_finds(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find; kinds count from 0 in their order."""
    out = []
    for kind, name in enumerate(KINDS):
        if ("@" if name == "email" else "+" if name == "phone" else "") in text:
            out += [(kind, *m.span()) for m in PATTERNS[name].finditer(text) if holds(name, m[0])]
    return out


_WORD = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
_SHAPE = [(re.compile(p), r) for p, r in ((r"[0-9]+", "9"), (r"[^\W\d_]+", "a"), (r"(.)\1+", r"\1"))]


def shape(word: str) -> str:
    """Letters and digits as one sign a run, with other signs as they are; long shapes end in an ellipsis."""
    for pattern, sign in _SHAPE:
        word = pattern.sub(sign, word[:64])
    return word if len(word) <= 12 else word[:11] + "…"


def _features(words: list[str]) -> list[list[str]]:
    shapes = ["^", *(shape(w) for w in words), "$"]
    sizes = [str(min(len(digits(w[:64])), 20)) for w in words]
    near = ["^", *sizes, "$"]
    return [
        [f"s{shapes[i]}", f"n{near[i]}", f"sn{shapes[i]} {near[i]}", f"b{shapes[i - 1]}", f"a{shapes[i + 1]}", f"bn{near[i - 1]} {near[i]}", f"an{near[i]} {near[i + 1]}"]
        for i in range(1, len(words) + 1)
    ]


@dataclass(frozen=True)
class Field:
    """Weights of a linear-chain conditional random field: 0 is no find, then the kinds."""

    index: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        last = len(self.weights) - 1
        return np.stack([self.weights[[self.index.get(f, last) for f in token]].sum(axis=0) for token in features])

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi: the likeliest labels of each run of token scores, for runs of like length together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(runs)
        groups: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            groups.setdefault(len(run).bit_length(), []).append(i)
        for members in groups.values():
            lengths = np.array([len(runs[i]) for i in members])
            held = np.zeros((len(members), lengths.max(), self.steps.shape[0]))
            for row, i in enumerate(members):
                held[row, : len(runs[i])] = runs[i]
            back = np.zeros(held.shape, np.int64)
            best = held[:, 0]
            for t in range(1, held.shape[1]):
                ways = best[:, :, None] + self.steps
                back[:, t] = ways.argmax(axis=1)
                # A run that has ended keeps its scores.
                best = np.where((t < lengths)[:, None], ways.max(axis=1) + held[:, t], best)
            label = best.argmax(axis=1)
            path = np.zeros(held.shape[:2], np.int64)
            for t in range(held.shape[1] - 1, -1, -1):
                live = t < lengths
                path[live, t] = label[live]
                label = np.where(live, back[np.arange(len(members)), t, label], label)
            for row, i in enumerate(members):
                out[i] = path[row, : lengths[row]]
        return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _runs(text: str) -> Iterator[tuple[list[re.Match], list[str]]]:
    """Runs of words with a digit or at sign, each with its words and one more on either side ("" at an end)."""
    words = list(_WORD.finditer(text))
    marked = np.array([bool(_MARKED.search(w[0])) for w in words], bool)
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False]))
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        yield words[a:b], [words[i][0] if 0 <= i < len(words) else "" for i in range(a - 1, b + 1)]


def train(labelled: str, rounds: int = 300, rate: float = 0.1, ridge: float = 0.02) -> Field:
    """Maximise the likelihood of the marked lines by gradient steps."""
    examples, index = [], {}
    for line in labelled.splitlines():
        spans, text = [], ""
        for plain, kind, value in re.findall(r"([^\[]*)(?:\[(\w+):([^\]]*)\])?", line):
            text += plain
            if kind:
                spans.append((KINDS.index(kind) + 1, len(text), len(text) + len(value)))
                text += value
        for run, around in _runs(text):
            labels = [next((k for k, a, b in spans if a < w.end() and w.start() < b), 0) for w in run]
            features = _features(around)[1:-1]
            examples.append(([[index.setdefault(f, len(index)) for f in token] for token in features], labels))
    size = len(KINDS) + 1
    weights, steps = np.zeros((len(index) + 1, size)), np.zeros((size, size))
    moments = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        slopes = [-ridge * weights, -ridge * steps]
        for features, labels in examples:
            held = np.stack([weights[f].sum(axis=0) for f in features])
            ahead, behind = [held[0]], [np.zeros(size)]
            for t in range(1, len(held)):
                ahead.append(_logsum(ahead[-1][:, None] + steps, 0) + held[t])
                behind.append(_logsum(steps + (behind[-1] + held[-t])[None, :], 1))
            behind.reverse()
            total = _logsum(ahead[-1], 0)
            for t, token in enumerate(features):
                slope = -np.exp(ahead[t] + behind[t] - total)
                slope[labels[t]] += 1
                for f in token:
                    slopes[0][f] += slope
                if t:
                    slopes[1] -= np.exp(ahead[t - 1][:, None] + steps + (held[t] + behind[t])[None, :] - total)
                    slopes[1][labels[t - 1], labels[t]] += 1
        for value, slope, moment in zip((weights, steps), slopes, moments, strict=True):
            moment += slope**2
            value += rate * slope / np.sqrt(moment + 1e-8)
    return Field(index, weights, steps)


@lru_cache(maxsize=1)
def default_field() -> Field:
    return train(LABELLED)


def field_finds(texts: list[str], field: Field) -> list[list[tuple[int, int, int]]]:
    """What the field finds in each text and what passes the checks, as (kind, start, end)."""
    runs, scores, owners = [], [], []
    for i, text in enumerate(texts):
        if _MARKED.search(text):
            for run, around in _runs(text):
                runs.append(run)
                scores.append(field.scores(_features(around)[1:-1]))
                owners.append((i, text))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for run, labels, (i, text) in zip(runs, field.decode(scores), owners, strict=True):
        edges = np.r_[0, np.flatnonzero(np.diff(labels)) + 1, len(labels)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if labels[a]:
                start, end = run[a].start(), run[b - 1].end()
                while start < end and text[start] in "\"'<[{,;:":
                    start += 1
                while start < end and text[end - 1] in "\"'>]}.,;:!?":
                    end -= 1
                kind = int(labels[a]) - 1
                found = re.split(r"[:/]", text[start:end])[0] if KINDS[kind] == "ip" else text[start:end]
                if _plausible(KINDS[kind], found):
                    out[i].append((kind, start, start + len(found)))
    return out


def _plausible(kind: str, text: str) -> bool:
    if kind == "email":
        return re.fullmatch(r"[^\s@]+@[^\s@]*[^\W_]", text) is not None
    if kind == "ip":
        return re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) is not None and holds(kind, text)
    return re.search(r"[^\W\d_]", text) is None and holds(kind, text)


def find(texts: list[str], field: Field) -> tuple[list[list[tuple[int, int, int]]], list[list[tuple[int, int, int]]]]:
    """(pattern finds, all finds) of each text, by kind and then position."""
    base = [pattern_finds(t) if _MARKED.search(t) else [] for t in texts]
    every = []
    for own, more in zip(base, field_finds(texts, field), strict=True):
        taken = np.array(sorted((a, b) for _, a, b in own), np.int64).reshape(-1, 2)
        ends = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
        # The pattern finds that start before a find's end must all end before its start.
        free = [f for f in more if not (n := int(np.searchsorted(taken[:, 0], f[2]))) or ends[n - 1] <= f[1]]
        every.append(sorted([*own, *free]))
    return base, every


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds in every whole text: (id, base, spans), arrays of (kind, start, end) in order of kind and start.

    ``base`` holds what the patterns find, ``spans`` that and what the field adds.
    """
    field = default_field()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = find([t or "" for t in batch["text"]], field)
            named = [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in side] for side in both]
            yield pd.DataFrame({"id": batch["id"], "base": named[0], "spans": named[1]})

    span = "array<struct<kind: string, start: long, end: long>>"
    return source.mapInPandas(found, f"id {source.schema['id'].dataType.simpleString()}, base {span}, spans {span}")
