"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find what is written by the rules.  A conditional random field over
the shapes of words adds what is not, such as phone numbers without a country
code or two card numbers in a row.  It is trained on a small table of labelled
lines.  Whatever it finds must pass the same check of its kind, a card number
its check digit for example, and what the patterns found always stays.

All these kinds are made of words with a digit or an ``@``.  Runs of such words
are the chains that the field labels; other words only serve as context.
"""

from __future__ import annotations

import ipaddress
import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplane.llm.sequence_field import SequenceField
from shoplane.llm.text_arrays import text_slices, words

KINDS = ("email", "ip", "card", "phone")

#: A match can only begin where a run of digits does, so long runs are read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

FEATURE_BITS = 12
#: Punctuation around a word that belongs to the sentence.
LEADING, TRAILING = "\"'#$%&*,.:;<=>?!^_`{|}~[]\\/-", "\"'#$%&*,.:;<=>?!^_`{|}~[]\\/-("


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_check_digit(digits: str) -> bool:
    """The Luhn test of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether text of the right form can be what it seems to be."""
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in text.split("."))
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_check_digit(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def find_by_pattern(text: str) -> Iterator[Span]:
    """Leftmost matches of each kind that do not overlap; those that fail their check are dropped."""
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        if start < match.start():
            last = match.end()
            yield Span("email", start, last)
    for kind, pattern in PATTERNS.items():
        yield from (Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0]))


def core(word: str) -> tuple[int, int]:
    """Where the word lies within the punctuation around it."""
    start = len(word) - len(word.lstrip(LEADING))
    return start, max(start, len(word.rstrip(TRAILING)))


@lru_cache(maxsize=1 << 16)
def shapes(word: str) -> tuple[str, str, str, str]:
    """The word with letters as ``a`` and digits as ``9``; with runs as one sign; with runs of both as one; and how many digits it has."""
    start, end = core(word)
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", word[start : min(end, start + 64)]))
    return shape[:24], re.sub("9+", "9", shape)[:24], re.sub("[a9]+", "x", shape)[:24], str(min(shape.count("9"), 20))


@lru_cache(maxsize=1 << 16)
def features(before: str, word: str, after: str) -> tuple[int, ...]:
    """Numbers of the features of a word between two others."""
    own, left, right = shapes(word), shapes(before), shapes(after)
    found = [*own, left[0], right[0], left[1] + "<" + own[1], own[1] + ">" + right[1], left[3] + "<" + own[3], own[3] + ">" + right[3], before[core(before)[1] :][:1], ""]
    return tuple(zlib.crc32(f"{i} {f}".encode()) >> (32 - FEATURE_BITS) for i, f in enumerate(found))


class Words(NamedTuple):
    """The words with a digit or an ``@`` of some texts, with their context."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chains: np.ndarray


def marked_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Places are counted in characters from the start of each text; ``chains`` holds the lengths of runs."""
    begins, ends, first = words(data, offsets)
    marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
    chosen = np.flatnonzero(marks[ends] > marks[begins])
    owner = np.searchsorted(first, chosen, "right") - 1

    def word(i: int, text: int) -> str:
        return bytes(data[begins[i] : ends[i]]).decode() if first[text] <= i < first[text + 1] else ""

    found = [(word(i - 1, t), word(i, t), word(i + 1, t)) for i, t in zip(chosen.tolist(), owner.tolist(), strict=True)]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    cores = np.array([core(w) for _, w, _ in found], int).reshape(-1, 2)
    start = characters[begins[chosen]] - characters[offsets[owner]]
    new = np.flatnonzero(np.diff(chosen, prepend=-2) + np.diff(owner, prepend=-1) != 1)
    units = np.array([features(*f) for f in found], int).reshape(len(found), len(features("", "", "")))
    return Words(owner, start + cores[:, 0], start + cores[:, 1], units, np.diff(np.append(new, len(chosen))))


def text_arrays(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends."""
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in encoded], dtype=int)])


def fit_tagger(examples: Iterable[tuple[str, list[Span]]]) -> SequenceField:
    """Train on labelled lines: texts with the spans of personal data in them.

    Label 0 is none; each kind has one label for its first word and one for the others.
    """
    texts, spans = zip(*examples, strict=True)
    found = marked_words(*text_arrays(list(texts)))
    labels = np.zeros(len(found.text), int)
    for i, (text, start) in enumerate(zip(found.text.tolist(), found.start.tolist(), strict=True)):
        for kind, a, b in spans[text]:
            if a <= start < b:
                labels[i] = 2 * KINDS.index(kind) + (1 if a == start else 2)
    return SequenceField(1 << FEATURE_BITS, 2 * len(KINDS) + 1).fit(found.features, found.chains, labels)


def _card(rng: random.Random) -> str:
    start = "4" + "".join(rng.choices("0123456789", k=14))
    return next(start + d for d in "0123456789" if passes_check_digit(start + d))


def labelled_lines(n: int = 2000, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """A small table of labelled lines, made up by a rule: personal data in several spellings, and other numbers."""
    rng = random.Random(seed)
    spellings = {
        "phone": ["+1 (###) 555-####", "(###) 555-####", "###-555-####", "###.555.####", "### 555 ####", "1-###-555-####", "+## ## #### ####", "00## ## #### ####"],
        "ip": ["{b}.{b}.{b}.{b}", "2001:db8::{x}", "2001:db8:{x}::{x}", "2001:db8:{x}::{x}:{x}", "2001:db8:{x}:{x}:{x}:{x}:{x}:{x}"],
        "email": ["{w}.##@mail#.example.com", "{w}@example.org", "{w}@{w}", "{w}-{w}@example.co.uk", "{w}#@host#"],
        "card": ["{c}", "{g}", "{d}"],
        None: ["####", "#", "##", "##%", "$##.##", "#,###.##", "20##-0#-1#", "1#:0#", "v#.#.#", "#.#", "#####", "########", "{x}{x}{x}{x}{x}{x}{x}{x}", "(19##)", "19##-20##", "#/#", "no. #####", "### ###", "# ## ###", "@{w}", "#th", "978-#-##-######-#"],
    }

    def word() -> str:
        return "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9)))

    def spelled(form: str) -> str:
        number = _card(rng)
        groups = [number[i : i + 4] for i in range(0, 16, 4)]
        form = form.replace("{c}", number).replace("{g}", " ".join(groups)).replace("{d}", "-".join(groups))
        for mark, make in {"{b}": lambda: str(rng.randrange(256)), "{x}": lambda: f"{rng.randrange(16, 65536):x}", "{w}": word, "#": lambda: str(rng.randrange(10))}.items():
            while mark in form:
                form = form.replace(mark, make(), 1)
        return form

    lines = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(rng.randint(1, 4)):
            kind = rng.choice([*KINDS, None, None])
            text += " ".join(word() for _ in range(rng.choice([0, 1, 2]))) + " "
            for _ in range(rng.choice([1, 1, 1, 2])):
                found = spelled(rng.choice(spellings[kind]))
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(found)))
                text += found + rng.choice(["", "", "", ",", ".", "!!", "###", ";"]) + " "
        lines.append((text + word(), spans))
    return lines


def _could_be(kind: str, text: str) -> bool:
    """The check of what the field found: it must also hold for spellings that no pattern knows."""
    if kind == "email":
        name, _, host = text.partition("@")
        return bool(name and host) and "@" not in host
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(text))
        except ValueError:
            return False
    return not re.search("[A-Za-z]", text) and is_valid(kind, text)


def find_personal_data(df: DataFrame, tagger: SequenceField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` of every row: kind, start, end (in characters) and whether a pattern found it.

    Spans are ordered by kind and start.  What the tagger adds never overlaps
    what a pattern found.  Null and empty texts have no spans; repeated rows and
    null ids are kept.  Other columns are not read.
    """

    def spans_of(text: str, labelled: list[tuple[int, int, int]]) -> list[dict]:
        known = list(find_by_pattern(text))
        taken = sorted((s.start, s.end) for s in known)
        more: list[Span] = []
        for label, start, end in labelled:
            kind = KINDS[(label - 1) // 2]
            if label % 2 == 0 and more and more[-1].kind == kind:
                more[-1] = more[-1]._replace(end=end)
            else:
                more.append(Span(kind, start, end))
        starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

        def free(s: Span) -> bool:
            i = bisect_left(starts, s.end)
            return i == 0 or ends[i - 1] <= s.start

        found = [(s, True) for s in known] + [(s, False) for s in more if _could_be(s.kind, text[s.start : s.end]) and free(s)]
        found.sort(key=lambda f: (KINDS.index(f[0].kind), f[0].start))
        return [{**s._asdict(), "by_pattern": by_pattern} for s, by_pattern in found]

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                found = marked_words(data, offsets)
                labels = tagger.decode(found.features, found.chains) if len(found.text) else np.empty(0, int)
                spans: list[list[dict]] = [[] for _ in range(first, end)]
                bounds = np.searchsorted(found.text, np.arange(len(spans) + 1))
                for i in np.unique(found.text).tolist():
                    at = np.arange(bounds[i], bounds[i + 1])
                    at = at[labels[at] > 0]
                    labelled = zip(labels[at].tolist(), found.start[at].tolist(), found.end[at].tolist(), strict=True)
                    spans[i] = spans_of(bytes(data[offsets[i] : offsets[i + 1]]).decode(), list(labelled))
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(spans, span_type)], ["id", "spans"])

    kind = df.schema[id_col].dataType.simpleString()
    out = df.select(id_col, text_col).mapInArrow(search, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>")
    return out.withColumnRenamed("id", id_col)
