"""Finds and removes passages of test items in training documents.

The items' words form a generalised suffix automaton. A document's words are streamed
through it, which gives at every word the longest stretch of words ending there that
also stands in some item. A stretch of at least ``WINDOW`` words, or a whole item that is
shorter, is a leak.

Words are runs of digits, letters and all characters beyond ASCII, after lower-casing
A-Z. Items are dealt into parts of about ``PART_WORDS`` words, so the automaton that tasks
receive has a bounded size; with more than one part the documents pass each in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewcast.session import reliable_checkpoint

WINDOW = 10
MAX_SHARE = 0.3          # a document with a larger share of leaked words is dropped whole
PART_WORDS = 200_000     # words in an automaton, about
PIECE_WORDS = 20_000     # longer items are cut into overlapping pieces
_ROWS = 500

_WORD_BYTES = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def text_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, in order."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All stretches of words in the given items: ``(item id or None, words)`` each.

    A state stands for stretches that end at the same places of the items; ``size`` is its
    longest one and ``link`` leads to the state of the next shorter ones.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # For every state: the state of its last ``window`` words, and the longest short item it ends with.
        self.last_window, self.short = [-1] * len(self.size), [-1] * len(self.size)
        self.items: dict[int, set[str]] = {}
        for name, words in coded:
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.step[state][word]
                self.short[state] = state
                self.items.setdefault(state, set()).update([name] if name is not None else [])
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            up = self.link[state]
            if self.size[state] >= window:
                self.last_window[state] = state if self.size[up] < window else self.last_window[up]
            if self.short[state] < 0:
                self.short[state] = self.short[up]
        for name, words in coded:
            state = 0
            for i, word in enumerate(words):
                state = self.step[state][word]
                if i + 1 >= window and name is not None:
                    self.items.setdefault(self.last_window[state], set()).add(name)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the stretches of state ``last``; the state reached."""
        if word in self.step[last]:
            there = self.step[last][word]
            return there if self.size[there] == self.size[last] + 1 else self._split(last, word, there)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.step[last][word]
            self.link[new] = there if self.size[there] == self.size[last] + 1 else self._split(last, word, there)
        return new

    def _state(self, size: int, step: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.step.append(step)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, last: int, word: int, there: int) -> int:
        """Give the stretches of ``there`` that are one longer than ``last`` a state of their own."""
        new = self._state(self.size[last] + 1, dict(self.step[there]), self.link[there])
        self.link[there] = new
        while last >= 0 and self.step[last].get(word) == there:
            self.step[last][word] = new
            last = self.link[last]
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Leaked stretches ``(first word, word after the last)`` of a document, and their items."""
        step, link, size, short, window = self.step, self.link, self.size, self.short, self.window
        spans: list[tuple[int, int]] = []
        states: set[int] = set()
        state = length = 0
        for i, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = length = 0
                continue
            while word not in step[state] and state:
                state = link[state]
                length = size[state]
            if word in step[state]:
                state = step[state][word]
                length += 1
            most = length if length >= window else 0
            whole = short[state if length == size[state] else link[state]] if state else -1
            if most:
                states.add(self.last_window[state])
            elif whole >= 0:
                most = size[whole]
            while whole >= 0 and whole not in states:
                states.add(whole)
                whole = short[link[whole]]
            if most:
                first = i + 1 - most
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, set().union(*(self.items.get(s, ()) for s in states))


def _pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """Every item as pieces of bounded length that hold all of its windows: ``item, words, n``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, joined, sizes = [], [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text_words(text)
                for start in range(0, max(1, len(words) - window + 1), PIECE_WORDS) if words else ():
                    piece = words[start:start + PIECE_WORDS + window - 1]
                    names.append(name)
                    joined.append(b" ".join(piece))
                    sizes.append(len(piece))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(joined, pa.binary()),
                                              pa.array(sizes, pa.int64())], ["item", "words", "n"])

    named = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return reliable_checkpoint(named.mapInArrow(cut, "item string, words binary, n long").distinct())


def _marked(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Add ``n_words, spans, items`` to rows with a ``text``; spans count words from 0, ends exclusive."""
    pieces = _pieces(benchmark, window)
    parts = (pieces.agg(F.sum("n")).first()[0] or 0) // PART_WORDS + 1
    rows = rows.selectExpr("*", "0L AS n_words", "CAST(array() AS array<struct<start: int, end: int>>) AS spans",
                           "CAST(array() AS array<string>) AS items")
    kind = StructType(rows.schema.fields)
    for part in range(parts):
        chosen = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words").collect()
        shared = rows.sparkSession.sparkContext.broadcast(
            SuffixAutomaton([(r["item"], bytes(r["words"]).split()) for r in chosen], window))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for whole in batches:
                for batch in (whole.slice(at, _ROWS) for at in range(0, whole.num_rows, _ROWS)):
                    counts, spans, items = [], [], []
                    before = (batch.column(n).to_pylist() for n in ("text", "spans", "items"))
                    for text, old_spans, old_items in zip(*before):
                        words = text_words(text)
                        found, names = automaton.scan(words)
                        if old_spans:
                            found = _merged([*found, *((s["start"], s["end"]) for s in old_spans)])
                        counts.append(len(words))
                        spans.append([{"start": a, "end": b} for a, b in found])
                        items.append(sorted(names.union(old_items)))
                    new = {"n_words": counts, "spans": spans, "items": items}
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                        schema=batch.schema)

        rows = rows.mapInArrow(mark, kind)
        if part + 1 < parts:
            rows = reliable_checkpoint(rows)
    return rows


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def leaked_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where texts of ``docs(doc_id, text)`` repeat items of ``benchmark(item_id, text)``.

    Returns per row ``doc_id, n_words, spans, items``: leaked stretches as
    ``(start, end)`` in words from 0, ends exclusive, and the ids of the items they stem
    from, as strings in order. Null texts have no words. Repeated rows come back as often as
    they came; repeated items count once. Items without an id are found but not
    listed. Other columns are ignored.
    """
    return _marked(docs.select("doc_id", "text"), benchmark, window).drop("text")


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given stretches of words."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data)]
    kept, last = [], 0
    for start, end in spans:
        kept.append(data[last:places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, data[last:]]).decode("utf-8", "surrogatepass")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 max_share: float = MAX_SHARE) -> DataFrame:
    """The rows of ``docs`` without leaked stretches of words; all columns stay.

    A document of which more than ``max_share`` of the words leaked is dropped.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_passages(t, [(s["start"], s["end"]) for s in spans]) if spans else t
                     for t, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    marked = _marked(whole, benchmark, window)
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    left = marked.where(hit <= F.col("n_words") * max_share).select("doc", "text", "spans")
    return left.mapInArrow(cut, StructType(whole.schema.fields)).select(
        *[F.col("text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
