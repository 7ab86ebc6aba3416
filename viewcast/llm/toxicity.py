"""Toxicity scores from a learned lexicon, matched with Levenshtein automata.

The lexicon is learned from labelled documents: whole words, and word beginnings for
inflected terms, that stand almost only in toxic texts. Its words form a trie. A word
of a text is matched by running its Levenshtein automaton over the trie, which finds
all terms within one edit, so misspelled terms count too, with a weight learned from
the same labels. Around each hit a window of words tells quotation from abuse: a hit
between quotation marks next to a word of reporting weighs less, unless someone is
addressed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.llm.shingles import mix, shingle_set
from viewcast.operators.joins import bounded_broadcast
from viewcast.session import reliable_checkpoint

TRAINING_DOCUMENTS = 20_000  # labelled documents the lexicon is learned from, at most
STEM_LENGTHS = range(4, 9)
FUZZY_LENGTH = 5             # shorter terms must match exactly
WINDOW = 8
QUOTED_WEIGHT = 0.3
KNOWN_WORDS = 2_000_000
REPORTING = {"said", "says", "wrote", "writes", "called", "calls", "quote", "quoted", "word", "term", "phrase"}
ADDRESS = {"you", "your", "youre", "u", "ur"}
QUOTES = "\"“”„«»"

_LETTERS = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))


# Typographic punctuation in UTF-8: U+2000 to U+206F, and the signs U+0080 to U+00BF.
_SIGNS = re.compile(rb"\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\xaf]|\xc2[\x80-\xbf]")


def text_words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    data = _SIGNS.sub(b" ", (text or "").lower().encode("utf-8", "replace"))
    return data.translate(_LETTERS).decode("utf-8", "replace").split(" ")


class Lexicon(NamedTuple):
    words: dict[str, float]    # term: chance that a text with it is toxic
    stems: dict[str, float]    # the same for word beginnings
    fuzzy: dict[str, float]    # the same for a misspelled term
    base: float                # the same for a text without any hit


class Matcher:
    """Finds the lexicon's term for a word, if any, and remembers the answers."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.clean: set[str] = set()
        self.hits: dict[str, tuple[str, float]] = {}
        self.trie: dict = {}
        terms = [t for t in lexicon.words if len(t) >= FUZZY_LENGTH]
        for term in terms:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        # With one edit, a word keeps the first or the last half of its term, unless the middle letters are swapped.
        self.swapped = {t[:m - 1] + t[m] + t[m - 1] + t[m + 1:] for t in terms for m in (len(t) // 2,)}
        self.heads = {t[:len(t) // 2] for t in terms}
        self.tails = {t[len(t) // 2:] for t in terms}
        self.head_sizes = {len(x) for x in self.heads}
        self.tail_sizes = {len(x) for x in self.tails}

    def near(self, word: str) -> list[str]:
        """Terms within one edit or swap of neighbours: the word's automaton run over the trie.

        A state holds how far into the word it is, and whether the edit is used; 2 means that
        the second of two swapped letters has been read.
        """
        size, found = len(word), []
        todo = [(self.trie, {(0, 0)})]
        while todo:
            node, states = todo.pop()
            if "" in node and any(e < 2 and size - i + e <= 1 for i, e in states):
                found.append(node[""])
            for c, child in node.items():
                if not c:
                    continue
                after = set()
                for i, e in states:
                    if e == 2:
                        if word[i] == c:
                            after.add((i + 2, 1))
                        continue
                    if not e and i + 1 < size and word[i + 1] == c:
                        after.add((i, 2))
                    if i < size and word[i] == c:
                        after.add((i + 1, e))
                    elif not e:
                        after.add((i, 1))
                        if i < size:
                            after.add((i + 1, 1))
                            if i + 1 < size and word[i + 1] == c:
                                after.add((i + 2, 1))
                    if not e and i < size and word[i] == c:
                        after.add((i, 1))
                if after:
                    todo.append((child, after))
        return found

    def _look_up(self, word: str) -> tuple[str, float] | None:
        lexicon = self.lexicon
        if word in lexicon.words:
            return word, lexicon.words[word]
        for size in STEM_LENGTHS:
            if word[:size] in lexicon.stems:
                return word[:size], lexicon.stems[word[:size]]
        if (word in self.swapped or any(word[:k] in self.heads for k in self.head_sizes)
                or any(word[-k:] in self.tails for k in self.tail_sizes)):
            terms = self.near(word)
            if terms:
                best = max(terms, key=lambda t: (lexicon.fuzzy.get(t, 0.5), t))
                return "~" + best, lexicon.fuzzy.get(best, 0.5)
        return None

    def match(self, words: set[str]) -> dict[str, tuple[str, float]]:
        """The words that hit, with their term ("~" before a misspelled one) and chance."""
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        found = {}
        for word in words - self.clean:
            hit = self.hits.get(word) or self._look_up(word)
            if hit:
                found[word] = self.hits[word] = hit
            else:
                self.clean.add(word)
        return found


def _words_around(text: str, start: int, end: int) -> tuple[list[str], list[str]]:
    """The ``WINDOW`` words before and after a place, however long they are."""
    size = 200
    while True:
        before, after = text[max(0, start - size):start].split(), text[end:end + size].split()
        # The outermost word may be cut off.
        if (len(before) > WINDOW or size >= start) and (len(after) > WINDOW or end + size >= len(text)):
            return before[-WINDOW:], after[:WINDOW]
        size *= 4


def _quoted(text: str, word: str) -> bool:
    """Whether every place of the word is a quotation, judged by the words around it."""
    for place in re.finditer(rf"(?<!\w){re.escape(word)}(?!\w)", text):
        before, after = _words_around(text, *place.span())
        around = {w.strip(".,:;!?'()" + QUOTES) for w in before + after}
        marked = all(any(q in w for w in side for q in QUOTES) for side in (before, after + [text[place.end():][:1]]))
        if not marked or not around & REPORTING or around & ADDRESS:
            return False
    return True


def score_text(text: str | None, matcher: Matcher) -> float:
    """The chance that a whole text is toxic: its hits taken as independent signs."""
    found = matcher.match(set(text_words(text)))
    clean, lower = 1 - matcher.lexicon.base, text.lower() if found else ""
    signs: dict[str, float] = {}
    for word, (term, chance) in found.items():
        if signs.get(term, 0) < chance:
            signs[term] = max(signs.get(term, 0), chance * (QUOTED_WEIGHT if _quoted(lower, word) else 1))
    return 1 - clean * math.prod(1 - s for s in signs.values())


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near copies, whose words are no independent evidence.

    Near copies mostly share the smallest hash of their shingles; three hashes in turn
    leave few of a group. Other texts rarely share one.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column(0).to_pylist()]
            least = [pa.array([int(mix(s, salt).min().view("int64")) if len(s) else 0 for s in sets], pa.int64())
                     for salt in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *least], ["text", "toxic", "k0", "k1", "k2"])

    keyed = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        keys, "text string, toxic int, k0 long, k1 long, k2 long")
    for key in ("k0", "k1", "k2"):
        keyed = keyed.dropDuplicates([key, "toxic"])
    return keyed.select("text", "toxic")


def _terms(text: str | None) -> set[str]:
    words = set(text_words(text)) - {""}
    return words | {w[:k] + "*" for w in words for k in STEM_LENGTHS if len(w) >= k}


def _count(sample: DataFrame, toxic: int, terms_of) -> DataFrame:
    """Number of sample texts with the given label that have each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(terms_of(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "texts"])

    return (sample.where(F.col("toxic") == toxic).select("text").mapInArrow(count, "term string, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts")))


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their id.

    A term is kept when its texts are toxic so much more often than all texts that
    chance does not explain it for any of the terms seen, and at least 9 in 10 are.
    """
    chosen = reliable_checkpoint(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
                                 .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    sample = reliable_checkpoint(_without_copies(
        docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Lexicon({}, {}, {}, 0.0)
    rate = min(0.5, (n_toxic + 1) / (n_toxic + n_clean + 2))
    candidates = reliable_checkpoint(_count(sample, 1, _terms).where("texts > 2"))
    enough = (math.log(candidates.count() + 1) + 2) / -math.log(rate)
    toxic = {r["term"]: r["texts"] for r in candidates.where(F.col("texts") >= enough).collect()}
    asked = frozenset(toxic)
    clean = {r["term"]: r["texts"] for r in _count(sample, 0, lambda t: _terms(t) & asked).collect()}
    kept = {t: (n + 0.5) / (n + clean.get(t, 0) + 1) for t, n in toxic.items()
            if n >= 9 * clean.get(t, 0)}
    stems: dict[str, float] = {}
    for term in sorted((t for t in kept if t.endswith("*")), key=len):
        # A stem needs several words: one that begins a single word is that word. Of nested
        # stems the longest with nearly all texts of the shortest is kept.
        stem = term[:-1]
        single = max((toxic[w] for w in kept if w.startswith(stem) and not w.endswith("*")), default=0)
        shorter = next((stem[:k] for k in range(1, len(stem)) if stem[:k] in stems), None)
        if shorter and toxic[term] >= 0.97 * toxic[shorter + "*"]:
            del stems[shorter]
            shorter = None
        if single < 0.8 * toxic[term] and not shorter:
            stems[stem] = kept[term]
    words = {t: p for t, p in kept.items() if not t.endswith("*") and not any(t[:k] in stems for k in STEM_LENGTHS)}
    matcher = Matcher(Lexicon(words, stems, {}, 0.0))
    hits = lambda text: {term for term, _ in matcher.match(set(text_words(text))).values()} or {""}
    seen = [{r["term"]: r["texts"] for r in _count(sample, label, hits).collect()} for label in (0, 1)]
    fuzzy = {t: (seen[1].get("~" + t, 0) + 1) / (seen[0].get("~" + t, 0) + seen[1].get("~" + t, 0) + 2)
             for t in words if len(t) >= FUZZY_LENGTH}
    return Lexicon(words, stems, fuzzy, min(0.4, (seen[1].get("", 0) + 0.5) / (seen[0].get("", 0) + seen[1].get("", 0) + 1)))


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` of every whole text; null texts are empty, every row gives one row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = [score_text(t, matcher) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
