"""Leaked test items against brute force, and their removal. All texts are made up."""

import random
import re

from viewcast.llm import decontamination
from viewcast.llm.decontamination import SuffixAutomaton, leaked_passages, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    """Hit words and items, by comparing every window of every item with every place."""
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1) if size else ():
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    return len(words), hit, sorted(names)


def made_up(rng, count):
    text = lambda size, most: "".join(rng.choice(["a", "B", "é", "c1"][:most]) + rng.choice([" ", ", ", "\n", "{"])
                                      for _ in range(size))
    items = [(i, text(rng.randrange(0, 16), 3)) for i in range(count)]
    docs = [text(rng.randrange(0, 60), 4) for _ in range(3 * count)]
    return items + [(90, None), (91, "?!"), (3, items[0][1]), (3, items[3][1])], docs + [None, "", "..."]


def test_automaton_matches_brute_force():
    rng = random.Random(1)
    for round_ in range(40):
        items, docs = made_up(rng, 5)
        window = rng.randrange(2, 11)
        automaton = SuffixAutomaton([(str(n), decontamination.text_words(t)) for n, t in items], window)
        for text in docs:
            spans, names = automaton.scan(decontamination.text_words(text))
            size, hit, wanted = brute_force(text, items, window)
            assert [i for a, b in spans for i in range(a, b)] == sorted(hit) and sorted(names) == wanted


def test_leaks_in_several_parts_match_brute_force(spark, monkeypatch):
    items, docs = made_up(random.Random(2), 30)
    items.append((None, "an item without an id"))
    docs += ["here is an ITEM, without an id!", docs[0], "é" * 50_000 + " x" * 50_000]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS `a.b`")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "PART_WORDS", 80)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 3)
    found = {r["doc_id"]: r for r in leaked_passages(table, benchmark).collect()}
    assert len(found) == len(docs)
    for i, text in enumerate(docs):
        size, hit, names = brute_force(text, items, 10)
        r = found[i]
        assert (r["n_words"], r["items"]) == (size, [n for n in names if n != "None"])
        assert sorted(w for s in r["spans"] for w in range(s["start"], s["end"])) == sorted(hit)


def test_leaks_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = " ".join(f"w{i}" for i in range(60))
    docs = [clean, f"{clean}. {item.upper()}! é {clean}", f"{item} x", None]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").selectExpr("*", "doc_id AS `a.b`", "0 AS doc")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = remove_leaks(table, benchmark)
    assert left.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: clean, 1: f"{clean}. ! é {clean}", 3: None}
    assert remove_leaks(table, benchmark.limit(0)).count() == 4
    assert remove_leaks(table.limit(0), benchmark).count() == leaked_passages(table.limit(0), benchmark).count() == 0
