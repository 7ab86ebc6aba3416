"""Repairs against an exhaustive search over all edits. All conversation turns are made up."""

import itertools
import random
import re

from viewcast.llm.conversation_repair import Costs, cheapest_edits, repair, repair_conversations


def exhaustive(rows, costs, inserts):
    """The cheapest edits by trying every one, with up to ``inserts`` inserted turns."""
    best = None
    options = []
    for initial, fault in rows:
        late = costs.truncated if fault == "truncated" else 0
        options.append([("D", costs.delete, "")] + ([] if fault in ("blank", "duplicate") else [
            ("K", late, initial), ("R", costs.rerole + late, "u"), ("R", costs.rerole + late, "a")]))
    places = [()] + [p for n in range(1, inserts + 1)
                     for p in itertools.combinations_with_replacement(range(len(rows) + 1), n)]
    for chosen in itertools.product(*options):
        for where in places:
            for new in itertools.product("ua", repeat=len(where)):
                edits = []
                for i in range(len(rows) + 1):
                    edits += [("I", costs.insert, role) for role, at in zip(new, where) if at == i]
                    edits += [chosen[i]] if i < len(rows) else []
                if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
                    found = (sum(e[1] for e in edits), "".join(e[0] for e in edits))
                    best = min(best or found, found)
    return best


def test_cheapest_edits_match_an_exhaustive_search():
    rng = random.Random(1)
    for costs in (Costs(), Costs(2, 3, 1, 2), Costs(1, 1, 1, 1), Costs(3, 9, 2, 1)):
        for _ in range(15):
            rows = [(rng.choice("suuaat"), rng.choice(["", "", "", "truncated", "blank", "duplicate"]))
                    for _ in range(rng.randrange(5))]
            assert cheapest_edits(rows, costs) == exhaustive(rows, costs, 3), (rows, costs)


def test_a_worked_repair():
    rows = [("system", "Be brief."), ("user", "Hi."), ("user", "How are you?"), ("assistant", "Well"), ("user", " \n"),
            ("user", "Hi."), ("user", "Bye!")]
    # Four rows go and one changes its role. KKRDDDD costs as much, but comes later in the alphabet.
    assert repair([0, 1, 2, 4, None, 4, 9], rows)[:-1] == (5, 1, 1, 1, 3, 9, "KDKDDDR")
    assert [m["role"] for m in repair([0] * 7, rows)[-1]] == ["system", "user", "assistant"]


def test_conversations_of_a_table(spark):
    long = [(5, i, ["user", "assistant"][i % 2], f"{i}.") for i in range(3000)]
    rows = [(1, 1, "assistant", "B."), (1, 0, "user", "A."), (2, None, None, None), (2, None, None, None), (None, 1, "user", "x"),
            (3, 1, "user", "A."), (3, 1, "user", "A."), (3, 2, "assistant", "é" * 100_000 + "?")] + long
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS cost")
    found = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    short = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"])
             for k, r in found.items() if k != 5}
    assert short == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 1, 0, 2, "D"),
                     3: (0, 0, 1, 0, 1, 2, "KDK")}
    assert [m["text"] for m in found[1]["messages"]] == ["A.", "B."]
    assert found[5]["audit"] == "K" * 3000 and found[5]["cost"] == 0
    assert repair_conversations(table.limit(0)).count() == 0
