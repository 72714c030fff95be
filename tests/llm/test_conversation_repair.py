"""Repairs equal those found by trying every sequence of edits; all turns are made up for the tests."""

import itertools
import random
import re

from trafficscope.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position int"


def initial(role):
    return (role or "")[:1]


def cheapest(rows):
    """(cost, audit, turns that stay) of the best sequence of edits, by trying them all."""
    seen, faults = set(), []
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        faults.append("blank" if not solid else "duplicate" if (role or "", text) in seen
                      else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role or "", text))
    inserts = [("", 0, []), *(("I", 3, [(r, "")]) for r in ("user", "assistant")),
               *(("II", 6, [(a, ""), (b, "")]) for a, b in itertools.product(("user", "assistant"), repeat=2))]
    best = None
    options = []
    for (role, text), fault in zip(rows, faults):
        late = 3 * (fault == "truncated")
        options.append([("D", 4, [])] + ([] if fault in ("blank", "duplicate") else [
            ("K", late, [(role or "", text)]), *(("R", 3 + late, [(r, text)]) for r in ("user", "assistant"))]))
    parts = [inserts]
    for option in options:
        parts += [option, inserts]
    for chosen in itertools.product(*parts):
        cost = sum(c for _, c, _ in chosen)
        if best and cost > best[0]:
            continue
        kept = [turn for _, _, turns in chosen for turn in turns]
        if re.fullmatch(r"(s?(ua)+)?", "".join(initial(r) or "?" for r, _ in kept)):
            found = (cost, "".join(letter for letter, _, _ in chosen), kept)
            best = min(best, found) if best else found
    return faults, best


def test_against_all_edits(spark):
    draw = random.Random(3)
    talks = {k: [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                  draw.choice(["Yes.", "No.", "Why?", "Well", " ", "", "So"]) + draw.choice(["", " ", "!"]))
                 if draw.random() < 0.9 else (None, None) for _ in range(draw.randrange(1, 4))] for k in range(60)}
    rows = [(k, turn, role, text, 9) for k, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {}
    for row in repaired.orderBy("conv_id", "position").collect():
        found.setdefault(row["conv_id"], []).append(row)
    reports = {r["conv_id"]: r for r in repair_report(repaired).collect()}
    assert found.keys() == talks.keys() == reports.keys()
    for key, talk in talks.items():
        faults, (cost, audit, kept) = cheapest(talk)
        assert "".join(r["edit"] for r in found[key]) == audit == reports[key]["audit"], (talk, audit)
        assert sum(r["cost"] for r in found[key]) == cost == reports[key]["cost"]
        assert [(r["new_role"], r["text"]) for r in found[key] if r["new_role"] is not None] == kept
        assert [r["fault"] for r in found[key] if r["edit"] != "I"] == faults


def test_long_conversation_null_numbers_and_gaps(spark):
    long = [(1, 2 * k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", 0) for k in range(3000)]
    rows = [*long, (None, None, "user", "A.", 0), (None, None, "assistant", "B.", 0), (2, 5, "assistant", "C.", 0),
            (2, 5, "assistant", "C.", 0), (2, None, "user", "D.", 0)]
    reports = {r["conv_id"]: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (reports[1]["gaps"], reports[1]["audit"], reports[1]["illegal"]) == (2999, "K" * 3000, 0)
    assert (reports[2]["gaps"], reports[2]["audit"], reports[2]["duplicate"], reports[2]["illegal"]) == (0, "KKD", 1, 1)
    assert reports[None]["gaps"] == 0 and reports[None]["audit"] == "IKKI"


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
