"""Cheapest edits of conversations against a plain search over all edits."""

import heapq
import random

import pytest

from mercato.llm import conversations as C

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Cost, letters and repaired turns of the cheapest edits, in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n")
        faults.append("gone" if not end or (role, text) in seen else "cut" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 3, letters + "I", i, role, (*out, (C.ROLES[role], ""))))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, out))
        for role in NEXT[last] if faults[i] != "gone" else "":
            extra = 3 * (faults[i] == "cut")
            if (own or " ")[0] == role:
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, role, (*out, (own, text))))
            if role != "s":
                heapq.heappush(heap, (cost + extra + 3, letters + "R", i + 1, role, (*out, (C.ROLES[role], text))))


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations with every kind of fault."""
    rng = random.Random(9)
    talks = {}
    for conv_id in range(150):
        turns = []
        for turn in range(rng.randint(1, 14)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            turns.append((turn * rng.choice([1, 1, 2]), role, rng.choice(["Yes.", "No!", f"Turn {turn}.", "cut off", "  ", None, "What? "])))
        talks[conv_id] = sorted(turns, key=lambda t: (t[0], t[1] or "", t[2] or ""))
    talks[500] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    return talks


def test_edits_match_a_plain_search(spark, talks):
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    audits, repaired = C.repair_conversations(table)
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in audits.collect()}
    turns = {}
    for r in repaired.collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
        assert r["place"] == len(turns[r["conv_id"]]) - 1
    for conv_id, talk in talks.items():
        cost, letters, out = search(talk)
        assert got[conv_id] == (cost, letters)
        assert turns.get(conv_id, []) == [(role, text or "") for role, text in out]


def test_faults_are_counted_once(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", " "), (1, 5, "assistant", " "), (1, 9, "assistant", "so"),
            (2, None, "assistant", "A."), (None, 1, "system", "A.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: tuple(r)[1:6] for r in C.audit(table).collect()}
    assert got == {1: (3, 2, 1, 1, 3), 2: (0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0)}
    assert C.audit(table.limit(0)).count() == 0


@pytest.mark.parametrize("modulus", [C.Courses.MODULUS, 7, 1])
def test_courses_sort_like_their_letters(monkeypatch, modulus):
    monkeypatch.setattr(C.Courses, "MODULUS", modulus)  # small ones give different strings one hash
    rng, courses, texts = random.Random(1), C.Courses(), [""]
    for _ in range(400):
        node, letter = rng.randrange(max(0, len(texts) - 30), len(texts)), rng.choice("DI")
        courses.extend(node, letter)
        texts.append(texts[node] + letter)
    for _ in range(3000):
        a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
        assert courses.text(a) == texts[a]
        assert courses.comes_first(a, b) == (texts[a] < texts[b])
