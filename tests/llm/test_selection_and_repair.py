"""Toxicity, importance resampling and conversation repair against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eventide.llm import repair, resample, toxicity
from eventide.llm.common import stored

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "und", "es") for b in ("ra", "ne", "st", "vo", "ling", "o", "é")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows, schema="doc_id long, text string"):
    """The rows as a stored table with extra columns that operators use inside."""
    extra = {c: F.lit("x") for c in ("score", "buckets", "place", "part", "stretch", "label_", "fault")}
    return stored(spark.createDataFrame(rows, schema).withColumns(extra), "test")


def plain_ranks(docs, target, percent, least, longest):
    """Every rank of the resampling by its definition, in one sorted list."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1)
                            for i in range(len(words) - n + 1)]

    found = {i: runs(t) for i, t in docs}
    s, t = Counter(b for _, r in found.values() for b in r), Counter(b for x in target for b in runs(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, (n, buckets) in found.items():
        weight = sum(map(gain, buckets)) // max(len(buckets), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i, (n, _) in found.items() if n >= least), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(order[:percent * len(order) // 100], 1):
        out[i][3] = place
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_ranks(spark, monkeypatch, longest):
    monkeypatch.setattr(resample, "_PIECE", 100)
    docs = [(1, None), (2, ""), (3, "..."), (4, "One, two\0THREE É é x_y"), (5, prose(1, 30_000)), (6, prose(2, 25)), (7, prose(2, 25))]
    docs += [(i, prose(i, i)) for i in range(10, 90)]
    target = [None, "", prose(2, 25), "ka ra " * 9]
    got = resample.importance_ranks(table(spark, docs), table(spark, [(t,) for t in target], "text string"), 30, 12, 1, longest)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_ranks(docs, target, 30, 12, longest)


def test_resampled_rows_are_whole(spark):
    docs = table(spark, [(i, prose(i, 30)) for i in range(40)])
    drawn = resample.resample(docs, table(spark, [("ka ra",)], "text string"))
    assert drawn.columns == docs.columns and drawn.count() == 4 and drawn.exceptAll(docs).isEmpty()
    assert resample.importance_ranks(docs.limit(0), docs).isEmpty()


def test_toxicity_of_unseen_documents(spark):
    # Insults made up for the test, hidden among plain words.
    insults = ["you fozzle", "such a grint", "what a blurk"]
    draw = random.Random(5)
    texts = {i: prose(i, draw.randint(5, 200)) for i in range(1200)}
    labels = {i: int(i % 4 == 0) for i in texts}
    for i in texts:
        if labels[i]:
            words = texts[i].split()
            words.insert(draw.randint(0, len(words)), draw.choice(insults).upper() + "!")
            texts[i] = " ".join(words)
    odd = {2000: None, 2001: "", 2002: prose(9, 50_000), 2003: prose(9, 50_000) + " you fozzle"}
    docs = table(spark, list((texts | odd).items()))
    known = table(spark, [(i, y) for i, y in labels.items() if i < 900] + [(1, None), (3000, 1)], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs, known)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = [i for i in texts if i >= 900]
    assert sum((score[i] >= 0.5) == labels[i] for i in unseen) >= 0.98 * len(unseen)
    assert len(model.known) < 200
    assert [score[i] >= 0.5 for i in odd] == [False, False, False, True]
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.5 for s in score.values())


def test_toxicity_with_one_label_or_none(spark):
    docs = table(spark, [(1, "ka ra"), (2, None)])
    for labels, share in (([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, None)], 0.5)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == pytest.approx([share] * 2)
        assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


def plain_repair(rows):
    """All edits of one conversation, keeping every cheapest script as text: (cost, edits, repaired turns)."""
    moves, seen = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}, set()
    best = {(0, ""): (0, ())}

    def offer(out, state, script, cost, turns):
        if cost < out.get((state, script), (99_999,))[0]:
            out[state, script] = cost, turns

    def insert(state):
        return (3, ("assistant", "")) if state == 2 else (2, ("user", ""))

    for role, text in rows:
        gone, cut = not text.strip() or (role, text) in seen, text.rstrip()[-1:] not in (".", "!", "?")
        seen.add((role, text))
        found = {}
        for (state, script), (cost, turns) in best.items():
            for _ in range(3):
                offer(found, state, script + "D", cost + 4, turns)
                for price, letter, new in ((0, "K", role), (3, "R", "user"), (3, "R", "assistant")):
                    if not gone and state in moves.get(new[:1], {}):
                        offer(found, moves[new[:1]][state], script + letter, cost + price + 3 * cut, turns + ((new, text),))
                state, turn = insert(state)
                script, cost, turns = script + "I", cost + 3, turns + (turn,)
        least = {s: min(c for (t, _), (c, _) in found.items() if t == s) for s, _ in found}
        best = {k: v for k, v in found.items() if v[0] == least[k[0]]}
    ends = []
    for (state, script), (cost, turns) in best.items():
        while state not in (0, 3):
            state, turn = insert(state)
            script, cost, turns = script + "I", cost + 3, turns + (turn,)
        ends.append((cost, script, turns))
    return min(ends)


@pytest.mark.parametrize("stretch", [3, 4096])
def test_repaired_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw, chats = random.Random(3), defaultdict(list)
    for conv_id in range(150):
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            # Made up for the test: turns that are blank, cut short, or said before.
            chats[conv_id].append((turn, role, draw.choice(["Yes.", "No!", "", " \t", "and then", f"{turn}?", f"{turn}."])))
    chats[900] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(5000)] + [(5000, "user", "x" * 300_000)]
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    ids = spark.createDataFrame([(c,) for c in [*chats, 950]], "conv_id long")
    schema = "conv_id long, turn long, role string, text string"
    report = repair.repair_report(table(spark, [(c, t, r or None, x or None) for c, t, r, x in rows], schema), ids)
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in report.collect()}
    digest = lambda turns: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    assert got.pop(950) == (0, "", digest([]))
    for conv_id, turns in chats.items():
        cost, edits, repaired = plain_repair([t[1:] for t in turns])
        assert got[conv_id] == (cost, edits, digest(repaired))


def test_faults_and_gaps(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "so"), (2, None, "user", None)]
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    got = repair.repair_report(table(spark, rows, "conv_id long, turn long, role string, text string"), ids).drop("repaired_sha256")
    assert sorted(map(tuple, got.collect())) == [(1, 2, 0, 1, 1, 1, 8, "KKDD"), (2, 0, 1, 0, 0, 0, 4, "D")]
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(none, none).isEmpty()
