"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by one or more
pairs of a user and an assistant turn. Every turn becomes one symbol for its role
and fault. Pairs of symbols that occur together most often are replaced by new
ones, again and again, over all conversations at once (Re-Pair). Each symbol has
one transfer matrix: the cheapest way from every state of the grammar to every
other, with the edits as a rope. Matrices multiply, so a rule's matrix is made
once from its two parts and serves every conversation that holds it.

Long conversations are cut into stretches of bounded length. Their matrices are
made apart from each other, and a few numbers per stretch decide how they join.

Turns go by ``turn``, nulls first, then role and text. Null texts and roles count
as empty. Roles other than those beginning with s, u or a fit nowhere.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored
from eventide.operators.sequence import previous, row_numbers
from eventide.session import ship_package

SPACE = " \t\n\x0b\f\r"
#: Costs of the edits. A truncated turn that isn't deleted adds TRUNCATED.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one transfer matrix covers at most.
STRETCH = 4096
RULES, ROUNDS = 256, 16

#: States of the grammar by the last turn that is kept: none, system, user, assistant; and where a turn leads from each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Turns missing at the end of a conversation.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def text_of(rope: Rope) -> str:
    out, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            rest += part[::-1]
    return "".join(out)


def _keep_best(matrix: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    """Cheaper first, then the rope whose text sorts first.

    All ropes of a matrix hold one letter other than I per turn and end with it, so none
    begins another and the order stays the same whatever follows.
    """
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and text_of(rope) < text_of(known[1]):
        matrix[way] = cost, rope


def turn_matrix(symbol: str) -> Matrix:
    """The ways past one turn, with turns inserted before it."""
    out: Matrix = {}
    extra = TRUNCATED if symbol.isupper() else 0
    for start in range(4):
        at = start
        for inserted in range(3):
            cost, letters = inserted * INSERT, "I" * inserted
            _keep_best(out, (start, at), cost + DELETE, letters + "D")
            if symbol != "x":
                for role, price, letter in ((symbol.lower(), 0, "K"), ("u", REROLE, "R"), ("a", REROLE, "R")):
                    if at in MOVES.get(role, {}):
                        _keep_best(out, (start, MOVES[role][at]), cost + price + extra, letters + letter)
            at = ASSISTANT if at == USER else USER
    return out


def multiply(first: Matrix, second: Matrix) -> Matrix:
    out: Matrix = {}
    for (i, k), (cost, rope) in first.items():
        for (start, j), (more, rest) in second.items():
            if start == k:
                _keep_best(out, (i, j), cost + more, (rope, rest))
    return out


class Grammar:
    """Replacement rules in the order they are applied, and the matrix of every symbol."""

    def __init__(self) -> None:
        self.rules: list[tuple[str, str]] = []
        self.matrices = {symbol: turn_matrix(symbol) for symbol in "suaoxSUAO"}

    def add(self, pair: str) -> tuple[str, str]:
        symbol = chr(0xE000 + len(self.rules))
        self.matrices[symbol] = multiply(self.matrices[pair[0]], self.matrices[pair[1]])
        self.rules.append((pair, symbol))
        return self.rules[-1]

    def matrix(self, turns: str) -> Matrix:
        for pair, symbol in self.rules:
            turns = turns.replace(pair, symbol)
        return reduce(multiply, (self.matrices[symbol] for symbol in turns))


def learn_grammar(stretches: DataFrame) -> Grammar:
    """Rules for the commonest pairs of neighbours in ``stretches(turns)``, counted over all of them.

    A round takes every common pair that shares no symbol with a commoner one. The
    number of symbols is bounded, and so are the counts that leave Spark.
    """
    grammar = Grammar()
    rows = stored(stretches.groupBy("turns").agg(F.count("*").alias("n")), "turn-patterns")
    for _ in range(ROUNDS):
        pairs = rows.where(F.length("turns") > 1).select("n", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("turns") - 1), lambda i: F.substring("turns", i, 2))).alias("pair"))
        common = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES).collect()
        taken: set[str] = set()
        for row in common:
            if not taken & set(row.pair) and len(grammar.rules) < RULES:
                taken |= set(row.pair)
                pair, symbol = grammar.add(row.pair)
                rows = rows.withColumn("turns", F.replace("turns", F.lit(pair), F.lit(symbol)))
        if not taken:
            break
    return grammar


def marked_turns(turns: DataFrame) -> DataFrame:
    """Adds to every row its place in the conversation, its first fault and its symbol.

    Faults: ``blank`` (white space only), ``duplicate`` (an earlier turn has the same role and
    text), ``truncated`` (the text doesn't end with one of . ! ?), or null.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    # A stretch of turn numbers per task, so that one endless conversation is numbered by many.
    rows = rows.withColumn("span", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = stored(row_numbers(rows, ["conv_id"], order, ["span"], "place").drop("span"), "numbered-turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    role = F.left("role", F.lit(1))
    symbol = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    return rows.join(first, ["conv_id", "place"], "left").withColumn("fault", fault).drop("first").withColumn(
        "symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(symbol))
        .otherwise(symbol)).withColumn("stretch", F.floor((F.col("place") - 1) / STRETCH))


def _costs(stretches: DataFrame, grammar: Grammar) -> DataFrame:
    """conv_id, stretch and its 16 costs from state to state, each with the rank of its edits among those from one state."""
    shared = stretches.sparkSession.sparkContext.broadcast(grammar)

    def numbers(turns: str) -> tuple[list[int | None], list[int]]:
        matrix = shared.value.matrix(turns)
        texts = {way: text_of(rope) for way, (_, rope) in matrix.items()}
        ways = [(i, j) for i in range(4) for j in range(4)]
        return ([matrix[way][0] if way in matrix else None for way in ways],
                [sum(texts.get((way[0], j), "~") < texts.get(way, "~") for j in range(4)) for way in ways])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(4096)(numbers)
        for batch in batches:
            found = [remembered(turns) for turns in batch["turns"].to_pylist()]
            yield pa.record_batch([batch["conv_id"], batch["stretch"], pa.array([c for c, _ in found], pa.list_(pa.int64())),
                                   pa.array([r for _, r in found], pa.list_(pa.int32()))], ["conv_id", "stretch", "costs", "ranks"])

    return stretches.mapInArrow(run, f"conv_id {dict(stretches.dtypes)['conv_id']}, stretch long, costs array<bigint>, ranks array<int>")


def join_stretches(stretches: list[tuple[list[int | None], list[int]]]) -> tuple[int, list[int]]:
    """Lowest cost of a conversation, and its states before, between and after the stretches."""
    rest, choices = {state: n * INSERT for state, n in MISSING.items()}, []
    for costs, ranks in reversed(stretches):
        ahead, choice = {}, {}
        for i in range(4):
            ways = [(costs[4 * i + j] + rest[j], ranks[4 * i + j], j) for j in range(4) if costs[4 * i + j] is not None]
            ahead[i], _, choice[i] = min(ways)
        rest = ahead
        choices.append(choice)
    states = [NOTHING]
    for choice in reversed(choices):
        states.append(choice[states[-1]])
    return rest[NOTHING], states


def _states(costs: DataFrame) -> DataFrame:
    """conv_id, stretch, the states before and after it, whether it is the last one, and the whole conversation's cost."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for row in batch.to_pylist())

    kind = dict(costs.dtypes)["conv_id"]
    names = ["conv_id", "stretch", "before", "after", "last", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for conv_id, own in groupby(rows(batches), lambda row: row["conv_id"]):
            numbers = [(row["costs"], row["ranks"]) for row in own]
            cost, states = join_stretches(numbers)
            out += [(conv_id, i, states[i], states[i + 1], i + 1 == len(numbers), cost) for i in range(len(numbers))]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out])
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out])

    return costs.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(
        run, f"conv_id {kind}, stretch long, before long, after long, last boolean, cost long")


def spell_out(turns: str, edits: str, state: int) -> list[dict]:
    """Per turn its edits, and the roles of the turns that they leave there; null for the turn's own role.

    ``edits`` may end with inserts, which make an entry of their own.
    """
    out = []
    for at, own in enumerate(re.findall("I*[KRD]|I+", edits)):
        roles: list[str | None] = []
        for letter in own.replace("D", ""):
            if letter == "K":
                state = MOVES[turns[at].lower()][state]
                roles.append(None)
            else:
                state = ASSISTANT if state == USER else USER
                roles.append("user" if state == USER else "assistant")
        out.append({"edits": own, "roles": roles})
    return out


def _edits(stretches: DataFrame, grammar: Grammar) -> DataFrame:
    """conv_id, place, edits and roles of every turn, from stretches with their states."""
    shared = stretches.sparkSession.sparkContext.broadcast(grammar)

    def script(turns: str, before: int, after: int, last: bool) -> list[dict]:
        edits = text_of(shared.value.matrix(turns)[before, after][1])
        return spell_out(turns, edits + "I" * MISSING[after] * last, before)

    kind = pa.list_(pa.struct([("edits", pa.string()), ("roles", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(4096)(script)
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("turns", "before", "after", "last")]
            yield pa.record_batch([batch["conv_id"], batch["stretch"], pa.array([remembered(*row) for row in zip(*columns)], kind)],
                                  ["conv_id", "stretch", "turns"])

    spelled = stretches.mapInArrow(run, f"conv_id {dict(stretches.dtypes)['conv_id']}, stretch long, "
                                        "turns array<struct<edits:string,roles:array<string>>>")
    return spelled.select("conv_id", "stretch", F.posexplode("turns").alias("at", "own")).select(
        "conv_id", (F.col("stretch") * STRETCH + F.col("at") + 1).alias("place"), "own.edits", "own.roles")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repair all conversations of ``turns(conv_id, turn, role, text)``. Returns three stored tables:

    the given rows as ``marked_turns`` describes them; conv_id and cost of the cheapest
    repair of each conversation; and, per place, the edits (inserts I before a turn that is kept K,
    given another role R, or deleted D) and the roles of the turns that result. Of equally cheap
    repairs the one whose edits sort first is taken.
    """
    ship_package(turns.sparkSession)
    marked = stored(marked_turns(turns), "marked-turns")
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda r: r["symbol"])
    stretches = stored(marked.groupBy("conv_id", "stretch").agg(F.array_join(letters, "").alias("turns")), "stretches")
    grammar = learn_grammar(stretches)
    states = stored(_states(_costs(stretches, grammar)), "stretch-states")
    edits = stored(_edits(stretches.join(states, ["conv_id", "stretch"]), grammar), "edits")
    return marked, states.where("last").select("conv_id", "cost"), edits


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the repair: conv_id, place and part (their order), role and text; inserted turns are empty."""
    rows = edits.join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    own = (F.col("part") == F.size("roles") - 1) & ~F.right("edits", F.lit(1)).isin("D", "I")
    return rows.select("*", F.posexplode("roles").alias("part", "given")).select(
        "conv_id", "place", "part", F.coalesce("given", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``, read in order without holding a conversation."""
    kind = dict(repaired.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, out = batch["conv_id"].to_pylist(), []
            for conv_id, role, text in zip(ids, batch["role"].to_pylist(), batch["text"].to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.record_batch([pa.array([i for i, _ in out], batch["conv_id"].type), pa.array([d for _, d in out], pa.string())],
                                  ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    ship_package(repaired.sparkSession)
    return repaired.select("conv_id", "place", "part", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "part").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _count(condition: Column, name: str) -> Column:
    return F.count_if(condition).alias(name)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations(conv_id)``, and what its repair did.

    gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow each other), cost, audit (the edits in order) and the digest of the repaired
    text. A conversation without rows in ``turns`` has zeros and an empty text.
    """
    marked, costs, edits = repair(turns)
    initials = previous(marked.withColumn("initial", F.left("role", F.lit(1))), ["conv_id"], [F.col("place")], ["stretch"], ["initial"])
    pair = F.concat("prev_initial", "initial")
    faults = initials.groupBy("conv_id").agg(
        *[_count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")],
        _count(F.col("prev_exists") & ~pair.isin("su", "ua", "au"), "illegal"))
    gaps = marked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "edits"))), lambda r: r["edits"])
    audits = edits.groupBy("conv_id").agg(F.array_join(letters, "").alias("audit"))
    out = conversations.select("conv_id").distinct()
    for facts in (gaps, faults, costs, audits, conversation_digests(repaired_turns(marked, edits))):
        out = out.join(facts, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
