"""Secret scanning: known credential forms, and strings that a battery of randomness tests singles out.

Known forms are assignments to password-like names, access keys and long runs
of hex digits. Other long tokens are tested: their encoding is inferred, and
three statistics (chi-squared distance from a uniform alphabet, runs of
character classes, serial correlation of codes) each say how unlikely ordinary
text is to look that random. Their combined p-values pass a false-discovery
control over the whole corpus that weighs tokens by length, since short ones
give the tests little to go on. Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
HEX_DIGITS = r"^([0-9a-f]+|[0-9A-F]+)$"
WORD, VOWEL = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+", "[aeiouy]"
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
#: Mean and spread of the three statistics over some 20,000 paths and identifiers in source files: words per
#: character, chance that two characters are equal, and serial correlation of vowels. Spreads shrink with the square
#: root of the length, that of equal characters with the length.
WORDS, EQUAL, SERIAL = (0.188, 0.26), (0.067, 1.26), (-0.42, 0.8)
FALSE_DISCOVERIES = 0.001
SPAN = "array<struct<start:int,end:int>>"


def _lengths(items: Column) -> Column:
    return F.transform(items, F.length)


def _spans(found: Column, gaps: Column) -> Column:
    """Start and end of every match, from the matches and the pieces of text between them."""
    steps = F.arrays_zip(_lengths(gaps).alias("gap"), _lengths(found).alias("own"))
    walk = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + F.coalesce(s["own"], F.lit(0))).alias("at"),
            F.when(s["own"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + s["own"]).alias("end"))))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.size(found) > 0, walk).otherwise(F.array().cast(SPAN))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (Abramowitz and Stegun 26.2.17)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2) / 2.5066282746310002 * poly
    return F.greatest(F.when(z >= 0, upper).otherwise(1 - upper), F.lit(1e-300))


def randomness(token: Column) -> Column:
    """p-value of the token being an ordinary name, as negative log10; large for random strings.

    In hexadecimal strings equal characters and vowels say nothing, so only the runs count.
    """
    def judge(x: Column) -> Column:
        s, n, letters = x["s"], F.length(x["s"]).cast("double"), x["letters"]
        runs = (x["runs"] / F.length(x["token"]) - WORDS[0]) * F.sqrt(n) / WORDS[1]
        # Chi-squared against a uniform alphabet is linear in the number of equal pairs.
        squares = F.aggregate(F.array(*map(F.lit, LETTERS)), F.lit(0.0), lambda acc, c: acc + F.pow(
            (n - F.length(F.replace(s, c, F.lit("")))), F.lit(2.0)))
        chi = (EQUAL[0] - (squares - n) / (n * (n - 1))) * n / EQUAL[1]
        m = F.length(letters).cast("double")
        vowels = F.regexp_count(letters, F.lit(VOWEL)) / m
        ends = (F.left(letters, F.lit(1)).rlike(VOWEL)).cast("int") + (F.right(letters, F.lit(1)).rlike(VOWEL)).cast("int")
        pairs = F.regexp_count(letters, F.lit(f"{VOWEL}(?={VOWEL})")) - vowels * (2 * m * vowels - ends) + (m - 1) * vowels * vowels
        serial = F.when((m > 2) & (vowels > 0) & (vowels < 1), pairs / (m * vowels * (1 - vowels))).otherwise(0.0)
        z_serial = (serial - SERIAL[0]) * F.sqrt(n) / SERIAL[1]
        z = F.when(x["token"].rlike(HEX_DIGITS), runs).otherwise((runs + chi + z_serial) / F.sqrt(F.lit(3.0)))
        return -F.log10(_tail(z))

    bare = F.lower(F.regexp_replace(token, "[^A-Za-z0-9]", ""))
    facts = F.struct(token.alias("token"), bare.alias("s"), F.regexp_replace(bare, "[0-9]", "").alias("letters"),
                     F.regexp_count(token, F.lit(WORD)).alias("runs"))
    ordinary = token.rlike(UUID) | ~token.rlike("[A-Za-z]")
    ready = F.transform(F.array(facts), lambda x: F.when(~ordinary & (F.length(x["s"]) >= 16), judge(x)).otherwise(0.0))
    return F.greatest(ready[0], F.lit(0.0))


def find_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with assign, access, hex and candidate spans of each whole text.

    Candidates carry ``score``, the negative log10 of their p-value, and leave
    out what a known form covers. Two steps, so that no pattern runs twice.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": CANDIDATE}
    # Each pattern is used once here; positions are worked out only where something was found.
    found = docs.select(*keep, text.alias("text"), F.regexp_extract_all(text, F.lit(ASSIGN), 2).alias("values"),
                        *[F.regexp_extract_all(text, F.lit(p), 0).alias(f"{k}_found") for k, p in patterns.items()])
    placed = found.select(*keep, "values", "random_found", *[
        F.when(F.size(f"{k}_found") > 0, _spans(F.col(f"{k}_found"), F.split("text", p, -1)))
         .otherwise(F.array().cast(SPAN)).alias(k) for k, p in patterns.items()])
    assign = F.transform(F.filter(F.arrays_zip("assign", F.col("values").alias("value")),
                                  lambda x: F.length(x["value"]) >= 8), lambda x: x["assign"])
    known = placed.select(*keep, assign.alias("assign"), "access", "hex", F.arrays_zip(
        F.col("random").alias("span"), F.col("random_found").alias("token")).alias("tokens"))
    # As an array of one, so that the known spans are put together once per text, not once per token.
    base = F.array(F.concat("assign", "access", "hex"))
    free = F.flatten(F.transform(base, lambda spans: F.filter("tokens", lambda t: ~F.exists(
        spans, lambda b: (b["start"] < t["span"]["end"]) & (t["span"]["start"] < b["end"])))))
    scored = F.transform(free, lambda t: F.struct(t["span"]["start"].alias("start"), t["span"]["end"].alias("end"),
                                                  randomness(t["token"]).alias("score")))
    return known.select(*keep, "assign", "access", "hex", F.filter(scored, lambda s: s["score"] > 1).alias("random"))


def _weighted(score: Column, length: Column) -> Column:
    """Score after weighting the p-value by length: a token of 40 characters counts as it is."""
    return score + F.log10(length / 40.0)


def discovery_threshold(found: DataFrame, n_tested: int, rate: float = FALSE_DISCOVERIES) -> float:
    """Smallest weighted score at which at most ``rate`` of the discoveries are expected to be false.

    Benjamini-Hochberg on scores rounded down to hundredths, so what is ranked
    is a table of at most some 30,000 counts, whatever the corpus holds.
    """
    bins = (found.select(F.explode("random").alias("r"))
            .select(F.floor(100 * _weighted(F.col("r.score"), F.col("r.end") - F.col("r.start"))).alias("bin"))
            .groupBy("bin").agg(F.count("*").alias("n")).orderBy(F.desc("bin")).toPandas())
    best, total = float("inf"), 0
    for at, n in zip(bins["bin"], bins["n"]):
        total += n
        if 10.0 ** (-at / 100) <= rate * total / max(n_tested, 1):
            best = at / 100
    return best


def scan_secrets(docs: DataFrame, keep: list[str], rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Spans of every kind per row of ``docs``: the ``keep`` columns, assign, access, hex and random.

    Positions are code points, ends exclusive. A null text is empty and has no
    spans; repeated rows are scanned each; other columns are ignored. The
    number of tests is that of the tokens scored above 1 times ten, the most
    that ordinary text can have sent there.
    """
    found = stored(find_spans(docs, keep), "secret-spans")
    tested = 10 * (found.agg(F.sum(F.size("random"))).first()[0] or 0)
    threshold = discovery_threshold(found, tested, rate)
    real = F.filter("random", lambda r: _weighted(r["score"], r["end"] - r["start"]) >= threshold)
    return found.withColumn("random", F.transform(real, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))))


def labelled_spans(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of the kinds, joined with commas."""
    def ranked(rank: int) -> Column:
        return F.transform(kinds[rank], lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    parts = map(ranked, range(len(kinds)))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.sort_array(F.concat(*parts)), lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked_text(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"))

    walk = F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))
    return F.when(F.size(spans) > 0, walk).otherwise(text)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` replaced and ``n_chars``, where present, counted anew.

    Texts without secrets, null ones too, stay as they are.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = scan_secrets(whole, ["row"], rate)
    text = masked_text(F.col("row.text"), F.concat("assign", "access", "hex", "random"), mask)
    changed = found.select("row", text.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.when(F.col("masked") == F.col("row.text"), F.col("row.n_chars")).otherwise(
        F.length("masked").cast("bigint")) if "n_chars" in docs.columns else None}
    return changed.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per known form, their digest, and all spans."""
    found = scan_secrets(corpus_table(spark, folder, "documents"), ["doc_id"])
    known = ["assign", "access", "hex"]
    return found.select("doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in known],
                        F.sha2(labelled_spans(known), 256).alias("base_sha256"), labelled_spans([*known, "random"]).alias("spans"))
