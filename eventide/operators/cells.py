"""Wide-column profile data as a long cell table, maintained from a change log.

A cell is (row_key, family, qualifier); the table keeps versions of each
cell and the current value is the newest. The change log carries puts,
appends, increments and deletes at row, family and whole-family scope. Every
operation here is a bulk job of aggregations and equi-joins on the cell or
row key; no store is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import strict_long, strip
from eventide.operators import sequence

CELL = ["row_key", "family", "qualifier"]
SEQ_BUCKET = 1 << 20
#: Up to so many dropped families are broadcast.
FEW_FAMILIES = 10_000


def current(cells: DataFrame) -> DataFrame:
    """The newest stored version of each cell: row_key, family, qualifier, value."""
    return cells.groupBy(*CELL).agg(F.max_by("value", "version").alias("value"))


def puts(mutations: DataFrame) -> DataFrame:
    return mutations.where((F.col("op") == "put") & F.col("row_key").isNotNull() &
                           F.col("qualifier").isNotNull() & F.col("value").isNotNull())


def appends(mutations: DataFrame) -> DataFrame:
    return mutations.where((F.col("op") == "append") & F.col("row_key").isNotNull() &
                           F.col("qualifier").isNotNull() & F.col("value").isNotNull())


def increments(mutations: DataFrame) -> DataFrame:
    """Increments with a usable delta (a trimmed whole decimal integer) as ``delta``."""
    inc = mutations.where((F.col("op") == "increment") & F.col("row_key").isNotNull() &
                          F.col("qualifier").isNotNull())
    return inc.withColumn("delta", strict_long(strip("value"))).where(F.col("delta").isNotNull())


def as_integer(value: Column) -> Column:
    """A stored value read as a whole decimal integer, else null."""
    return strict_long(strip(value))


def upsert(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Newest version per cell among stored rows and puts (version = write_ms).

    On equal versions a put beats a stored row, and a later put beats an
    earlier one. One aggregation over the union.
    """
    stored = cells.select(*CELL, "version", "value", F.lit(0).alias("_src"), F.lit(-1).cast("bigint").alias("seq"))
    put = puts(mutations).select(*CELL, F.col("write_ms").alias("version"), "value",
                                 F.lit(1).alias("_src"), "seq")
    both = stored.unionByName(put)
    win = F.max_by(F.struct("version", "value"), F.struct("version", "_src", "seq"))
    return both.groupBy(*CELL).agg(win.alias("_w")).select(*CELL, "_w.version", "_w.value")


def append(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current value (empty when absent) followed by the cell's appended pieces in seq order."""
    pieces = appends(mutations).groupBy(*CELL).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "value"))),
                                 lambda p: p["value"]), "").alias("_tail"))
    now = current(cells)
    out = pieces.join(now, CELL, "left")
    return out.select(*CELL, F.concat(F.coalesce("value", F.lit("")), "_tail").alias("value"))


def increment(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current value as an integer (0 when absent or not a number) plus the summed deltas."""
    sums = increments(mutations).groupBy(*CELL).agg(F.sum("delta").alias("_sum"))
    out = sums.join(current(cells), CELL, "left")
    return out.select(*CELL, (F.coalesce(as_integer(F.col("value")), F.lit(0)) + F.col("_sum")).alias("total"))


def _deletes(mutations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = mutations.where((F.col("op") == "delete_row") & F.col("row_key").isNotNull())
    fams = mutations.where((F.col("op") == "delete_family") & F.col("row_key").isNotNull() &
                           F.col("family").isNotNull())
    drops = mutations.where((F.col("op") == "drop_family") & F.col("family").isNotNull())
    return rows, fams, drops


def _by_family(dropped: DataFrame) -> DataFrame:
    """``dropped``, one row per family, ready to join with cells.

    A family may hold a third of all cells, so joining must not shuffle on it.
    The rows are broadcast if a count shows that they are few.
    """
    return F.broadcast(dropped) if dropped.limit(FEW_FAMILIES + 1).count() <= FEW_FAMILIES else dropped


def delete(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Stored rows not removed by a row, row-family or whole-family delete (all versions)."""
    rows, fams, drops = _deletes(mutations)
    kept = cells.join(rows.select("row_key").distinct(), "row_key", "left_anti")
    kept = kept.join(fams.select("row_key", "family").distinct(), ["row_key", "family"], "left_anti")
    return kept.join(_by_family(drops.select("family").distinct()), "family", "left_anti").select(*cells.columns)


def get(cells: DataFrame, keys: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Current values of chosen (family, qualifier) columns for given row keys; null when absent."""
    now = current(cells)
    wanted = F.lit(False)
    for fam, qual in columns.values():
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    picked = now.where(wanted).groupBy("row_key").agg(*[
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()])
    return keys.join(picked, "row_key", "left").select("row_key", *columns.keys())


def scan(cells: DataFrame, start: str | None = None) -> DataFrame:
    """Cells from ``start`` on in row-key byte order, then family, qualifier, newest version first."""
    df = cells if start is None else cells.where(F.col("row_key") >= F.lit(start))
    return df.orderBy("row_key", "family", "qualifier", F.col("version").desc())


_STATE = T.StructType([T.StructField("present", T.BooleanType()), T.StructField("value", T.StringType())])


def apply_changes(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Replay the whole change log in seq order; the latest value of every surviving cell.

    The last delete covering a cell wipes it; the last put after that sets
    it. What follows is a chain of appends and increments, cut into runs of
    one kind: appends in a run are joined, increments in a run are summed
    (partial sums, so a hot counter stays spread out), and only the short
    list of runs is folded in order.
    """
    rows, fams, drops = _deletes(mutations)
    last_row = rows.groupBy("row_key").agg(F.max("seq").alias("_dr"))
    last_fam = fams.groupBy("row_key", "family").agg(F.max("seq").alias("_df"))
    last_drop = drops.groupBy("family").agg(F.max("seq").alias("_dd"))

    inc = increments(mutations).select(*CELL, "seq", F.lit("inc").alias("kind"),
                                       F.lit(None).cast("string").alias("value"), "delta")
    app = appends(mutations).select(*CELL, "seq", F.lit("app").alias("kind"), "value",
                                    F.lit(None).cast("bigint").alias("delta"))
    put = puts(mutations).select(*CELL, "seq", F.lit("put").alias("kind"), "value",
                                 F.lit(None).cast("bigint").alias("delta"))
    ops = put.unionByName(app).unionByName(inc)

    universe = current(cells).withColumn("_stored", F.lit(True)).join(
        ops.select(*CELL).distinct(), CELL, "full_outer")
    reset = (universe.join(last_row, "row_key", "left").join(last_fam, ["row_key", "family"], "left")
                     .join(_by_family(last_drop), "family", "left")
                     .withColumn("_del", F.greatest("_dr", "_df", "_dd"))
                     .drop("_dr", "_df", "_dd"))

    after_del = ops.join(reset.select(*CELL, "_del"), CELL).where(
        F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
    last_put = after_del.where(F.col("kind") == "put").groupBy(*CELL).agg(
        F.max_by(F.struct("seq", "value"), "seq").alias("_put"))
    start = reset.join(last_put, CELL, "left").select(
        *CELL,
        F.when(F.col("_put").isNotNull(), F.col("_put.seq")).otherwise(F.col("_del")).alias("_from"),
        F.when(F.col("_put").isNotNull(), F.struct(F.lit(True).alias("present"), F.col("_put.value").alias("value")))
         .when(F.col("_del").isNotNull(), F.struct(F.lit(False).alias("present"),
                                                   F.lit(None).cast("string").alias("value")))
         .otherwise(F.struct(F.col("_stored").isNotNull().alias("present"), F.col("value").alias("value")))
         .alias("_start"))

    tail = after_del.where(F.col("kind") != "put").join(start.select(*CELL, "_from"), CELL).where(
        F.col("_from").isNull() | (F.col("seq") > F.col("_from"))).drop("_from")
    tail = tail.withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET))
    prev = sequence.previous(tail, CELL, [F.col("seq")], ["_b"], ["kind"])
    flagged = prev.withColumn("_new", F.when(F.col("prev_kind").eqNullSafe(F.col("kind")), 0).otherwise(1))
    runs = sequence.running(flagged, CELL, [F.col("seq")], ["_b"], "_new", "sum", "_run")
    per_run = runs.groupBy(*CELL, "_run").agg(
        F.first("kind").alias("kind"), F.sum("delta").alias("delta"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "app",
                                                                     F.struct("seq", "value")))),
                                 lambda p: p["value"]), "").alias("text"))
    chains = per_run.groupBy(*CELL).agg(F.array_sort(F.collect_list(
        F.struct("_run", "kind", "delta", "text"))).alias("_runs"))

    def step(acc, r):
        num = as_integer(acc["value"])
        app_value = F.concat(F.coalesce(acc["value"], F.lit("")), r["text"])
        inc_base = F.when(~acc["present"], F.lit(0).cast("bigint")).otherwise(num)
        inc_value = (inc_base + r["delta"]).cast("string")
        return F.when(r["kind"] == "app", F.struct(F.lit(True).alias("present"), app_value.alias("value"))) \
                .when(inc_base.isNotNull(), F.struct(F.lit(True).alias("present"), inc_value.alias("value"))) \
                .otherwise(acc)

    folded = start.join(chains, CELL, "left").select(
        *CELL, F.when(F.col("_runs").isNull(), F.col("_start"))
                .otherwise(F.aggregate("_runs", F.col("_start").cast(_STATE), step)).alias("_end"))
    return folded.where(F.col("_end.present")).select(*CELL, F.col("_end.value").alias("value"))
