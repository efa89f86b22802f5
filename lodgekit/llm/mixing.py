"""Draw a mix of sources to target weights by pivotal dependent rounding.

Every source gets a share of all words by its weight, but at most three times
what it has. Each of its texts should then be taken `target / size` times on
average. The whole part of that number is taken as it is; the fraction is
rounded up or down in a dependent way: two texts meet, and mass moves from one
to the other, in a random direction and weighted by their sizes, until one of
them is settled. The other one goes on to meet the next text. Sums of words stay
the same at every meeting, so a source misses its target by half a text at most.

Texts meet in groups of about 64, and the ones left over meet again in the next
round, a tree with a level for every factor of 64. All random choices come from
hashes of the ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize

MOST_REPEATS = 3
GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"
SALTS = 32


def _ranked(names: DataFrame) -> DataFrame:
    """(source, place): the place of every source in code-point order, null last, from 0.

    Sources are cut into sorted ranges; a place is the row's number within its
    range plus the rows of all earlier ranges.
    """
    cut = materialize(names.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    sizes = sorted((r["part"], r["count"]) for r in cut.groupBy("part").count().collect())
    before, total = {}, 0
    for part, count in sizes:
        before[part], total = total, total + count
    offsets = F.create_map(*[F.lit(x) for pair in (before or {0: 0}).items() for x in pair])
    return cut.selectExpr("*", "row_number() OVER (PARTITION BY part ORDER BY source ASC NULLS LAST) - 1 AS place").select(
        *names.columns, (F.col("place") + offsets[F.col("part")]).alias("place")
    )


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column]) -> DataFrame:
    """(source, source_size, texts, target) from rows of (source, size).

    `weight` turns a source's place in code-point order into its weight. No
    target exceeds three times its source's size; what is over goes to the
    other sources by weight, again and again until every source is within.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("texts"))
    table = materialize(_ranked(totals).select("source", "source_size", "texts", weight(F.col("place")).cast("double").alias("weight")))
    most = F.col("source_size") * float(MOST_REPEATS)
    rate, full = 0.0, -1
    while True:
        over = most <= F.lit(rate) * F.col("weight")
        sums = table.agg(
            F.count_if(over).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(over, most)).alias("capped"), F.sum(F.when(~over, F.col("weight"))).alias("open")
        ).first()
        if sums["full"] == full or not sums["open"]:
            break
        full, rate = sums["full"], (sums["all"] - (sums["capped"] or 0.0)) / sums["open"]
    return table.select("source", "source_size", "texts", F.least(most, F.lit(rate) * F.col("weight")).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """Let the open unit meet the next one: one of the two is settled, the other one stays open.

    `words` is what a unit stands to give: its size times its chance. A settled
    unit gives all of its words or none.
    """
    one = state["open"]
    up, down = F.least(one["size"] - one["words"], other["words"]), F.least(one["words"], other["size"] - other["words"])
    rises = other["draw"] * (up + down) < down  # so that each unit keeps its chance on average
    first = F.when(rises, one["size"] - one["words"] <= other["words"]).otherwise(one["words"] <= other["size"] - other["words"])

    def settle(first_settles: Column) -> Column:
        done, left = F.when(first_settles, one).otherwise(other), F.when(first_settles, other).otherwise(one)
        given = F.when(first_settles == rises, done["size"]).otherwise(0.0)
        return F.struct(
            left.withField("words", one["words"] + other["words"] - given).alias("open"),
            F.concat(state["done"], F.array(done.withField("words", given))).alias("done"),
        )

    return F.transform(F.array(first), settle)[0]


def pivotal_round(units: DataFrame) -> DataFrame:
    """(source, id, size, chosen) from rows of (source, id, size, chance, texts).

    Each unit is chosen with its chance, but for the last one left of a source,
    which is chosen if that brings the source nearer to its sum of size * chance.
    The sizes chosen differ from that sum by half a unit at most. Sizes are above
    0; `texts` is the number of rows of the source.
    """
    draw = F.pmod(F.xxhash64("id", "size", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    unit = F.struct(F.col("size").cast("double").alias("size"), "id", (F.col("size") * F.col("chance")).alias("words"), draw.alias("draw"))
    waiting = units.select("source", F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("texts") / GROUP)).alias("place"), unit.alias("unit"))
    chosen = []
    while True:
        # The largest meet first, so that what is left at the end is small.
        groups = waiting.groupBy("source", "place").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        start = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
        met = materialize(groups.select("source", "place", F.aggregate(F.slice("units", 2, F.size("units")), start, _meet).alias("met")))
        chosen.append(met.select("source", F.explode("met.done").alias("unit")).select("source", "unit.id", "unit.size", F.col("unit.words") > 0))
        waiting = met.select("source", F.floor(F.col("place") / GROUP).alias("place"), F.col("met.open").alias("unit"))
        if not met.where("place > 0").limit(1).count():
            break
    table = waiting.select("source", "unit.id", "unit.size", F.col("unit.words") * 2 >= F.col("unit.size"))
    for part in chosen:
        table = table.union(part)
    return table.toDF("source", "id", "size", "chosen").withColumn("size", F.col("size").cast("long"))


def cycling_weights(place: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... over the sources in code-point order."""
    return place % 3 + 1


def word_count(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, row_id: str = "doc_id", text: str = "text", source: str = "source", weight: Callable[[Column], Column] = cycling_weights) -> DataFrame:
    """(id, source, size, rows, source_size, target, times): how often each text is taken.

    A text has `size` words, none if it is null. Rows equal in id, source and
    size are one text that occurs in `rows` rows and get one decision. A null
    source is a source of its own, the last in order. Texts without words add
    nothing to a target and are taken by chance alone. Ids are integers.
    """
    rows = docs.select(F.col(row_id).cast("long").alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
    counted = materialize(rows.groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    targets = source_targets(counted.select("source", (F.col("size") * F.col("rows")).alias("size")), weight)
    # Each source's row stands in for every salt, so that a large source's texts meet it in many tasks.
    salted = targets.select(F.col("source").alias("of"), "source_size", "texts", "target", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    texts = materialize(
        counted.withColumn("key", F.pmod(F.hash("id"), F.lit(SALTS)))
        .join(salted, (F.col("key") == F.col("salt")) & F.col("source").eqNullSafe(F.col("of")))
        .select("id", "source", "size", "rows", "source_size", "texts", "target", F.floor(times).alias("whole"), (times - F.floor(times)).alias("chance"))
    )
    result = ["id", "source", "size", "rows", "source_size", "target"]
    one = F.struct("id", "size", "rows").alias("id")  # an id may come with several sizes
    units = texts.where("size > 0 AND chance > 0").select("source", one, (F.col("size") * F.col("rows")).alias("size"), "chance", "texts")
    chosen = pivotal_round(units)
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.id.{c}")) for c in ("id", "size", "rows")]
    rounded = texts.alias("t").join(chosen.alias("c"), same[0] & same[1] & same[2] & F.col("t.source").eqNullSafe(F.col("c.source")), "left")
    by_chance = F.pmod(F.xxhash64("t.id", F.lit("empty")), F.lit(1 << 20)) / float(1 << 20) < F.col("chance")
    extra = F.when(F.col("t.size") > 0, F.coalesce("chosen", F.lit(False))).otherwise(by_chance).cast("int")
    return rounded.select(*[f"t.{c}" for c in result], (F.col("whole") + extra).cast("int").alias("times"))


def run_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
    each_row = mixed.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each_row.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")


def draw_mix(docs: DataFrame, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of `docs` as often as the mix takes them, columns unchanged."""
    taken = mix(docs, row_id, text, source).where("times > 0").select("id", F.col("source").alias("of"), "size", "times")
    rows = docs.select(F.struct(*docs.columns).alias("row"), word_count(text).alias("words"))
    same = F.col(f"row.{row_id}").cast("long").eqNullSafe(F.col("id")) & F.col(f"row.{source}").eqNullSafe(F.col("of")) & (F.col("words") == F.col("size"))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
