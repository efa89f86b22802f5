"""Groups of near-duplicate texts, found by HyperMinHash sketches and confirmed on whole word sets.

A text is the set of its runs of five words, lower-cased. Its sketch spreads
the set over a fixed number of buckets and keeps, per bucket, the leading-zero
count and the first mantissa bits of the smallest hash (16 bits). Texts with
equal sets collapse into one class first, so copies cost nothing afterwards.

Classes that agree on a whole band of registers are candidates. Within a
band, each class is compared with the smallest id; classes that are then still
apart are compared if they share a shingle that is rare enough to tell similar
sets from merely related ones. Before texts are read again, a candidate must be near the threshold by the sketches' own estimate, corrected
for registers that agree by chance. Accepted links are always confirmed on the
full sets. Two texts at the threshold of 0.8 miss each other in every band
with a probability of about 5 in a million, at 0.85 of 6 in a billion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.llm.strings import SpanHasher, lower_ascii, mix, row_blocks, text_bytes, words
from lodgekit.operators.graph import connected_components
from lodgekit.operators.materialize import materialize

SHINGLE = 5
BANDS, ROWS_PER_BAND = 40, 6
REGISTERS = BANDS * ROWS_PER_BAND
MANTISSA_BITS = 10
PARTS = 32
EMPTY = np.uint16(0xFFFF)
#: For every bucket, all buckets in an order of its own; an empty one borrows from the first that is filled.
_LENDERS = np.argsort(mix(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)
_PLACE = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array):
    """For each text, the sorted distinct 64-bit hashes of its five-word runs (of the whole text if shorter)."""
    data, offsets = text_bytes(column)
    for low, high in row_blocks(offsets):
        part, rows = lower_ascii(data[offsets[low] : offsets[high]]), offsets[low : high + 1] - offsets[low]
        starts, ends = words(part, rows)
        hashes = SpanHasher(part)(starts, ends)
        runs = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
        for k in range(SHINGLE if len(runs) else 0):
            runs += hashes[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        bounds = np.searchsorted(starts, rows)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= SHINGLE:
                yield np.unique(runs[first : last - SHINGLE + 1])
            elif last > first:
                yield mix((hashes[first:last] * _PLACE[: last - first]).sum(keepdims=True) + _PLACE[SHINGLE + last - first])
            else:
                yield hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch: per bucket, the leading zeros and first mantissa bits of the smallest hash."""
    out = np.full(REGISTERS, EMPTY)
    if len(shingles):
        bucket = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)  # rises with the sorted hashes
        first = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
        smallest = np.minimum.reduceat(mix(shingles + _PLACE[20]), first)
        bits = ((smallest >> np.uint64(11)) | np.uint64(1)).astype(np.float64).view(np.uint64)
        zeros = np.uint64(1023 + 52) - (bits >> np.uint64(52))
        mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
        out[bucket[first].astype(np.int64)] = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
        empty = np.flatnonzero(out == EMPTY)
        lenders = _LENDERS[empty]
        out[empty] = out[lenders[np.arange(len(empty)), (out[lenders] != EMPTY).argmax(axis=1)]]
    return out


def _sketch(batches):
    for batch in batches:
        n, a, b, sketches = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            n.append(len(s))
            a.append(int(mix(s + _PLACE[21]).sum()))
            b.append(int(mix(s + _PLACE[22]).sum()))
            sketches.append(registers(s).tobytes())
        sums = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), *sums, pa.array(sketches, pa.binary())], ["id", "n", "a", "b", "sketch"])


def _bands(batches):
    """(band, id) for every band of a sketch with a filled register."""
    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS_PER_BAND)
        keys = mix((table.astype(np.uint64) * _PLACE[:ROWS_PER_BAND]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * _PLACE[30])
        row, band = np.nonzero((table != EMPTY).any(axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(keys[row, band].view(np.int64)), batch.column("id").take(pa.array(row))], ["band", "id"])


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(Jaccard estimate, filled buckets) of sketches, less what registers of unrelated sets agree on by chance.

    Two independent minima share their leading zeros and mantissa with
    probability 0.72 / 2**bits * n * m / (n + m)**2 for sets of n and m.
    """
    filled = ((left != EMPTY) | (right != EMPTY)).sum(axis=1)
    agree = ((left == right) & (left != EMPTY)).sum(axis=1) / np.maximum(filled, 1)
    chance = 0.72 / (1 << MANTISSA_BITS) * n_left * n_right / np.maximum(n_left + n_right, 1.0) ** 2
    return (agree - chance) / (1 - chance), filled


def _plausible(percent: int):
    """Keep pairs whose estimate is less than six standard deviations below the threshold."""

    def keep(batches):
        share = percent / 100
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("sketch1", "sketch2"))
                n1, n2 = (batch.column(c).to_numpy().astype(float) for c in ("n1", "n2"))
                estimate, filled = estimated_similarity(left, right, n1, n2)
                near = estimate + 6 * np.sqrt(share * (1 - share) / np.maximum(filled, 1)) >= share
                yield batch.select(["id1", "id2"]).filter(pa.array(near))

    return keep


def _confirm(percent: int):
    """Read texts sorted by (group, first): each group's first text, then those to compare with it."""

    def linked(batches):
        group, first = None, None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("id1", "part", "id2")))
            pairs = []
            for (id1, part, id2), shingles in zip(keys, shingle_sets(batch.column("text"))):
                if id2 is None:
                    group, first = (id1, part), shingles
                elif group == (id1, part):
                    common = len(np.intersect1d(first, shingles, assume_unique=True))
                    if 100 * common >= percent * (len(first) + len(shingles) - common) and common:
                        pairs.append((id1, id2))
            yield pa.RecordBatch.from_pydict({"id1": pa.array([p[0] for p in pairs], pa.int64()), "id2": pa.array([p[1] for p in pairs], pa.int64())})

    return linked


def _links(both: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (id1, id2) whose full sets are similar enough, from pairs with both sizes and sketches."""
    sized = both.where(F.least("n1", "n2") * 100 >= F.greatest("n1", "n2") * percent)
    # A text with many partners is compared in parts, each with its own copy of that text.
    parts = materialize(sized.mapInArrow(_plausible(percent), "id1 long, id2 long").withColumn("part", F.pmod(F.xxhash64("id2"), F.lit(PARTS))))
    wanted = parts.select(F.col("id2").alias("id"), "id1", "part", "id2").union(
        parts.select(F.col("id1").alias("id"), "id1", "part", F.lit(None).cast("long")).distinct()
    )
    rows = texts.join(wanted, "id").select("id1", "part", "id2", "text")
    return rows.repartition("id1", "part").sortWithinPartitions("id1", "part", F.col("id2").asc_nulls_first()).mapInArrow(_confirm(percent), "id1 long, id2 long")


def _sets(batches):
    """(id, text_set, n, shingle) for every text; `text_set` tells the sets of a repeated id apart."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        if sets:
            sizes = np.array([len(s) for s in sets])
            sums = np.array([mix(s + _PLACE[21]).sum() for s in sets], np.uint64).view(np.int64)
            rows = np.repeat(np.arange(len(sets)), sizes)
            columns = [batch.column("id").take(pa.array(rows)), pa.array(sums[rows]), pa.array(sizes[rows]), pa.array(np.concatenate(sets).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_set", "n", "shingle"])


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, shingle, place): the shingles of each set of which similar sets must share one.

    `place` counts from a set's most common shingle. Similar sets have at
    least `percent` of each set in common, so their rarest common shingle has
    that place or a later one in both. Shingles of one text only link nothing.
    """
    common = sets.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    order = Window.partitionBy("id", "text_set").orderBy(F.desc("texts"), "shingle")
    placed = sets.join(common, "shingle").withColumn("place", F.dense_rank().over(order))
    return placed.where(F.col("place") * 100 >= F.col("n") * percent).select("id", "n", "shingle", "place")


def _pairs_apart(shared: DataFrame, groups: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that may still be similar enough, among the classes of bands with several groups.

    They meet at their rare shingles, not in the band: texts that are merely
    near one another have common shingles only in what all of them share. Of
    each shingle, the rows of its largest group are met by the other groups'
    rows alone, so a large group isn't compared with itself.
    """
    named = shared.join(groups.select(F.col("node").alias("id"), "component_id"), "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("c"))
    mixed = named.groupBy("band").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high").select("band")
    still_open = materialize(named.join(mixed, "band").select("id", "c").distinct())
    sets = materialize(texts.join(still_open.select("id"), "id").mapInArrow(_sets, "id long, text_set long, n long, shingle long"))
    rare = materialize(rare_shingles(sets, percent).join(still_open, "id"))
    largest = rare.groupBy("shingle", "c").agg(F.count("*").alias("k")).groupBy("shingle").agg(F.max_by("c", F.struct("k", "c")).alias("largest"), F.count("*").alias("groups"))
    others = rare.join(largest.where("groups > 1"), "shingle").where("c <> largest")
    # At their rarest common shingle, two sets have no more in common than its place in either.
    possible = F.expr(
        "x.shingle = y.shingle AND x.c <> y.c AND (y.c = x.largest OR x.id < y.id)"
        f" AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND {100 + percent} * least(x.place, y.place) >= {percent} * (x.n + y.n)"
    )
    pairs = others.alias("x").join(rare.alias("y"), possible).select(F.least("x.id", "y.id").alias("id1"), F.greatest("x.id", "y.id").alias("id2")).distinct()
    return _with_sketches(pairs, classes)


def _with_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (id1, id2) with both sizes and sketches."""
    sketches = classes.select("id", "n", "sketch")
    return pairs.join(sketches.toDF("id1", "n1", "sketch1"), "id1").join(sketches.toDF("id2", "n2", "sketch2"), "id2")


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row: texts linked at `percent` or more, directly or through others.

    `component_id` is the smallest id of the group. A null text or one without
    a word has an empty set and no links. Rows with one id count as one
    document; a row without an id is not linked and has no component. Ids are
    integers.
    """
    texts = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = materialize(texts.mapInArrow(_sketch, "id long, n long, a long, b long, sketch binary"))
    # The sketch depends on the set alone, so grouping by it keeps one row per class on the map side already.
    classes = materialize(sketched.where("n > 0 AND id IS NOT NULL").groupBy("a", "b", "n", "sketch").agg(F.min("id").alias("id")))
    bands = classes.select("id", "sketch").mapInArrow(_bands, "band long, id long")
    several = bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = materialize(bands.join(several, "band").select("band", "id", "first"))
    texts = materialize(texts.join(shared.select("id").distinct(), "id"))

    stars = shared.where("id <> first").select(F.col("first").alias("id1"), F.col("id").alias("id2")).distinct()
    links = materialize(_links(_with_sketches(stars, classes), texts, percent))
    groups = connected_components(links, "id1", "id2")
    groups = connected_components(links.union(_links(_pairs_apart(shared, groups, classes, texts, percent), texts, percent)), "id1", "id2")

    named = classes.join(groups, F.col("id") == F.col("node"), "left").select("a", "b", "n", F.coalesce("component_id", "id").alias("component_id"))
    found = sketched.select("id", "a", "b", "n").join(named, ["a", "b", "n"], "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, row_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The rows of `docs` without all but one document of each near-duplicate group, columns unchanged.

    The document with the smallest id stays. Exact repeats of a whole row are
    removed too; rows without an id stay.
    """
    found = materialize(near_duplicates(docs, row_id, text, percent).select("id", "component_id"))
    key = docs[row_id].cast("long")
    dropped = found.where("id <> component_id").select("id").distinct()
    repeated = found.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id")
    left = docs.join(dropped, key == dropped["id"], "left_anti")
    return left.join(repeated, key == repeated["id"], "left_anti").union(left.join(repeated, key == repeated["id"], "left_semi").distinct())
