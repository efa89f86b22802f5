"""How toxic a text is: Kneser-Ney models of toxic and of ordinary texts, compared expression by expression.

Each class has a language model over the expressions (words, in lower case) of
its labelled texts. In the manner of Kneser and Ney, an expression counts once
for every text that it occurs in, however often it is repeated there, and every
count is discounted. What the discounts free is spread over all expressions by
their share in the whole corpus. Both classes back off to these same counts, so
an expression too rare to tell anything weighs nothing.

The log-likelihoods under both models are compared per expression, which makes
long and short texts comparable: over the whole text, and over the few
expressions that speak most for the toxic model, since a text is toxic as soon
as some of it is. Labelled texts kept aside turn both numbers into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.language import held_out, letters_of
from lodgekit.llm.strings import SpanHasher, code_points, row_blocks, text_bytes
from lodgekit.operators.materialize import materialize
from lodgekit.session import ship_package

TEACHING_TEXTS = 50_000
ASIDE = 5  # every so many-th labelled text sets the probabilities instead of the models
DISCOUNT = 3
STRONGEST = 2
HASHES = 1 << 40


@dataclass(frozen=True)
class ToxicityModel:
    expressions: np.ndarray  # sorted hashes
    ratios: np.ndarray  # log-likelihood under the toxic model less that under the ordinary one
    rare: float = 0.0  # the same for every other expression
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))  # of 1, the whole text, its strongest expressions


def _expressions(column: pa.Array):
    """(hashes, rows) of each text's distinct words, block by block."""
    data, offsets = text_bytes(column)
    for low, high in row_blocks(offsets):
        points, starts = code_points(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        letters = letters_of(points)
        inside = np.concatenate([[False], letters > 0, [False]])
        border = np.zeros(len(points) + 1, bool)
        border[starts] = True
        first = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
        last = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
        hashes, rows = SpanHasher(letters)(first, last), low + np.searchsorted(starts, first, "right") - 1
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield hashes[new].view(np.int64), rows[new]


def _count_by_class(batches):
    """Per task: in how many toxic and ordinary texts each expression occurs."""
    parts = []
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        parts += [(hashes, toxic[rows]) for hashes, rows in _expressions(batch.column("text"))]
    if parts:
        names, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        toxic = np.bincount(which, np.concatenate([p[1] for p in parts]), len(names)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"expression": names, "toxic": toxic, "ordinary": np.bincount(which, minlength=len(names)) - toxic})


def _counter_of(shared):
    def count(batches):
        """Per task: in how many texts each known expression occurs, and under 0 how many distinct ones all texts hold."""
        known = shared.value
        totals, everything = np.zeros(len(known) + 1, np.int64), 0
        for batch in batches:
            for hashes, _ in _expressions(batch.column("text")):
                totals += np.bincount(_places(known, hashes), minlength=len(known) + 1)
                everything += len(hashes)
        seen = np.flatnonzero(totals[:-1])
        yield pa.RecordBatch.from_pydict({"expression": np.append(known[seen], 0), "n": np.append(totals[seen], everything)})

    return count


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of every hash in the sorted `known`, or len(known)."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _measures(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Per text: 1, the mean log-ratio of its expressions, and that of its STRONGEST ones; 0 without any."""
    out = np.zeros((len(column), 3))
    out[:, 0] = 1
    ratios = np.append(model.ratios, model.rare)
    for hashes, rows in _expressions(column):
        if len(rows):
            ratio = ratios[_places(model.expressions, hashes)]
            order = np.lexsort((-ratio, rows))
            ratio, rows = ratio[order], rows[order]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            sizes = np.diff(first, append=len(rows))
            out[rows[first], 1] = np.add.reduceat(ratio, first) / sizes
            strong = np.arange(len(rows)) - np.repeat(first, sizes) < STRONGEST
            out[rows[first], 2] = np.add.reduceat(ratio * strong, first) / np.minimum(sizes, STRONGEST)
    return out


def _probabilities(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))


def _fit(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held back slightly so that separable texts have a solution."""
    weights = np.zeros(measures.shape[1])
    for _ in range(50):
        p = _probabilities(measures, weights)
        bend = measures.T @ (measures * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, measures.T @ (toxic - p) - 0.1 * weights)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def train(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = TEACHING_TEXTS) -> ToxicityModel:
    """Learn from about `texts` labelled texts of each class, chosen by a hash of the id, or from all if there are fewer.

    Equal texts teach once. The shared counts cover all of `docs`. Labels other
    than 0 and 1, null texts and ids without a document teach nothing. Without
    labelled texts every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(row_id).alias("id"), F.col(label).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, texts / max(sizes.get(1, 1), 1)).otherwise(texts / max(sizes.get(0, 1), 1))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(HASHES)) / HASHES < share)
    corpus = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    # `drawn` holds about 2 * `texts` ids at most, so it can go to every executor.
    first = materialize(corpus.join(F.broadcast(drawn), "id").groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("id", "toxic"), "id").alias("one")).select("one.*"))
    taught = corpus.join(F.broadcast(first), "id")
    aside = F.pmod(F.xxhash64("id", F.lit("aside")), F.lit(ASIDE)) == 0

    spec = "expression long, toxic long, ordinary long"
    counts = materialize(taught.where(~aside).select("text", "toxic").mapInArrow(_count_by_class, spec).groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    totals = counts.agg(*[F.sum(c) for c in ("toxic", "ordinary")], *[F.sum(F.least(c, F.lit(DISCOUNT))) for c in ("toxic", "ordinary")]).first()
    size, freed = np.array(totals[:2], float), np.array(totals[2:], float)
    if not np.nan_to_num(size).all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    telling = counts.where(F.greatest("toxic", "ordinary") > DISCOUNT).toPandas().sort_values("expression")
    names = telling["expression"].to_numpy()
    spread = corpus.select("text").mapInArrow(_counter_of(spark.sparkContext.broadcast(names)), "expression long, n long").groupBy("expression").agg(F.sum("n").alias("n")).toPandas()
    shared = telling[["expression"]].merge(spread, "left").n.to_numpy() / spread.loc[spread.expression == 0, "n"].sum()
    likely = [(np.maximum(telling[c].to_numpy() - DISCOUNT, 0) + freed[i] * shared) / size[i] for i, c in enumerate(("toxic", "ordinary"))]
    model = ToxicityModel(names, np.log(likely[0] / likely[1]), float(np.log(freed[0] / size[0] * size[1] / freed[1])))

    judge = _column(spark, model, "array<double>", lambda m, column: pa.array(list(_measures(column, m))))
    rows = taught.where(aside).select("toxic", judge("text").alias("m")).toPandas()
    weights = _fit(np.stack(rows["m"]), rows["toxic"].to_numpy()) if len(rows) else np.zeros(3)
    return ToxicityModel(names, model.ratios, model.rare, weights)


def _column(spark: SparkSession, model: ToxicityModel, kind: str, work):
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def apply(column: pa.Array) -> pa.Array:
        return work(shared.value, column)

    return apply


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: str | Column) -> Column:
    """The probability that a text is toxic. Null and texts without a word get what an unsuspicious text gets."""
    return _column(spark, model, "double", lambda m, column: pa.array(_probabilities(_measures(column, m), m.weights)))(text)


def run_toxicity(spark: SparkSession, base_dir: str, lowest: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_of(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= lowest).cast("int"))
