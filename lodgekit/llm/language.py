"""Which language a text is written in: multinomial naive Bayes over hashed character trigrams.

Training counts, per language, how often each hashed trigram occurs; a text
then gets the language under which its own trigrams are most probable. Every
letter of a text counts, whatever its length. The matrix of log-probabilities
has a fixed number of buckets per language, 128 KB in all, so it can be sent to
every executor.

The most probable of the known languages need not be the right one: a text may
be in a language that nobody taught. Its trigrams are then unusual for every
known language, which each language's own trigrams tell.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.strings import code_points, row_blocks, text_bytes
from lodgekit.session import ship_package

BUCKETS = 1 << 15
TRAINING_ROWS = 5_000
FEWEST_ROWS = 2
HASHES = 1 << 40
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # one value per language
    log_likelihood: np.ndarray  # languages x BUCKETS

    @cached_property
    def lowest(self) -> np.ndarray:
        """Per language, the mean log-likelihood per letter that a text in it reaches: halfway from chance to what is usual."""
        usual = (np.exp(self.log_likelihood) * self.log_likelihood).sum(axis=1, dtype=np.float64)
        return (usual - np.log(BUCKETS)) / 2


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for every code point, 0 for all that is no letter."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[[not chr(c).isalpha() for c in range(0x110000)]] = 0
    capitals = [c for c in range(0x2000) if len(chr(c).lower()) == 1 and chr(c).isupper()]
    table[capitals] = [ord(chr(c).lower()) for c in capitals]
    return table


def letters_of(points: np.ndarray) -> np.ndarray:
    """The lower-case letter of every code point, 0 where it is no letter."""
    return _letters()[points]


def trigram_buckets(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of the trigram around every letter; a row's ends and non-letters count as blanks."""
    middle = letters_of(points)
    left, right = np.zeros_like(middle), np.zeros_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    left[filled] = 0
    right[offsets[1:][np.diff(offsets) > 0] - 1] = 0
    code = left * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA77) + right * np.uint32(0xC2B2AE3D)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    keep = np.flatnonzero(middle)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return (code[keep] >> np.uint32(17)).astype(np.int64), rows[keep]


def _count_trigrams(batches):
    """Per task: how often each bucket occurs in each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        names = np.array(batch.column("lang").to_pylist(), object)
        for low, high in row_blocks(offsets):
            points, starts = code_points(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            bucket, row = trigram_buckets(points, starts)
            for name in set(names[low:high]):
                counts = np.bincount(bucket[names[low:high][row] == name], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()), "bucket": seen, "n": counts[seen]})


def train(labelled: DataFrame, row_id: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn each language from about `rows` of its rows, chosen by a hash of `row_id`, or from all if it has fewer.

    Rows without a text or a language teach nothing. A language is learned if it
    labels two rows or more, however many rows other languages have; a label that
    occurs once is taken for a slip. Without any labelled row the model knows no
    language.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    shares = known.groupBy("lang").count().where(F.col("count") >= FEWEST_ROWS).orderBy("lang").collect()
    names = [r["lang"] for r in shares]
    thinned = [F.lit(x) for r in shares if r["count"] > rows for x in (r["lang"], HASHES * rows // r["count"])]
    part = F.pmod(F.xxhash64("id"), F.lit(HASHES)) < F.coalesce(F.create_map(*thinned)[F.col("lang")], F.lit(HASHES)) if thinned else F.lit(True)
    sample = known.where(F.col("lang").isin(names) & part).select("text", "lang")
    counts = sample.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(names), BUCKETS), 0.5)
    table[counts["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"].to_numpy()
    prior = np.array([r["count"] for r in shares], float)
    return LanguageModel(names, np.log(prior / max(prior.sum(), 1)), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def score_texts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the most probable language or -1, its posterior probability, are the letters usual for it) for every text."""
    data, offsets = text_bytes(column)
    best, score, usual = np.full(len(column), -1), np.zeros(len(column)), np.zeros(len(column), bool)
    for low, high in row_blocks(offsets) if model.languages else ():
        points, starts = code_points(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        bucket, row = trigram_buckets(points, starts)
        if not len(row):
            continue
        first = np.flatnonzero(np.diff(row, prepend=-1))
        sums = np.stack([np.add.reduceat(p[bucket], first, dtype=np.float64) for p in model.log_likelihood], axis=1) + model.log_prior
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        top = sums.argmax(axis=1)
        per_letter = (sums.max(axis=1) - model.log_prior[top]) / np.diff(first, append=len(row))
        best[low + row[first]] = top
        score[low + row[first]] = 1 / chances.sum(axis=1)
        usual[low + row[first]] = per_letter >= model.lowest[top]
    return best, score, usual


def language_of(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """struct(lang, score, usual): the text's most probable language and its probability among the known ones.

    `usual` is false if the text is unlike that language, as one in an unknown
    language is. A null text, or one without a letter, is `und` with score 0.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, usual boolean")
    def language(column: pa.Array) -> pa.Array:
        best, score, usual = score_texts(column, shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(usual)], ["lang", "score", "usual"])

    return language.asNondeterministic()(text)  # else a filter on the result would run it a second time


def held_out(row_id: str) -> Column:
    """True for the quarter of ids that training leaves out, so that accuracy can be measured there."""
    return F.pmod(F.crc32(F.coalesce(F.col(row_id).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def run_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_languages(docs: DataFrame, model: LanguageModel, lowest: float = 0.5) -> DataFrame:
    """The rows whose text is like a known language, and in it with probability `lowest` or more, columns unchanged."""
    found = docs.select(F.struct(*docs.columns).alias("row"), language_of(docs.sparkSession, model, "text").alias("found"))
    return found.where(F.col("found.usual") & (F.col("found.score") >= lowest)).select("row.*")
