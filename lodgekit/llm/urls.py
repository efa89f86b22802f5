"""Decide which web addresses to keep: fixed rules first, then a learned score.

The score is a logistic regression over hashed runs of three to five characters
of host and path, trained from a small table of labelled addresses. Its weights
have a fixed number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.strings import SpanHasher, row_blocks, text_bytes

BUCKETS = 1 << 16
RUNS = (3, 4, 5)

#: (verdict, host, start of the path): fits the host and all hosts below it; the longest rule wins.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Words that mark unwanted and ordinary sites in the starter table.
UNWANTED = "adult betting casino cheap-pills crack escort free-money gambling jackpot lottery payday-loan pharma-deals pills poker porn replica-watches sex-chat slots spam-farm torrent viagra warez xxx click-farm".split()
ORDINARY = "archive art bakery blog books city council cooking docs forum garden health history library local mail maps museum music news photos school science shop sports travel university weather wiki work another brother easter father gathering hearth island mother nation northern other river station stone theatre thing thread hatter western winter".split()


def starter_labels() -> list[tuple[str, int]]:
    """A small labelled table of (url, 1 to block or 0 to allow), made from both word lists."""
    forms = ["http://{}.example.com/", "https://www.{}.example.org/en/12", "https://blog.{}.example.net/post?id=3", "http://m.example.com/{}/index.html", "https://{}-online.example.org/fr/7.html"]
    return [(form.format(word), label) for words, label in ((UNWANTED, 1), (ORDINARY, 0)) for word in words for form in forms]


def split_url(url: str) -> tuple[Column, Column]:
    """(host, path): the host in lower case; both empty without `://`."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host, path = (F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: str, path: str, rules: list[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, row, value) of all runs of characters; each row's values have length 1."""
    data, offsets = text_bytes(column)
    buckets, rows = [], []
    for low, high in row_blocks(offsets):
        part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        hasher, row = SpanHasher(part), np.repeat(np.arange(high - low), np.diff(bounds))
        for run in RUNS:
            starts = np.arange(max(len(part) - run + 1, 0))
            starts = starts[row[starts] == row[starts + run - 1]]
            buckets.append((hasher(starts, starts + run) & np.uint64(BUCKETS - 1)).astype(np.int64))
            rows.append(low + row[starts])
    bucket, row = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (buckets, rows))
    return bucket, row, 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(column)), 1))[row]


def _outline(host: str, path: str) -> str:
    return f"^{host}${path}"


def train_url_model(labelled: list[tuple[str, str, int]], rounds: int = 400, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Weights learned from (host, path, 1 to block or 0 to allow); the last one is the intercept."""
    bucket, row, value = _features(pa.array([_outline(h, p) for h, p, _ in labelled], pa.string()))
    wanted, weights = np.array([y for *_, y in labelled], float), np.zeros(BUCKETS + 1)
    for _ in range(rounds if labelled else 0):
        score = np.bincount(row, weights[bucket] * value, len(labelled)) + weights[-1]
        error = wanted - 1 / (1 + np.exp(-score))
        gradient = np.append(np.bincount(bucket, error[row] * value, BUCKETS), error.sum()) / len(labelled)
        weights += rate * gradient - decay * weights
    return weights


def block_chance(spark: SparkSession, weights: np.ndarray, host: str, path: str) -> Column:
    """The probability that an address is unwanted."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def chance(outline: pa.Array) -> pa.Array:
        bucket, row, value = _features(outline)
        return pa.array(1 / (1 + np.exp(-np.bincount(row, shared.value[bucket] * value, len(outline)) - shared.value[-1])))

    return chance(F.concat(F.lit("^"), F.col(host), F.lit("$"), F.col(path)))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]], row_id: str = "page_id", url: str = "url") -> DataFrame:
    """(row_id, host, path, rule, verdict, score) for every row.

    `labelled` is a small table of (url, label). A null address, or one without
    `://`, has an empty host and path, fits no rule and is allowed.
    """
    host, path = split_url("url")
    examples = [tuple(r) for r in labelled.select(host, path, "label").collect()]
    rows = pages.select(F.col(row_id).alias("id"), F.col(url).alias("url")).select("id", host.alias("host"), path.alias("path"))
    scored = rows.withColumn("score", block_chance(pages.sparkSession, train_url_model(examples), "host", "path")).withColumn("found", rule_for("host", "path", rules))
    learned = F.when((F.col("score") >= 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select(F.col("id").alias(row_id), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "score")


def run_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), spark.createDataFrame(starter_labels(), "url string, label int"), RULES)
