"""Judge the quality of texts by weak supervision.

Each rule looks at one property of a text and votes good, votes bad, or
abstains. Nobody knows beforehand how far to trust a rule: expectation
maximisation estimates from how the rules agree how often each one votes good,
votes bad or abstains, for good texts and for bad ones. A rare bad vote thus
weighs more than a good vote that nearly every text gets. A text is kept if the
votes make it good with a probability of one half or more.

Everything here is SQL expressions. The votes of all texts are counted by
pattern, of which there are 3 to the number of rules at most; the estimation
works on these counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[^#*$%&|<>]+"
RUN = 5
ROUNDS = 1000
SETTLED = 1e-7
#: Rules are better than chance: of the texts with a bad vote, at least this share is bad.
LEAST_ACCURACY = 0.55
VOTES = (-1, 0, 1)

#: The number of different words grows about as the square root of a text's length.
#: name: (votes good if, votes bad if), over the measures of `text_measures`; a rule abstains if neither holds.
RULES = {
    "word_length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    "symbols": ("n_symbols * 50 <= n_words", "n_symbols * 10 > n_words"),
    "repeated_words": ("n_repeat_words * 20 <= n_words", "n_repeat_words * 5 > n_words"),
    "repeated_lines": ("n_dup_lines * 10 <= n_lines", "n_dup_lines * 3 > n_lines"),
    "letters": ("n_letters * 10 >= word_chars * 9", "n_letters * 4 < word_chars * 3"),
    "variety": ("n_distinct * n_distinct >= 4 * n_words", "n_distinct * n_distinct < n_words"),
}


def _let(value: Column, body) -> Column:
    """body(value), with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """How many words lie in a run of five words that occurs twice or more."""
    count = F.size(words)
    runs = F.transform(F.slice(F.arrays_zip(words, *[F.slice(words, k, count) for k in range(2, RUN + 1)]), F.lit(1), count - RUN + 1), lambda run: F.xxhash64(run))

    def covered(hashes: Column) -> Column:
        def places(rows: Column) -> Column:
            same = F.transform(rows, lambda r, i: F.when((r["h"] == F.get(rows, i - 1)["h"]) | (r["h"] == F.get(rows, i + 1)["h"]), r["at"]))
            return F.sort_array(F.filter(same, lambda at: at.isNotNull()))

        start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("total"))

        def add(state: Column, at: Column) -> Column:
            return F.struct((at + RUN).alias("until"), (state["total"] + F.least(F.lit(RUN), at + RUN - state["until"])).alias("total"))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.aggregate(_let(ordered, places), start, add, lambda state: state["total"])

    return F.when(count >= RUN, _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def text_measures(text: str) -> Column:
    """struct of counts over the whole text; all 0 for null."""

    def long(value: Column, name: str) -> Column:
        return value.cast("long").alias(name)

    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))

    def measures(words: Column) -> Column:
        return F.struct(
            long(F.size(words), "n_words"),
            long(F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")), "word_chars"),
            long(F.length(F.regexp_replace(body, SYMBOL, "")), "n_symbols"),
            long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
            long(_repeated(words), "n_repeat_words"),
            long(F.size(lines), "n_lines"),
            long(F.length(F.regexp_replace(body, r"[^\p{L}]+", "")), "n_letters"),
            long(F.size(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))), "n_distinct"),
        )

    return _let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), measures)


class Trust(NamedTuple):
    """How far to trust a rule."""

    accuracy: float  # share of its votes that are right
    evidence: tuple[float, ...]  # for each of VOTES, log of how much likelier it is for a good text than for a bad one


def estimate_accuracies(votes: DataFrame, rules: list[str], rounds: int = ROUNDS) -> tuple[float, dict[str, Trust]]:
    """(share of good texts, trust in each rule) by expectation maximisation, which ends when the share settles.

    An abstention is no sign of a bad text: at least half of a rule's abstentions
    count as good texts. Only the count of each pattern of votes reaches the driver.
    """
    patterns = votes.groupBy(*rules).agg(F.count("*").alias("texts")).collect()
    texts = np.array([p["texts"] for p in patterns], float)
    given = np.array([[[p[r] == v for v in VOTES] for r in rules] for p in patterns], float).reshape(-1, len(rules), len(VOTES))
    total = np.einsum("p,prv->rv", texts, given)
    share, good, bad = 0.9, np.tile([0.05, 0.15, 0.8], (len(rules), 1)), np.tile([0.4, 0.2, 0.4], (len(rules), 1))
    from_good = total * share
    for _ in range(rounds if len(patterns) else 0):
        score = np.log(share / (1 - share)) + np.einsum("prv,rv->p", given, np.log(good / bad))
        likely = texts / (1 + np.exp(-score))
        from_good = np.einsum("p,prv->rv", likely, given)
        from_good[:, 0] = np.minimum(from_good[:, 0], (1 - LEAST_ACCURACY) * total[:, 0])
        from_good[:, 1] = np.maximum(from_good[:, 1], total[:, 1] / 2)
        good, bad = from_good + 1, total - from_good + 1  # one more each, so that no vote is impossible
        good, bad = good / good.sum(axis=1, keepdims=True), bad / bad.sum(axis=1, keepdims=True)
        before, share = share, min(max((likely.sum() + 1) / (texts.sum() + 2), 0.5), 0.999)
        if abs(share - before) < SETTLED:
            break
    right = from_good[:, 2] + total[:, 0] - from_good[:, 0]
    accuracy = right / np.maximum(total[:, 0] + total[:, 2], 1)
    return float(share), {r: Trust(float(a), tuple(e)) for r, a, e in zip(rules, accuracy, np.log(good / bad).tolist())}


def _good_chance(share: float, trust: dict[str, Trust]) -> Column:
    """Probability that a text is good, from its votes (1 good, -1 bad, 0 none)."""
    score = F.lit(float(np.log(share / (1 - share))))
    for rule, (_, (bad, none, good)) in trust.items():
        score = score + F.when(F.col(rule) == 1, good).when(F.col(rule) == -1, bad).otherwise(none)
    return 1 / (1 + F.exp(-score))


def judge_quality(docs: DataFrame, row_id: str = "doc_id", text: str = "text", rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """(row_id, the measures, one vote per rule, quality) for every row; `quality` is the probability of being good."""
    measured = materialize(docs.select(F.col(row_id).alias("id"), text_measures(text).alias("m")).select("id", "m.*"))
    votes = measured.select("*", *[F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(name) for name, (good, bad) in rules.items()])
    chance = _good_chance(*estimate_accuracies(votes, list(rules)))
    return votes.withColumn("quality", chance).withColumnRenamed("id", row_id)


def run_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document. Very short texts and texts that mostly repeat themselves always fail."""
    judged = judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )
