"""Find personal data: fixed patterns first, then identifiers that stand where such data stands.

The fixed patterns find e-mail and IP addresses, payment cards and phone
numbers. These are the seeds. The two words before a seed are a lexical
pattern ("card number", "reach at"), if a tenth or more of what follows them in
texts with seeds looks like an identifier. Over the whole corpus, every token
that looks like an identifier is linked to the pattern before it, and each
pattern also counts how often any other word follows. Confidence then flows
back and forth until it settles: a pattern is trusted by the share of what
follows it that is trusted, an identifier by the best pattern it follows.
Patterns that reach a high confidence mark the identifiers after them that no fixed pattern knows.

Everything here is SQL expressions. Positions count code points from 0, ends
are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize

#: Kinds in the order in which spans with one start are listed. The patterns
#: find leftmost matches; a start inside a run that has already failed is not
#: tried again, which keeps long runs fast.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9].)(?<![0-9][\x20-].)(?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LEARNED = "other"
MOST_IN_IP = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.|$)){4}$"
#: A word, cut after "=" and ":" so that a label and its value are two tokens.
TOKEN = r"[^\x20\x09-\x0D=:]*[=:]|[^\x20\x09-\x0D=:]+"
#: Tokens that may be identifiers: four digits or more, or an "@" inside.
IDENTIFIER = r"([0-9][^0-9]*+){4}|.@.|^\+[0-9]"
#: Long random strings, such as access keys. They are no personal data by themselves, but seeds.
SECRET = r"[\x22\x27]?(?<![A-Za-z0-9])(?=(?:[A-Za-z]*+[0-9]){4})[A-Za-z0-9]{24,}+"
CHUNK = 64
SETTLED = 1e-6
LEAST_SUPPORT = 3
LEAST_CONFIDENCE = 0.5
LEAST_IDENTIFIER_SHARE = 0.1


def _let(value: Column, body) -> Column:
    """body(value), with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _luhn(digits: Column) -> Column:
    """True if every second digit from the right, doubled, makes the digit sum a multiple of ten."""

    def worth(digit: Column, place: Column) -> Column:
        return F.when(place % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: worth(d.cast("int"), i))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(MOST_IN_IP),
        "card": F.length(digits).between(12, 19) & _luhn(digits),
        "phone": F.length(digits).between(9, 15),
        "secret": F.lit(True),
    }[kind]


def _from_lengths(lengths: Column, body) -> Column:
    """body(before), where before(i) is the sum of the first i lengths.

    Sums of whole chunks are computed once and the rest of a chunk is added up
    for each i, so thousands of spans in one text take time in proportion.
    """

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    def chunk(values: Column, number: Column) -> Column:
        return F.slice(values, number * CHUNK + 1, F.lit(CHUNK))

    def with_sums(values: Column, sums: Column) -> Column:
        whole = F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i)))
        return _let(whole, lambda w: body(lambda i: w[F.floor(i / CHUNK).cast("int")] + total(F.slice(values, F.floor(i / CHUNK).cast("int") * CHUNK + 1, i % CHUNK))))

    def chunks(values: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int")), lambda number: total(chunk(values, number)))
        return _let(sums, lambda s: with_sums(values, s))

    return _let(lengths, chunks)


def _matches(text: Column, pattern: str) -> Column:
    """array(struct(start, end, value, before)) of all matches; `before` is the text since the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values, lambda before, value: F.struct(before.alias("before"), value.alias("value")))

        def spans(pieces: Column) -> Column:
            def one(before: Column, piece: Column) -> Column:
                start = before + F.length(piece["before"])
                return F.struct(start.alias("start"), (start + F.length(piece["value"])).alias("end"), piece["value"].alias("value"), piece["before"].alias("before"))

            lengths = F.transform(pieces, lambda p: F.length(p["before"]) + F.length(p["value"]))
            return _from_lengths(lengths, lambda before: F.transform(pieces, lambda p, i: one(before(i), p)))

        return _let(pieces, spans)

    return _let(found, lambda values: F.when(F.size(values) > 0, placed(values)))


def _last_two(before: Column) -> Column:
    """The last two tokens before a match, lower-cased: its lexical pattern."""
    near = _tokens(F.right(before, F.lit(80)))  # the first of them may be cut off
    tokens = F.when((F.size(near) > 2) | (F.length(before) <= 80), near).otherwise(_tokens(before))
    return F.lower(F.array_join(F.slice(tokens, -2, 2), " "))


def _spans_of(text: Column, number: int, kind: str, pattern: str) -> Column:
    found = _matches(text, pattern)
    if kind in ("email", "phone"):
        found = F.when(text.contains("@" if kind == "email" else "+"), found)
    valid = F.filter(found, lambda m: _valid(kind, m["value"]))

    def named(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"), _last_two(m["before"]).alias("context")
        )

    return F.coalesce(F.transform(valid, named), F.array())


def base_spans(text: str) -> Column:
    """array(struct(start, kind_no, end, kind, value, context)) of the fixed patterns' valid matches, in text order."""
    return F.array_sort(F.concat(*[_spans_of(F.col(text), n, kind, pattern) for n, (kind, pattern) in enumerate(PATTERNS.items())]))


def secret_spans(text: str) -> Column:
    """The same of long random strings."""
    return _spans_of(F.col(text), len(PATTERNS), "secret", SECRET)


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def _clean(token: Column) -> Column:
    """A token as an identifier: lower-cased, without quotes and punctuation around it."""
    return F.lower(F.regexp_replace(token, "^[^A-Za-z0-9+]+|[^A-Za-z0-9]+$", ""))


def _key(row_id: str, text: str) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(F.col(row_id), F.col(text))


def _after_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(context, key, place, token, n) of what follows the patterns in all texts.

    Tokens that look like identifiers keep their text and place; all other
    words of a pattern are only counted, in one row without a token.
    """

    def windows(tokens: Column) -> Column:
        return F.arrays_zip(tokens, F.slice(tokens, 2, F.size(tokens)), F.slice(tokens, 3, F.size(tokens)))

    three = docs.select("key", F.posexplode(_let(_tokens(F.col("text")), windows)).alias("place", "three"))
    named = three.select("key", "place", "three.*").toDF("key", "place", "first", "second", "token")
    words = named.select("key", "place", F.lower(F.concat_ws(" ", "first", "second")).alias("context"), "token").where("token IS NOT NULL")
    likely = F.col("token").rlike(IDENTIFIER)
    kept = [F.when(likely, F.col(c)).alias(c) for c in ("key", "place", "token")]
    return words.join(patterns, "context").select("context", *kept).groupBy("context", "key", "place", "token").agg(F.count("*").alias("n"))


def trusted_patterns(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(context, confidence) of the patterns that earn trust.

    `edges` holds (context, token, n), with a null token for ordinary words, and
    `seeds` the tokens known from the start. A pattern's confidence is the share
    of what follows it that is trusted, and an identifier's trust the confidence
    of its best pattern; seeds are always trusted. Identifiers without a better
    pattern are worth the pattern's own confidence c, so c = (trusted + own * c) / total
    is solved for c at once. What is left to repeat is trust that comes
    from better patterns; it only ever raises a confidence.
    """
    linked = materialize(edges.join(seeds.select("token", F.lit(True).alias("seed")), "token", "left"))
    unseen = linked.where("token IS NOT NULL AND seed IS NULL").select("context", "token", "n")
    sums = linked.groupBy("context").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("seed"), F.col("n")).otherwise(0)).alias("seeds"),
        F.sum(F.when(F.col("token").isNotNull() & F.col("seed").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        F.countDistinct("token").alias("support"),
    )
    alone = F.when(F.col("seeds") > 0, F.col("seeds") / (F.col("total") - F.col("unseen"))).otherwise(0.0)
    patterns, change = materialize(sums.withColumn("confidence", alone)), 1.0
    while change > SETTLED:
        scored = unseen.join(patterns.select("context", "confidence"), "context")
        best = scored.groupBy("token").agg(F.max("confidence").alias("best"), F.min("confidence").alias("worst")).where("best > worst")
        better = scored.join(best, "token").where("best > confidence").groupBy("context").agg(F.sum("n").alias("lent"), F.sum(F.col("n") * F.col("best")).alias("trust"))
        lent, trust = F.coalesce("lent", F.lit(0)), F.coalesce("trust", F.lit(0.0))
        raised = F.when(F.col("seeds") + trust > 0, (F.col("seeds") + trust) / (F.col("total") - F.col("unseen") + lent)).otherwise(0.0)
        patterns = materialize(patterns.withColumnRenamed("confidence", "before").join(better, "context", "left").withColumn("confidence", F.greatest("before", raised)).drop("lent", "trust"))
        change = patterns.agg(F.max(F.abs(F.col("confidence") - F.col("before")))).first()[0] or 0.0
        patterns = patterns.drop("before")
    return patterns.where((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= LEAST_CONFIDENCE)).select("context", "confidence")


def _placed(text: Column, places: Column) -> Column:
    """array(struct(start, kind_no, end, kind)) of the tokens at `places`, by the lengths before them."""

    def spans(both: Column) -> Column:
        def one(before: Column, place: Column) -> Column:
            start = before + F.length(both["gaps"][place])
            end = start + F.length(both["tokens"][place])
            return F.struct(start.alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), end.alias("end"), F.lit(LEARNED).alias("kind"))

        lengths = F.zip_with(F.slice(both["gaps"], F.lit(1), F.size(both["tokens"])), both["tokens"], lambda gap, token: F.length(gap) + F.length(token))
        return _from_lengths(lengths, lambda before: F.transform(places, lambda place: one(before(place), place)))

    return _let(F.struct(F.split(text, TOKEN, -1).alias("gaps"), _tokens(text).alias("tokens")), spans)


def learned_spans(docs: DataFrame, found: DataFrame) -> DataFrame | None:
    """(key, learned): identifiers that only their context gives away, or None if no pattern earns trust.

    `docs` holds (key, text) and `found` (key, spans, secrets), all seeds.
    """
    seeds = materialize(found.select(F.explode(F.concat("spans", "secrets")).alias("s")).select("s.context", _clean(F.substring_index("s.value", " ", 1)).alias("token")).distinct())
    patterns = materialize(seeds.where("context <> ''").groupBy("context").agg(F.count("*").alias("support")).where(F.col("support") >= LEAST_SUPPORT).select("context"))
    if patterns.isEmpty():
        return None
    # Everyday words ("of the") also precede seeds. Texts with seeds tell them apart before all texts are read.
    # Finding the seeds again costs less than sending all texts over the network to join them.
    seeded = docs.where((F.size(base_spans("text")) > 0) | F.col("text").rlike(SECRET))
    likely = F.sum(F.when(F.col("token").isNotNull(), F.col("n")).otherwise(0)).alias("likely")
    followed = _after_patterns(seeded, patterns).groupBy("context").agg(F.sum("n").alias("total"), likely)
    patterns = materialize(followed.where(F.col("likely") >= LEAST_IDENTIFIER_SHARE * F.col("total")).select("context"))
    if patterns.isEmpty():
        return None
    after = materialize(_after_patterns(docs, patterns).withColumn("token", _clean(F.col("token"))))
    edges = after.groupBy("context", "token").agg(F.sum("n").alias("n"))
    trusted = trusted_patterns(edges, seeds.select("token").distinct())
    places = materialize(after.where("token IS NOT NULL").join(trusted, "context").groupBy("key").agg(F.collect_set(F.col("place") + 2).alias("places")))
    if places.isEmpty():
        return None
    return docs.join(places, "key").select("key", _placed(F.col("text"), F.col("places")).alias("learned"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, key, base, spans) for every row: the fixed patterns' spans, and those with the learned ones.

    Each span is struct(start, kind_no, end, kind); learned spans are of kind
    `other` and overlap no fixed one. A null or empty text has none. `key` is a
    hash of id and text.
    """
    texts = docs.select(F.col(row_id).alias("id"), _key(row_id, text).alias("key"), F.col(text).alias("text"))
    found = materialize(texts.select("id", "key", base_spans("text").alias("spans"), secret_spans("text").alias("secrets")))
    learned = learned_spans(texts.select("key", "text"), found)
    base = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"), s["kind"].alias("kind")))
    rows = found.select("id", "key", base.alias("base"))
    if learned is None:
        return rows.withColumn("spans", F.col("base"))
    extra = F.filter(F.coalesce("learned", F.array()), lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return rows.join(materialize(learned.dropDuplicates(["key"])), "key", "left").select("id", "key", "base", F.array_sort(F.concat("base", extra)).alias("spans"))


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in PATTERNS], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in `<EMAIL>`; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], between, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(spans, start, replace, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def mask_personal_data(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with all personal data in `text` replaced by its kind, other columns unchanged."""
    found = find_personal_data(docs, row_id, text).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct(*docs.columns).alias("row"), _key(row_id, text).alias("key")).join(materialize(found), "key", "left")
    masked = F.when(F.size("spans") > 0, _masked(F.col(f"row.{text}"), F.col("spans"))).otherwise(F.col(f"row.{text}"))
    return rows.select(*[masked.alias(c) if c == text else F.col(f"row.{c}") for c in docs.columns])
