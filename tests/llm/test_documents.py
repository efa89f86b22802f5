"""Operators on texts, against brute force on small tables. All texts and personal data are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgekit.llm import language, mixing, neardup, personal, pieces, rules, shards

SCHEMA = "doc_id long, text string, lang string, source string, size string, id string"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark, texts, sources=("a",), langs=("en",)):
    """Documents with two extra columns whose names operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 5, 40, 120]))) for _ in range(40)]
    near = []
    for text in base[:25]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        near.append(" ".join(edited))
    return [*base, *near, *base[:10], base[0].upper(), None, "", " \n ", "one", "one"]


def shingles(text):
    words = re.findall(WORD, (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = neardup.near_duplicates(table(spark, texts)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def related_texts(count):
    """Texts with a common frame that are near one another but below 0.85; every tenth one is a near copy."""
    rng = random.Random(5)
    last = [f"w{i}" for i in range(300)]
    frame = list(last)
    for i in range(count):
        text = list(last if i % 10 == 9 else frame)
        for place in rng.sample(range(60), 1 if i % 10 == 9 else 6):
            text[place * 5] = f"v{rng.randrange(400)}"
        last = text
        yield " ".join(text)


def test_related_texts_are_not_compared_all_with_all(spark, monkeypatch):
    sizes, pairs_apart = [], neardup._pairs_apart

    def counted(*args):
        pairs = pairs_apart(*args)
        sizes.append(pairs.count())
        return pairs

    monkeypatch.setattr(neardup, "_pairs_apart", counted)
    texts = list(related_texts(150))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = neardup.near_duplicates(table(spark, texts), percent=85).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(group))
    assert len(set(group)) == 135
    assert sizes[0] < len(texts) * 2


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "x y z", None])
    repeated = docs.union(docs.where("doc_id = 2")).union(spark.createDataFrame([(None, "a b c d e f", None, None, None, None)], SCHEMA))
    kept = neardup.keep_one_of_each(repeated)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None) == [(False, 0), (False, 2), (False, 3)]
    assert kept.where("doc_id IS NULL").count() == 1


def test_language_of_held_out_texts(spark, sf001):
    found = language.run_language(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    right, total = found.where("held_out").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right / total > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = table(spark, ["the cat and the dog", "le chat et le chien", None, "", "123 !?", "the dog"], langs=("en", "fr"))
    model = language.train(docs)
    got = [r["l"]["lang"] for r in docs.orderBy("doc_id").select(language.language_of(spark, model, "text").alias("l")).collect()]
    assert got == ["en", "fr", "und", "und", "und", "en"]
    assert [r["doc_id"] for r in language.keep_known_languages(docs, model).orderBy("doc_id").collect()] == [0, 1, 5]
    nothing = language.train(docs.limit(0))
    assert docs.select(language.language_of(spark, nothing, "text").alias("l")).first()["l"]["lang"] == "und"


def test_texts_in_an_untaught_language_are_dropped(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("n_chars >= 100")
    kept = language.keep_known_languages(docs, language.train(docs.where("lang <> 'fr'")))
    shares = {r["lang"]: r["kept"] / r["all"] for r in docs.groupBy("lang").agg(F.count("*").alias("all")).join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").na.fill(0).collect()}
    assert shares.pop("fr") < 0.03 and len(shares) == 3 and min(shares.values()) > 0.97


def test_rare_languages_are_learned(spark):
    rare = ["kuu paistaa yli metsän ja järven", "järven yli paistaa kuu ja metsän"]
    common = spark.range(30_000).selectExpr("id + 10 AS doc_id", "'the moon shines over the lake and the wood' AS text", "'en' AS lang")
    docs = common.union(spark.createDataFrame([(i, t, "fi") for i, t in enumerate(rare)], "doc_id long, text string, lang string"))
    model = language.train(docs)
    assert model.languages == ["en", "fi"]
    new = spark.createDataFrame([("metsän yli kuu paistaa",), ("the lake and the moon",)], "text string")
    assert [r["l"]["lang"] for r in new.select(language.language_of(spark, model, "text").alias("l")).collect()] == ["fi", "en"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    texts = [" ".join(["w"] * rng.randint(1, 30)) for _ in range(900)] + [None, ""]
    mixed = mixing.mix(table(spark, texts, sources=("a", "b", None, "c", "a", "a"))).collect()
    assert len(mixed) == len(texts) and all(0 <= r["times"] <= 3 for r in mixed)
    taken, target = collections.Counter(), {}
    for r in mixed:
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - sum(r["size"] for r in mixed)) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 15 for s in target)
    assert mixing.mix(table(spark, [])).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 10)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, mixing.cycling_weights).collect()}
    assert got == pytest.approx({"a": 60, "b": 30, "c": 30})


def expected_spans(text):
    """The fixed patterns by Python's own engine."""
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]
    out = []
    for number, (kind, pattern) in enumerate(patterns):
        for match in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.findall("[0-9]", match[0])]
            luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else False, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((match.start(), number, match.end(), kind))
    return sorted(out)


def test_fixed_patterns_match_on_random_texts(spark):
    rng = random.Random(4)
    parts = ["4111 1111 1111 1111", "+1 (886) 555-6812", "a@b.co", "_x@y.com", "1.2.3.4", "5.6.7.8.9", "255.256.1.1", " ", "-", ".", "@", "é", "😀", "\n", "7", "42", "%", "+", "("]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)] + [None, ""]
    for row in table(spark, texts).select("doc_id", personal.base_spans("text").alias("s")).collect():
        assert [(s["start"], s["kind_no"], s["end"], s["kind"]) for s in row["s"]] == expected_spans(texts[row["doc_id"]])


def test_contexts_reveal_unknown_identifiers(spark):
    badges = ["a@b.co", "c@d.org", "e@f.net", "g@h.com", "EMP-448291", "EMP-99120"]
    texts = [f"fox {i} said my badge no: {b} and went home" for i, b in enumerate(badges)] + [None, "badge 123456 alone"]
    masked = [r["text"] for r in personal.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked == [f"fox {i} said my badge no: <{'EMAIL' if '@' in b else 'OTHER'}> and went home" for i, b in enumerate(badges)] + texts[-2:]


def test_few_known_identifiers_reveal_many_unknown_ones(spark):
    numbers = [f"77{i:04d}" for i in range(60)]  # account and badge numbers made up for the test
    texts = [f"my account no: {n} is new" for n in numbers[:24]] + [f"my account no: {c}@b.co is new" for c in "abcd"]
    texts += [" and ".join(f"her badge id: {n}" for n in [*numbers[24 + 12 * k : 36 + 12 * k], f"{k}@c.org"]) for k in range(3)]
    texts += [f"the sum of {n} is due" for n in numbers[:3]] + ["the sum of all is due"] * 9 + [f"the sum of {c}@d.net is due" for c in "abc"]
    masked = [r["text"] for r in personal.mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[:24] == ["my account no: <OTHER> is new"] * 24
    assert masked[28:31] == [" and ".join(["her badge id: <OTHER>"] * 12 + ["her badge id: <EMAIL>"])] * 3
    assert masked[31:34] == texts[31:34]


def test_trust_settles_at_its_fixed_point(spark):
    rng = random.Random(10)
    edges = {(f"p{rng.randrange(12)}", rng.choice([None, *[f"t{i}" for i in range(40)]])): rng.randint(1, 9) for _ in range(150)}
    seeds = {f"t{i}" for i in range(6)}
    contexts = {c for c, _ in edges}
    trust = dict.fromkeys(contexts, 0.0)
    for _ in range(500):
        best = {t: 1.0 if t in seeds else max(trust[c] for c, u in edges if u == t) if t else 0.0 for t in {t for _, t in edges}}
        trust = {c: sum(n * best[t] for (d, t), n in edges.items() if d == c) / sum(n for (d, _), n in edges.items() if d == c) for c in contexts}
    support = collections.Counter(c for c, t in edges if t)
    got = personal.trusted_patterns(spark.createDataFrame([(c, t, n) for (c, t), n in edges.items()], "context string, token string, n long"), spark.createDataFrame([(t,) for t in seeds], "token string"))
    assert {r["context"]: r["confidence"] for r in got.collect()} == pytest.approx({c: x for c, x in trust.items() if x >= 0.5 and support[c] >= 3}, abs=1e-4)


def test_quality_measures_match_brute_force(spark):
    texts = made_up_texts() + ["a b c d e a b c d e\na b\na b\n\n", "x " * 30, "# $ % one two", "é ß 中"]
    judged = {r["doc_id"]: r for r in rules.judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(judged[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_rules_that_agree_earn_trust(spark):
    rows = [(1, 1, 1)] * 80 + [(-1, -1, 1)] * 10 + [(-1, -1, -1)] * 10
    share, accuracy = rules.estimate_accuracies(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"])
    assert share == pytest.approx(0.8, abs=0.05) and accuracy["a"] > accuracy["c"]


def test_votes_alone_reject_junk_and_keep_clean_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(500)]
    clean = [" ".join(rng.choice(words) for _ in range(rng.randint(20, 80))) for _ in range(380)]
    # deliberately corrupted texts, made up for the test
    junk = [" ".join(rng.choice(words) + rng.choice(["&&&", "***", ""]) for _ in range(40)) for _ in range(10)]
    junk += [" | ".join(rng.choice(words) for _ in range(40)) for _ in range(10)]
    judged = rules.judge_quality(table(spark, clean + junk)).collect()
    assert {r["doc_id"] for r in judged if r["quality"] < 0.5} == set(range(len(clean), len(clean + junk)))


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(6)
    texts = ["x" * rng.randint(0, 99) for _ in range(3000)] + ["copy " * 20] * 1500 + [None]
    by_shard = collections.defaultdict(list)
    for r in shards.balanced_shards(table(spark, texts), 8).collect():
        by_shard[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8 + 200
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    assert shards.balanced_shards(table(spark, []), 8).count() == 0


def test_token_ids_equal_the_librarys_and_decode_back(spark):
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\t", "the", "Hello", "ing", "é", "中文", "😀", "7", "straße", "aaaaaaa", "====", "<s>", "x" * 300]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(800)] + ["", None, " "]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    for row in pieces.encode_documents(table(spark, texts)).collect():
        text = texts[row["doc_id"]]
        assert row["exact"] and row["ids"] == (None if text is None else model.encode(text))


def test_digest_of_no_spans(spark, tmp_path):
    table(spark, [None, "nothing here"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal.run_personal_data(spark, str(tmp_path)).collect()
    assert {r["base_sha256"] for r in rows} == {hashlib.sha256(b"").hexdigest()} and {r["spans"] for r in rows} == {""}
