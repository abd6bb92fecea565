"""Collocations, spelling groups and quality scores against brute force and held-out labels, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import bloom, jobs, language, phrases, quality, spelling, subwords, toxicity


def brute_collocations(documents, support, most):
    """The definition, phrase by phrase, in plain Python integers."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in documents:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        covered = defaultdict(int)
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= support:
                for part in (phrase[:2], phrase[1:]):
                    covered[part] = max(covered[part], a)
        rows = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= support and 100 * covered[phrase] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                     for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, phrase.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(result)


def made_up_texts(seed, rows):
    """Made-up texts: few words, odd spaces and breaks, one hot phrase, nulls and blanks."""
    rng = random.Random(seed)
    words = ["New", "york", "the", "ÉTÉ", "été", "a", "x-1", "of", " ", "city"] + [f"w{i}" for i in range(30)]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r\n"]) for _ in range(rng.randrange(60)))
             for _ in range(rows)]
    texts += ["state of the art " * 40, None, "", " \t ", ".,;", "New York", "New York"]
    return [(t, rng.choice(["en", "en", "de", None])) for t in texts]


@pytest.mark.parametrize("most", [7, 2000])
def test_collocations_match_brute_force(spark, most):
    data = made_up_texts(1, 300)
    df = spark.createDataFrame([(*r, "x") for r in data], "text string, lang string, phrase string").repartition(9)
    got = sorted(tuple(r) for r in phrases.collocations(df, most=most).collect())
    assert got == brute_collocations(data, phrases.SUPPORT, most)
    assert phrases.collocations(df.limit(0)).isEmpty()


def test_phrases_run_across_blocks():
    data = phrases.plain([t or "" for t, _ in made_up_texts(2, 50)])

    def count(size):
        found = Counter()
        for block, length in phrases.blocks(data, size):
            words = phrases.Words(block, length)
            for n in (1, 2, 3):
                firsts = words.firsts(n)
                found.update(block[a:b] for a, b in zip(words.starts[firsts], words.ends[firsts + n - 1]))
        return found

    assert count(10) == count(97) == count(len(data) + 1)


def brute_groups(counts):
    """Every word against every other one."""

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    close = {w: sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: c[0] if c and counts[c[0]] >= 10 * counts[w] else None for w, c in close.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(close[w]), counts.get(form[w]) or 0) for w, n in counts.items())


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(4)
    counts = {"letters": 5000, "lettersx": 400, "letersx": 30, "leterx": 3, "lettres": 3, "ÿletters": 2, "z" * 70: 5, "z" * 71: 90}
    for stem in ("hellooo", "ééaabbcc", "schließlich"):
        for _ in range(120):
            word = list(stem)
            for _ in range(rng.randrange(1, 3)):
                place = rng.randrange(len(word))
                word[place:place + rng.randrange(2)] = rng.choice(["", "a", "o", "é", "oo"])
            counts["".join(word)] = rng.choice([2, 2, 3, 40, 700])
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5)
    got = spelling.spelling_groups(df).fillna({"form": "", "form_n": 0})
    assert sorted(tuple(r) for r in got.collect()) == brute_groups(counts)
    assert spelling.spelling_groups(df.limit(0)).isEmpty()


def test_vocabulary_counts_runs_of_latin_letters(spark):
    df = spark.createDataFrame([("Letters letters1letters", 1), ("ÉCOLEée écoleée Écoleée short", 2), (None, 3), ("", 3), ("ÉCOLEée", 4), ("onceonly", 5)],
                               "text string, n int")
    assert {tuple(r) for r in spelling.vocabulary(df).collect()} == {("letters", 3), ("Écoleée", 3)}


def test_bloom_filters_hold_every_key(spark):
    keys = spark.range(40_000).select((F.col("id") % 3).cast("int").alias("shard"), F.xxhash64("id").bitwiseAND(F.lit((1 << 62) - 1)).alias("key"))
    built = bloom.build(keys, 5)
    rows = keys.toArrow()
    shards, values = rows["shard"].to_numpy(), rows["key"].to_numpy()
    assert built.may_hold(shards, values).all()
    others = np.random.default_rng(0).integers(0, 1 << 62, 50_000)
    assert built.may_hold(1, others).mean() < 0.05 and built.may_hold(4, others).sum() == 0


def test_quality_holds_on_held_out_labels(spark, mid_dir):
    labels = jobs.table(spark, mid_dir, "labels")
    scored = jobs.quality_scores(spark, mid_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.9
    assert scored.score.between(0, 1).all()


def test_quality_learns_from_parts_of_words(spark):
    rng = random.Random(0)
    stem = lambda: "".join(rng.choices("bcdfgklm", k=5))
    made_up = [(" ".join(stem() + (" zqx"[1:] if bad else "ing") for _ in range(20)), 1 - bad, "x") for bad in (0, 1) for _ in range(60)]
    df = spark.createDataFrame(made_up + [(None, 1, "x"), ("text", None, "x")], "text string, quality int, score string")
    model = subwords.fit(df)
    new = spark.createDataFrame([(stem() + "ing",), (stem() + "zqx",), (None,), (" \n",), ("word " * 100_000,)], "text string")
    good, bad, null, blank, long = (r.score for r in subwords.score_quality(new, model).collect())
    assert good > 0.7 > 0.3 > bad and null == blank and 0 <= long <= 1
    assert model.probability("é" * 300_000) == model.probability("é" * 300_000)
    assert subwords.fit(df.limit(0)).probability("any") == 0.5


def test_toxicity_of_two_words_that_are_harmless_apart(spark):
    rng = random.Random(0)

    def made_up(kind):
        words = rng.sample([f"plain{i}" for i in range(300)], 25) + [["river", "stone"], ["river"], ["stone"], []][kind]
        return " ".join(rng.sample(words, len(words))), int(kind == 0)

    rows = spark.createDataFrame([made_up(0 if i % 2 else 1 + i // 2 % 3) for i in range(3000)], "text string, toxic int")
    model = toxicity.fit(rows)
    scores = [[model.score(made_up(kind)[0]) for _ in range(200)] for kind in range(4)]
    assert np.mean(np.array(scores[0]) >= 0.7) > 0.9
    assert np.mean(np.array(scores[1:]) >= 0.7) < 0.05


def test_small_hosts_are_judged_by_the_others_and_large_ones_by_themselves(spark):
    rng = random.Random(1)
    good, bad = "a plain text of some more than ten words, as most of these hosts have it", "& * % | a text with signs * & in place of words % | & *"
    pages = [(f"small{i}", bad if i % 5 == 0 else good) for i in range(400)] + [("large", bad if i % 10 else good) for i in range(60)]
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(rng.sample(pages, len(pages)))], "doc_id int, source string, text string")
    kept = {r.source: r.kept for r in quality.quality_verdicts(df).join(df, "doc_id").select("source", "kept").collect()}
    assert not kept.pop("large") and all(kept.values())


def test_host_rates_match_a_direct_calculation(spark):
    hosts = {"a": (40, 20), "b": (60, 15), "c": (5, 1), "d": (1, 1), None: (20, 6)}
    rows = [(host, i < failed) for host, (n, failed) in hosts.items() for i in range(n)]
    got = quality.host_verdicts(spark.createDataFrame(rows, "host string, rule boolean"), "host", ["rule"]).collect()
    n, x = (np.array([h[i] for h in hosts.values()], float) for i in (0, 1))
    mean = x.sum() / n.sum()
    between = ((n * (x / n - mean) ** 2).sum() - (len(n) - 1) * mean * (1 - mean)) / (n.sum() - (n ** 2).sum() / n.sum())
    strength = mean * (1 - mean) / between - 1
    for row in got:
        size, failed = hosts[row["host"]]
        assert row["rate_rule"] == pytest.approx((failed + mean * strength) / (size + strength))


def test_languages_are_learnt_from_all_parts_of_a_text(spark):
    rng = random.Random(2)
    # Made-up texts: every one opens with the same long notice, and only the rest is in its language.
    words = {"en": ["the", "with", "they", "wood"], "de": ["über", "schön", "zwei", "ich"]}
    rows = [("notice " * 200 + " ".join(rng.choices(words[lang], k=2000)), lang) for lang in words for _ in range(30)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = model.probabilities([" ".join(rng.choices(words[lang], k=50)).encode() for lang in model.languages]).argmax(axis=1)
    assert found.tolist() == [0, 1]
