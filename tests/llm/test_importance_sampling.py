"""Resampling towards a target, compared with a plain computation over whole tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from parley.llm.importance_sampling import cutoff, resample


def plain_resample(docs, target, percent=10, min_words=20, buckets=10_000, seed=2024):
    """(n_features, weight, score, rank) by id."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % buckets for w in word.findall(lowered)]

    found = {i: features(t) for i, t in docs}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for x in target for b in features(x))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    rows = {}
    for i, f in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[:percent * len(able) // 100])}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("percent", [0, 10, 35, 100])
def test_draw_equals_plain_computation(spark, percent):
    rnd = random.Random(percent)
    words = ["".join(rnd.choices("abcXYZé漢09", k=rnd.randint(1, 5))) for _ in range(300)]
    docs = [(i, rnd.choice(" ,\n-").join(rnd.choices(words, k=rnd.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "{|}~ @[ \x7f"), (303, "word " * 20_000)]
    target = [" ".join(rnd.choices(words[:60], k=30)) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, id int, score int").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_resample(docs, target, percent)
    assert len(found) == len(docs)


def test_repeated_rows_keep_the_quota(spark):
    text = "one two three " * 10
    table = spark.createDataFrame([(7, text)] * 9 + [(None, text)], "doc_id long, text string")
    found = resample(table, table.select("text").limit(0), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5] and len(found) == 10
    assert resample(table.limit(0), table).count() == 0


def test_cutoff_is_the_kth_key(spark):
    rnd = random.Random(1)
    keys = [(rnd.randint(-5, 5), i % 90) for i in range(400)]
    ordered = sorted((-score, i) for score, i in keys)
    table = spark.createDataFrame(keys, "score long, id long").repartitionByRange(6, "score").cache()
    for k in (1, 2, 200, 399, 400):
        assert cutoff(table, k) == ordered[k - 1]
