"""Text-preparation operators on small made-up tables, compared with plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from parley.llm import (
    compression_quality,
    embedding_dedup,
    host_rules,
    minmax_dedup,
    mixing,
    packing,
    pii,
    sharding,
    token_counts,
    warc,
)
from parley.llm.crf import features, marks_of
from parley.llm.tokens import ByteTokens, load_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, id long, size long, key string, head long, component long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefgéö", k=rnd.randint(1, 7))) for _ in range(400)]
    found = [None, "", " \n\t ", "one", "Two words", "x" * 5_000, "a b " * 3_000, "   b　 c\x1c d", "<|endoftext|> it's 12!!"]
    for n in range(60):
        base = rnd.choices(words, k=rnd.randint(20, 120))
        found.append(" ".join(base))
        if n % 3 == 0:  # near copies with one to many changed words
            for changes in (1, 2, 5, 12):
                copy = list(base)
                for i in rnd.sample(range(len(copy)), min(changes, len(copy))):
                    copy[i] = rnd.choice(words).upper()
                found.append("\n".join([" ".join(copy[:10]), " ".join(copy[10:]), " ".join(copy[:10])]))
    return found + found[10:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", 7, 7, "k", 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_and_counts_equal_whole_text_encoding(docs, nothing, texts):
    slow, fast = load_tokenizer(tokenizer("byte_bpe_50k.json")), ByteTokens(tokenizer("byte_bpe_50k.json"))
    for text in texts:
        assert fast.encode(text or "").tolist() == slow.encode(text or "", add_special_tokens=False).ids
    words = load_tokenizer(tokenizer("word_bpe_49k.json"))
    counted = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), chunk_chars=300, overlap_chars=4)
    for r in counted.collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(words.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_lays_every_id_once(docs, nothing, texts):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, window=256, shard_tokens=3_000).toPandas()
    encode = ByteTokens(path).encode
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.append(encode(texts[doc] or ""), 1).astype("<u4").tobytes()
        assert b"".join(map(bytes, pieces["token_ids"])) == ids
        assert pieces["start"].tolist() == [0, *np.cumsum(pieces["length"]).tolist()[:-1]]
    assert rows["doc_id"].nunique() == len(texts)
    short = 0
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *np.cumsum(pieces["length"]).tolist()[:-1]]
        short += pieces["length"].sum() < 256
    assert short <= 2 + rows["length"].sum() // 3_000
    assert packing.pack_documents(nothing, path).count() == 0


def test_index_returns_the_best_unused_pieces():
    rng = np.random.default_rng(7)
    pieces = [rng.choice(50, rng.integers(1, 40), p=np.arange(1, 51) / 1275) for _ in range(90)] + [np.array([3, 9, 9]), np.array([3, 9, 9])]
    idf = np.linspace(2, .1, 50).astype(np.float32)
    found = packing.ShardIndex(pieces, idf)
    found.unused[:30] = 0
    mean = np.mean([len(p) for p in pieces])
    for seed in range(30):
        def weight(piece, term):
            n = np.sum(pieces[piece] == term)
            return idf[term] * n * 2.2 / (n + 1.2 * (.25 + .75 * len(pieces[piece]) / mean))
        asked = sorted(set(pieces[seed].tolist()), key=lambda t: -weight(seed, t))[:packing.QUERY_TERMS]
        scores = {i: sum(weight(i, t) for t in asked) for i in range(30, len(pieces))}
        best = sorted((s for s in scores.values() if s > 0), reverse=True)[:packing.NEIGHBOURS]
        assert np.allclose([scores[i] for i in found.neighbours(seed)], best, atol=1e-4)


def test_other_terms_ask_when_the_strongest_find_nothing():
    rare = np.arange(packing.QUERY_TERMS)
    found = packing.ShardIndex([np.append(rare, 90), np.array([90, 91]), np.array([91])], np.linspace(2, .1, 92).astype(np.float32))
    found.unused[0] = 0
    assert found.neighbours(0) == [1]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, nothing, texts, width):
    sets = []
    for text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    rows = minmax_dedup.near_duplicates(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert minmax_dedup.near_duplicates(nothing).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (1, 2, None):
        for _ in range(12):
            centre = rng.standard_normal(16)
            rows += [(centre + s * rng.standard_normal(16), label) for s in (0, .05, .1, .15, .2)] + [(centre * 2, label)]
    vectors = [[float(np.float32(x)) for x in v] for v, _ in rows] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    labels = [label for _, label in rows] + [1] * 5
    table = spark.createDataFrame([(i, v, label, 1) for i, (v, label) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<float>, label int, head int")
    n, root, usable = [0] * len(vectors), list(range(len(vectors))), range(len(rows))
    links = [(i, j) for i in usable for j in range(i) if labels[i] is not None and labels[i] == labels[j]
             and np.dot(vectors[i], vectors[j]) / np.linalg.norm(vectors[i]) / np.linalg.norm(vectors[j]) >= 0.98]
    for i, j in links:
        n[i], n[j] = n[i] + 1, n[j] + 1
    for _ in vectors:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    found = embedding_dedup.linked_vectors(table, block=7).collect()
    assert len(links) > 50
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == dict(enumerate(zip(n, root)))


def test_archives_give_back_every_page(spark):
    pages = [(i, None if i % 5 == 0 else f"http://x/\n{i}", t) for i, t in enumerate(
        [None, "", "short", "short", "WARC/1.1\r\n\r\n" * 30, "é漢" * 400, "é漢" * 400, "<p>" * 900])] + [(5, "again", "é漢" * 400)]
    path = warc.scratch_dir(spark, "pages")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_chars=150, chunk_chars=40)
    rows = warc.read_archives(spark, path).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter(
        (i, len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest()) for i, _, t in pages)
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [(5, 5), (6, 5)]
    assert all(r.payload is not None for r in rows if r.record_type == "response")


def test_segments_join_across_files_and_in_any_order(spark, monkeypatch):
    html = "".join(random.Random(3).choices("abcé漢\n", k=9_000))
    monkeypatch.setattr(warc, "FILE_RECORDS", 7)
    path = warc.scratch_dir(spark, "pages")
    warc.write_archives(spark.createDataFrame([(1, "u", html), (2, "v", html[1:])], "page_id long, url string, html string"),
                        path, segment_chars=100, chunk_chars=64)
    assert {(r.page_id, bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()} == {(1, html), (2, html[1:])}
    assert warc.assemble([(2, b"b"), (1, b"a")], 2) == b"ab"
    assert warc.assemble([(1, b"a"), (3, b"b")], 2) is None and warc.assemble([(1, b"a")], 2) is None
    empty = warc.scratch_dir(spark, "pages")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_flow_fills_quotas_with_fresh_words_first():
    assert mixing.route({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 120, "b": 40}) == {("a",): 100, ("a", "b"): 50, ("b",): 10}
    assert mixing.route({("a",): 100}, {"a": 1_000}) == {("a",): 300}
    assert mixing.route({}, {"a": 5}) == {}


def test_mix_meets_its_targets(docs, nothing, texts):
    rows = mixing.mix_documents(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        source = None if r.doc_id % 11 == 0 else f"s{r.doc_id % 3}"
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
    assert len(rows) == len(texts) and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.capped_targets({"a": 10, "b": 1_000, None: 5}) == {"a": 30, None: 15, "b": 970}
    assert mixing.mix_documents(nothing).count() == 0


def test_rules_measure_whole_texts(docs, nothing, texts):
    for r in host_rules.apply_rules(docs).collect():
        words = WORD.findall(text := texts[r.doc_id] or "")
        windows = list(zip(words, words[1:], words[2:]))
        n = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                 len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert host_rules.apply_rules(nothing).count() == 0


def test_shards_are_even_and_gapless(docs, nothing, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert sharding.shard_documents(nothing).count() == 0


def test_patterns_and_tagger_find_personal_data(spark):
    # Made-up addresses and numbers.
    lines = {
        "Mail a.b@x.example.org or call +1 (212) 555-0100.": ["a.b@x.example.org", "+1 (212) 555-0100"],
        "Card 4111 1111 1111 1111 from 10.0.0.1, not 4111111111111112": ["4111 1111 1111 1111", "10.0.0.1"],
        "é Write to bob at example dot com now": ["bob at example dot com"],
        "We sold 1,250 units on 2024-01-02 for 3.99": [],
    }
    table = spark.createDataFrame([(t,) for t in [*lines, None, "", "1" * 50_000]], "text string")
    rows = table.select("text", pii.personal_data(table["text"]).alias("p")).collect()
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.p.spans] == lines.get(r.text, [])
    assert rows[0].p.masked == "Mail [email] or call [phone]."


def test_tagger_reads_long_words_to_their_end():
    # Made-up words: only their last characters differ.
    assert features(marks_of("a-b" * 40 + "12"), None) != features(marks_of("a-b" * 40 + ".x"), None)


def test_compression_tells_junk_from_prose(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 6))) for _ in range(300)]
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in rnd.choices(words, k=60)), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int")
    model = compression_quality.fit_quality(table.where("doc_id < 300"), table)
    scores = model.scores([t for _, t, _ in rows[300:]])
    assert np.mean((scores >= 0.5) == np.array([q == 1 for *_, q in rows[300:]])) > 0.95
    assert 0 <= model.scores([None, ""])[0] <= 1
    assert compression_quality.fit_quality(table.limit(0), table).scores(["x"])[0] == 0.5


def test_spans_of_long_words_take_linear_time():
    assert pii.pattern_spans("a" * 200_000 + "@" + "b" * 200_000) == []
    assert [s for _, s, _ in pii.find_spans(pa.array([None]), pii.default_tagger())] == [[]]
