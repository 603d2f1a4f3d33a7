"""The corpus pipeline on a small made-up folder with odd rows."""

import random

import corpus_pipeline


def _texts(n, seed):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(500)]
    return [" ".join(rnd.choices(words, k=80)) for _ in range(n)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicate_stage_judges_rows_not_ids(spark):
    a, b, c, d = _texts(4, 1)
    near = " ".join(a.split()[:-1] + ["changed"])
    rows = [(1, a), (2, near), (None, a), (None, b), (None, c), (7, c), (7, d), (8, None), (None, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA).repartition(3)
    kept = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(t or "" for t in kept if t not in (a, near)) == sorted([b, c, d, "", "", ""])
    assert sum(t in (a, near) for t in kept) == 1


def test_all_stages_run_and_keep_good_text(spark, tmp_path):
    good, bad = _texts(60, 2), [t.upper().replace(" ", "!! ") for t in _texts(60, 3)]
    texts = good + bad + good[:20] + [None, "", "write to someone@mail.example now " + _texts(1, 5)[0]]
    docs = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {r.doc_id for r in pieces}
    assert packed and not packed & set(range(60, 120))
    assert len(packed & {*range(60), *range(120, 140)}) >= 50
    for i in range(20):
        assert not {i, 120 + i} <= packed


def test_an_empty_table_passes_every_stage(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
