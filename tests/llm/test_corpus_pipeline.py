"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, c + " more"), (3, d + " more"), (None, d), (None, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    want = [(None, a), (None, b), (1, c), (1, d), (None, ""), (4, ""), (5, None)]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(want, key=str)
