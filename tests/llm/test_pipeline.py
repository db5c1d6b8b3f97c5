"""The whole preparation of a corpus, over odd documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_takes_odd_documents(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))
    copied = prose(80)
    texts = [None, "", " \n", copied, copied, copied + " again", "x" * 400_000, prose(30_000), *[prose(60) for _ in range(40)], "hateful trash " * 9]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["web", "books", None]), None, "extra") for i, t in enumerate(texts)]
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i == 48)) for i in range(0, 49, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "tokens"]
    kept = [r.doc_id for r in found.collect()]
    assert set(kept) <= set(range(49)) and len({3, 4, 5} & set(kept)) <= 1 and len(set(kept)) > 20
