import corpus_pipeline


def test_rows_without_or_with_shared_ids_are_judged_alone(spark, tmp_path):
    """Made-up documents: short ones fail the quality rules, two texts share an id, some have none."""
    texts = [" ".join(f"t{n}w{k}" for k in range(80)) for n in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, "short"), (3, texts[1]), (3, "short too"), (4, texts[2]), (5, texts[2]), (None, texts[3]), (None, texts[3] + " end")]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(4, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), name)
    kept = sorted(((r.doc_id, r.text[:4]) for r in docs.collect()), key=str)
    assert kept == [(3, "t1w0"), (4, "t2w0"), (None, "t0w0"), (None, "t3w0")]
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text[:4]) for r in mixed), key=str) == kept
