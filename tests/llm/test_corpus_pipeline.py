import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, docs, prose, junk, scratch, tokenizer_path):
    clean = [(i, prose(i, 80), f"s{i % 3}") for i in range(300)]
    poor = [(1000 + i, junk(i, 80), "s0") for i in range(100)]
    copies = [(2000 + i, prose(i, 80).upper() if i % 2 else prose(i, 80) + " more", "s1") for i in range(50)]
    docs(clean + poor + copies).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(300)] + [(1000 + i, 0) for i in range(100)],
                          "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, scratch)
        assert name == "packing" or result.columns == table.columns
        result.write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        after[name] = [r.doc_id for r in table.select("doc_id").collect()]
    assert not set(after["quality"]) & {i for i, _, _ in poor}
    assert len(set(after["quality"]) & {i for i, _, _ in clean}) >= 295
    assert len(after["near_dedup"]) == len(set(after["near_dedup"]))
    numbers = [i % 2000 for i in after["near_dedup"] if i < 1000 or i >= 2000]
    assert len(numbers) == len(set(numbers))
    assert set(after["packing"]) == set(after["mixing"])


def test_run_returns_the_packed_pieces(spark, docs, prose, scratch, tokenizer_path):
    docs([(i, prose(i)) for i in range(30)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(30))
