import corpus_pipeline


def test_every_stage_takes_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert docs.dtypes == first.dtypes
        left.append(docs.count())
    good = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1")
    assert left[0] > left[1] == left[2] > left[3] > 0.5 * left[0]
    assert left[1] > 0.8 * left[0] and good.count() > 0
    packed = corpus_pipeline.run(spark, root)
    assert packed.filter("offset = 0").count() == packed.select("sequence_id").distinct().count()
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_survive_odd_and_empty_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    schema = spark.read.parquet(f"{root}/documents.parquet").schema
    odd = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "a b\nc d\ne f", None, "s", 11), (3, "a b\nc d\ne f", None, "s", None)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert (docs.count() > 0) == bool(rows)
