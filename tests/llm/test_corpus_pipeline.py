"""The pipeline's stages on rows whose ids repeat or are missing."""

import corpus_pipeline


def test_rows_are_dropped_by_row_and_not_by_id(spark, tmp_path):
    """All texts are made up for the test."""
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    item = text("item", 12)
    rows = [
        (1, text("a")),
        (1, text("a")),  # a row loaded twice
        (2, text("a")),
        (2, text("b")),  # shares its id with a copy
        (3, text("c", 80)),
        (3, text("c", 80) + " end"),  # near copies with one id
        (None, text("d")),
        (None, text("d")),
        (None, text("e") + " " + item),
    ]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = tables["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
    left = sorted((r.doc_id or 0, r.text.split()[0]) for r in docs.collect())
    assert left == [(0, "d0"), (1, "a0"), (2, "b0"), (3, "c0")]
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in packed.where("start = 0").collect()) == [0, 1, 2, 3]


def test_own_columns_survive_the_classifier(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    own = "doc_id long, text string, score double, held_out string, predicted int, row_no int, row string"
    docs = spark.createDataFrame([(1, "a b c", 77.0, "x", 9, 5, "y"), (None, None, None, None, None, None, None)], own)
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.select(docs.columns).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
