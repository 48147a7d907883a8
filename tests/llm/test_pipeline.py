import corpus_pipeline
from leadlake.llm.batches import whole_rows
from leadlake.sources.landed import read_table


def test_each_stage_keeps_what_it_should(spark, sf001, scratch):
    docs = read_table(spark, sf001, "documents")
    benchmark = read_table(spark, sf001, "benchmark").first().text
    good = docs.join(read_table(spark, sf001, "labels").where("quality = 1"), "doc_id").where("n_chars > 900").first()
    # copies made up for the test: exact, near, and a benchmark passage; then rows with nulls
    extra = [(10 ** 6, good.text + "\n"), (10 ** 6 + 1, good.text + " one more"), (10 ** 6 + 2, benchmark), (10 ** 6 + 3, None), (None, None)]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in extra], docs.schema)
    docs = docs.union(rows).selectExpr("*", "'x' AS score", "1 AS `row`")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "tokens" or docs.columns == columns
    assert all(b <= a for a, b in zip(kept, kept[1:])) and kept[3] == kept[4]
    assert len({good.doc_id, 10 ** 6} & kept[1]) == 1 and 10 ** 6 + 1 in kept[1]
    assert len({good.doc_id, 10 ** 6, 10 ** 6 + 1} & kept[2]) <= 1  # none if an older document is alike
    assert 10 ** 6 + 2 not in kept[3] and len(kept[3]) > 0.5 * len(kept[0])


def test_whole_rows_keep_clashing_names(documents):
    docs = documents(["a"], text_sha256=["t"])
    assert whole_rows(docs).select("row.*").collect() == docs.collect()


def test_nothing_is_lost_without_labels_or_for_a_columns_name(spark, sf001, documents, monkeypatch):
    docs = documents(["a b c d e f g", "a b c d e f g", None], **{"`meta.url`": ["u", "v", None]})
    labels = read_table(spark, sf001, "labels").limit(0)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
    assert corpus_pipeline.good_quality(spark, docs, "").collect() == docs.collect()
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_empty_tables_pass_all_stages(spark, sf001, documents):
    docs = documents(["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).isEmpty()
