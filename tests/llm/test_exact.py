import re

from leadlake.llm import exact, queries
from tests.oracle import assert_same


def test_matches_reference_sql(spark, sf01):
    assert_same(queries.exact_duplicates(spark, sf01), queries.EXACT_DUPLICATES_SQL, sf01)


def test_groups_ties_and_empty_texts(documents):
    texts = ["a b", "ab", "a  b", None, "", " \n", "Ab", "a b", "a\u00a0b"]
    rows = {r.doc_id: r for r in exact.exact_duplicates(documents(texts), capacity=2).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {0: 2, 1: 2, 2: 2, 7: 2, 3: 5, 4: 5, 5: 5, 6: 6, 8: 8}
    assert [i for i, r in sorted(rows.items()) if r.kept] == [2, 5, 6, 8]
    assert rows[0].group_size == 4 and rows[3].text_sha256 == rows[5].text_sha256


def test_overfull_buckets_split(documents, scratch):
    docs = documents([f"text {i % 60}" for i in range(100)] + [None])
    exact.build_index(docs, scratch + "/i", capacity=5)
    sizes = docs.sparkSession.read.parquet(scratch + "/i/buckets").groupBy("bucket").count().collect()
    assert len(sizes) > 12 and max(r["count"] for r in sizes) <= 5
    assert exact.look_up(docs, scratch + "/i").count() == 101


def test_lookup_reads_only_the_buckets_it_needs(documents, scratch):
    docs = documents([f"text {i}" for i in range(100)])
    exact.build_index(docs, scratch + "/i", capacity=5)
    few = documents(["text 7", "text7"])
    needed = exact.buckets_of(few, scratch + "/i")
    found = exact.look_up(few, scratch + "/i")
    assert len(needed) == 1 and {(r.doc_id, r.keep_id) for r in found.collect()} == {(0, 7), (1, 7)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*bucket#\d+ = {needed[0]}", plan)
    assert exact.look_up(documents(["unknown"]), scratch + "/i").count() == 0
    assert exact.look_up(few.limit(0), scratch + "/i").count() == 0


def test_empty_table_and_rows_without_id(documents, spark):
    assert exact.exact_duplicates(documents(["x"]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (3, "a")], "doc_id long, text string")
    assert sorted((r.text_sha256, str(r.keep_id), r.kept) for r in exact.exact_duplicates(docs).collect()) == sorted(
        [(exact_sha("a"), "3", False), (exact_sha("a"), "3", True), (exact_sha("a"), "3", True),
         (exact_sha("b"), "None", True)])


def exact_sha(text):
    import hashlib
    return hashlib.sha256(text.encode()).hexdigest()
