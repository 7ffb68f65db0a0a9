"""The corpus pipeline on a few made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").first().text
    text = docs.where(F.length("text") > 500).orderBy("doc_id").first().text
    added = [(9001, text), (9002, "12 34 *** 56"), (9003, f"Something of its own comes before it.\n{item}"), (9004, None)]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables_dir)
        assert after.columns == docs.columns
        docs = after.cache()
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert 9002 not in left[0] and 9004 not in left[0] and {9001, 9003} <= set(left[0])
    assert set(left[1]) == set(left[0]) and len(left[1][9001]) < 30
    assert 9003 not in left[3]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert tokens.count() == docs.count()


def run_stage(name, spark, docs, tables_dir):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, tables_dir)


def test_a_corpus_without_language_labels_passes(spark, odd_docs, tables_dir):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert run_stage("language", spark, docs, tables_dir).count() == docs.count()


def test_texts_in_no_known_language_go(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("lang is not null and n_chars > 300")
    # Without a label, so that nothing is learned from it.
    strange = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn(
        "lang", F.lit(None).cast("string")).withColumn("text", F.lit("日本語の文章です。" * 50))
    left = run_stage("language", spark, docs.union(strange), tables_dir)
    assert left.count() == docs.count() and left.where("doc_id = -1").count() == 0


def test_each_group_of_copies_keeps_one_row(spark, odd_docs, tables_dir):
    docs = odd_docs.union(odd_docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    only_null = odd_docs.where("doc_id = 11").withColumn("doc_id", F.lit(None).cast("long")).withColumn(
        "text", F.lit("A text of its own that no other row repeats, and whose row has no id at all"))
    left = run_stage("near duplicates", spark, docs.union(only_null), tables_dir).collect()
    ids = [r.doc_id for r in left]
    assert ids.count(1) == 1 and 2 not in ids and ids.count(8) == 1
    assert [r.text for r in left if r.doc_id is None] == [only_null.first().text]


def test_rows_without_an_id_are_searched_for_benchmark_items(spark, odd_docs, tables_dir):
    item = spark.read.parquet(f"{tables_dir}/benchmark.parquet").first().text
    leaked = odd_docs.where("doc_id = 12").withColumn("text", F.lit(f"Some words before.\n{item}"))
    docs = odd_docs.union(leaked).union(leaked.withColumn("doc_id", F.lit(None).cast("long")))
    left = run_stage("benchmark", spark, docs, tables_dir)
    assert left.count() == odd_docs.count() and left.where("doc_id = 12").count() == 1


def test_stages_take_an_empty_table(spark, no_docs, tables_dir):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, tables_dir).count() == 0, name
