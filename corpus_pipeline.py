"""Prepare a text corpus for training: identify, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes
what a stage returns and reads it again as the next one's documents, so a failure
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, language, simhash
from wardline.llm.contamination import find_items
from wardline.llm.jobs import ranks_file, read_table
from wardline.llm.line_dedup import remove_repeated_lines
from wardline.llm.tables import written
from wardline.session import new_work_dir

MIN_LANGUAGE_SCORE = 0.1    # share of a text's n-grams that its language must explain


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Null and empty texts, texts without a letter and texts that match none of the corpus's
    languages go; repeated rows are judged alike.  Where no row names a language there is
    nothing to learn from, and all documents stay.
    """
    filters = language.fit_filters(docs)
    if not filters.languages:
        return docs
    told = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    plain = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), "text")
    return language.predict_language(plain, filters).where(told).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one; lengths are renewed.

    Null texts stay null.
    """
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, one document: that with the smallest id, a null id last.

    Rows are told apart by their place, so repeated rows and rows that share an id or have none
    are copies like any other.  Null and empty texts form one group.
    """
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(_texts(rows), shingle_words=3, max_bits=3)
    ids = rows.select("row", F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row").alias("rank"))
    kept = (groups.join(ids, groups.doc_id == ids.row).groupBy("component_id")
            .agg(F.min("rank").alias("rank")).select("rank.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whether they have an id, share one or have none."""
    rows = _numbered(spark, docs)
    found = find_items(_texts(rows), read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("row"))
    return rows.join(found, "row", "left_anti").select("document.*")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row as ``document``, with a number ``row`` of its own, written so that it keeps it."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"),
                       F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"))
    return written(rows, f"{new_work_dir(spark, 'numbered')}/documents")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, with digests of the round trip."""
    return bpe.encode_documents(spark, docs, ranks_file())


STAGES = [
    ("language", keep_identified),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
