"""The corpus pipeline: each stage keeps the columns, and its decisions hold for the next."""

from pyspark.sql import functions as F

import corpus_pipeline
from lamina.llm.decontamination import find_leaks
from lamina.llm.texts import table


def test_stages_keep_columns_and_take_effect(spark, sf_small, tmp_path):
    docs = table(spark, sf_small, "documents")
    columns, count = docs.schema, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf_small).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema == columns and 0 < docs.count() <= count, name
            count = docs.count()
        if name == "benchmark decontamination":
            assert find_leaks(docs, table(spark, sf_small, "benchmark")).isEmpty()
    assert docs.select("doc_id").distinct().count() == count
    assert docs.where(~F.col("exact")).isEmpty()
