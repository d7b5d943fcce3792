import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from chronolink.llm import packing


def test_pipeline_keeps_clean_documents_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    lost = docs.join(clean, "doc_id", "left_anti").join(labels, "doc_id")
    assert lost.filter("toxic = 0").count() <= 0.02 * docs.count()
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("sum"))
    assert ends.filter("end <> sum or end > 4096").isEmpty()
    assert packed.select("doc_id").distinct().count() > 0.7 * docs.count()


def test_packed_pieces_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(packing.default_vocabulary())
    texts = ["Some words to pack", "", None, "one more " * 3000]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: exact.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for i, t in enumerate(texts)}
