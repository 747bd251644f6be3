"""The corpus pipeline from raw documents to packed sequences, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardflow.llm.tables import staged, table


def test_every_stage_takes_effect_and_keeps_the_rest(spark):
    base = data_dir("sf0.001")
    docs = table(spark, base, "documents")
    columns, kept = docs.columns, {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept[name] = staged(stage(spark, docs, base), name)
        if name != "packing":
            assert docs.columns == columns
    ids = {name: {r[0] for r in rows.select("doc_id").collect()} for name, rows in kept.items()}
    order = list(ids)
    assert all(ids[b] <= ids[a] for a, b in zip(order, order[1:]))

    # near copies go, but every text keeps a copy that is as good
    copies = kept["toxicity"].join(kept["near_duplicates"].select("text"), "text", "left_anti")
    assert ids["toxicity"] > ids["near_duplicates"] and copies.count() < len(ids["toxicity"]) / 2
    assert kept["near_duplicates"].select("text").distinct().count() == kept["near_duplicates"].count()
    # redaction drops no document, and leaves no plain address
    assert ids["personal_data"] == ids["decontamination"] == ids["packing"]
    assert kept["personal_data"].where(F.col("text").rlike(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[a-z]")).count() == 0
    assert kept["personal_data"].where(F.length("text") != F.col("n_chars")).count() == 0
    # packed sequences have no gaps and are not overfull
    used = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where((F.col("n") != F.col("end")) | (F.col("n") > 2048)).count() == 0
