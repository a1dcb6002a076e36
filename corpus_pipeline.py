"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns of the documents table; the last returns the packing
manifest. ``run`` writes each stage's result to the shared scratch folder, so a
lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exchange import without_ids
from paddock.llm.mixing import mix
from paddock.llm.packing import pack_documents
from paddock.llm.repeats import without_repeats
from paddock.llm.similar import similar_groups
from paddock.llm.storage import corpus_table, stored
from paddock.llm.toxicity import TOXIC_FROM, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    model = train_toxicity(docs, corpus_table(spark, folder, "labels"))
    return docs.withColumn("_toxicity", model.score(F.col("text"))).where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id."""
    groups = similar_groups(docs)
    return without_ids(docs, stored(groups.where("doc_id != component_id").select("doc_id"), "copies"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    cut = without_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix; a document of a second epoch has a second row."""
    return mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
