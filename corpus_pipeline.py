"""From raw documents to packed training sequences, in stages that are each written and reread.

Every stage takes (spark, docs, data_dir) and returns what the next one reads: the columns of
``docs``, with bad rows or lines gone. The last one returns the packed pieces with their token ids. Labels for the two
classifiers come from the ``labels`` table in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.llm import packing, quality, repeated_lines, simhash, toxicity
from barstats.llm.queries import quality_model, table, toxic_lexicon
from barstats.llm.tables import saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, table(spark, data_dir, "labels"))
    return docs.filter(model.score(docs["text"]) >= quality.THRESHOLD)


def harmless_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    lexicon = toxic_lexicon(docs, table(spark, data_dir, "labels"))
    return docs.filter(lexicon.score(docs["text"]) < toxicity.THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Rows without a doc_id stay. Rows that share one count as one document, which stays if any of
    its texts stands for a group, so that no text is lost to a copy beside it.
    """
    groups = simhash.near_duplicates(docs, max_bits=2, shingle_words=3)
    copies = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).filter("copy")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def documents_without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one already has; ``n_chars`` follows the text."""
    cut = repeated_lines.without_repeats(docs, removed="removed lines").drop("removed lines")
    if "n_chars" not in cut.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.packed(docs, capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", harmless_documents),
    ("simhash near-duplicates", distinct_documents),
    ("repeated lines", documents_without_repeats),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
