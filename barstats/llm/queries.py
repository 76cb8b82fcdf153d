"""The operators applied to whole tables: each query is a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.llm import (
    licenses, near_vectors, nearest_vectors, packing, periodic_runs, quality, repeated_lines,
    repeated_substrings, simhash, token_counts, toxicity, whitening, word_encoding)
from barstats.llm.tables import finite_vector


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Documents whose labels are kept for measuring: one of ``parts``, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxic_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon learned from the labels that are not held out."""
    return toxicity.learn_lexicon(docs, labels.filter(~held_out(3, 1)))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A classifier learned from the labels that are not held out."""
    return quality.fit_quality(docs, labels.filter(~held_out(5, 0)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by exact inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    return toxicity.toxicity(docs, toxic_lexicon(docs, table(spark, data_dir, "labels"))).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to, at a cosine of 0.9."""
    return near_vectors.near_duplicates(table(spark, data_dir, "embeddings"), min_cosine=0.9)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to find those too long for a context of 512 tokens."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), limit=512)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    return quality.quality(docs, quality_model(docs, table(spark, data_dir, "labels"))).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or it itself, already has."""
    return repeated_lines.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show whether text is lost."""
    return word_encoding.round_trip_digests(table(spark, data_dir, "documents"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), max_bits=2, shingle_words=3)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of 1024 tokens, with checksums of the token ids."""
    pieces = packing.packed(table(spark, data_dir, "documents"), capacity=1024, end_id=2)
    return pieces.select(
        "doc_id", "piece", "start", "length", packing.ids_crc32(pieces["ids"]).alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all, each scaled to a variance of one.

    The fit is on whole numbers, floor(64 * x) + 1,000,000, so that its sums are exact.
    """
    whole = lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000
    vectors = table(spark, data_dir, "embeddings").filter(finite_vector("embedding")).select(
        F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("vector"))
    model = whitening.fit_whitening(vectors, components=32)
    measured = model.apply(vectors).select("vec_id", "whitened", whitening.deviation(F.col("vector"), model).alias("deviation"))
    places = measured.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return places.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of words in every document, with digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("size"), run["start"].alias("start"), run["period"].alias("period"))))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "run.start", (-F.col("run.size")).alias("length"), "run.period",
        F.expr("-1000 * run.size div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an earlier one has, as a digest."""
    found = repeated_substrings.without_repeated_substrings(table(spark, data_dir, "documents").select("doc_id", "text"), width=50)
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
