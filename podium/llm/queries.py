"""The operators of this package applied to the corpus tables of a folder.

Each function takes a session and the folder and returns the whole result.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.language_mixture import fit_languages, identify_languages
from podium.llm.lm_scoring import score_by_difference
from podium.llm.middle_fill import fill_in_middle, original_text
from podium.llm.ngram_join import join_near_copies
from podium.llm.packing import pack_documents
from podium.llm.paragraph_dedup import repeated_passages
from podium.llm.periodic_runs import periodic_runs
from podium.llm.piece_encoding import round_trip_pieces
from podium.llm.secret_scan import find_secrets
from podium.llm.top_products import top_products
from podium.llm.toxicity import fit_toxicity, score_toxicity
from podium.llm.url_filter import judge_urls
from podium.llm.vector_join import join_near_vectors
from podium.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> F.Column:
    """One document in five, kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(spark, docs, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return score_toxicity(docs, model).withColumn("held_out", F.coalesce(is_held_out(), F.lit(False)))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, as components."""
    return join_near_copies(spark, read_table(spark, tables_dir, "documents"), width=4, percent=85)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, as components."""
    return join_near_vectors(spark, read_table(spark, tables_dir, "embeddings"), cosine=0.93)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents have."""
    return repeated_passages(spark, read_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, the text they decode to and whether it is the document's."""
    found = round_trip_pieces(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return found.withColumn("n_pieces", F.size("piece_ids"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def quality_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the rest."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    # The labels grow with the documents, so they are joined the same way at every size.
    return score_by_difference(spark, docs, docs.join(good.hint("merge"), "doc_id", "left_semi"), vocabulary("byte_bpe_50k.tiktoken"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of every document, learnt from three quarters of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).withColumn("held_out", held_out)


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(original_text()).alias("restored_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """How many word runs each document has, its most repeated one, and digests of all runs and of the text without repeats."""
    more = lambda best, run: F.when(
        best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best)
    # Runs come by start and period, so the first of equally repeated ones stays.
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.reduce("runs", nothing, more).alias("best"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
