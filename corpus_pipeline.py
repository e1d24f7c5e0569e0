"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays,
passages that an earlier document has are cut, credentials are masked, and the rest is packed.
Each stage's result is written to the shared work folder and read by the next, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.ngram_join import keep_one_of_each
from podium.llm.packing import pack_documents
from podium.llm.paragraph_dedup import remove_repeats
from podium.llm.queries import is_held_out, vocabulary
from podium.llm.secret_scan import redact_secrets
from podium.llm.toxicity import drop_toxic, fit_toxicity
from podium.llm.work_tables import WorkTables
from podium.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_toxic(docs, fit_toxicity(spark, docs, labels))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all others."""
    return keep_one_of_each(spark, docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages that an earlier one has."""
    return remove_repeats(spark, docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials masked."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(spark, docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in turn to the documents in ``sf_dir``."""
    tables, docs = WorkTables(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
