"""Scoring documents by cross-entropy difference between two language models.

One model is estimated on texts of the kind wanted, the other on a background
sample of about as many documents. Both are bigram models over the tokens of one vocabulary, and what
differs in the samples' sizes is scaled away, so that smoothing treats them alike. A document's score is the
mean difference of its tokens' losses: the lower, the more it reads like the target.

A loss is a sum of terms: one for the token, one for the token before it, and one for the
pair, if a sample has it. The first two are as many as the vocabulary has tokens, so every task holds
them. Pairs have counts of their own, in a table that grows with the samples. The most frequent ones, a bounded
number, are also held by all tasks. Only the others are joined, so no join has a key that many rows share. A bitmap of
fixed size tells most pairs without a count apart before that join; with more pairs than it has room for, more take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.known_words import KnownWords
from podium.llm.packing import load_encoding, token_rows, word_encoder
from podium.llm.word_hashes import slices
from podium.llm.work_tables import WorkTables

# Pairs that every task holds.
MOST_FREQUENT = 1 << 19
# Bits that tell which pairs may have a count.
BITS = 1 << 24
# Weight of the token's own frequency in a pair's, and of one unseen token.
PAIR_PRIOR = 2.0
TOKEN_PRIOR = 0.1
# Losses are added up as whole multiples of 1 / UNIT, so that the order of rows makes no difference.
UNIT = 1 << 24
# Counts of the target are kept in the upper half of a number, those of the background in the lower.
HALF = 32
# A pair's code is its first token, moved up by this many bits, and its second.
TOKEN_BITS = 20


def text_pairs(texts: pa.Array, known: KnownWords, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each text's token pairs, and how many each text has. ``edge`` stands before the first and after the last token."""
    rows = list(token_rows(texts, known))
    counts = np.array([len(ids) for ids in rows], np.int64)
    end = np.array([edge], np.uint32)
    tokens = np.concatenate([end, *(part for ids in rows if len(ids) for part in (ids, end))]).astype(np.int64)
    # What comes before a text's first token is the edge that closes the text before it.
    return tokens[:-1] << TOKEN_BITS | tokens[1:], counts + (counts > 0)


def _count(vocabulary: str, edge: int, unit: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(word_encoder(vocabulary))
        for batch in slices(batches):
            pairs, n = np.unique(text_pairs(batch["text"], known, edge)[0], return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs), "n": pa.array(n.astype(np.int64) * unit)})

    return count


def _split(n: Column) -> dict[str, Column]:
    """Counts in the target and in the background."""
    return {"target": F.shiftright(n, HALF), "background": n.bitwiseAND((1 << HALF) - 1)}


def background_sample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """About as many rows of ``docs`` as ``target`` has, or all if that has more, picked by a hash of the row."""
    wanted, every = target.count(), docs.count()
    share = int(min(1.0, wanted / max(1, every)) * (1 << 32))
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)) < share)


def pair_terms(pairs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Terms of the ``pairs``, in units of 1 / UNIT, and the terms of all ``size`` tokens, with a row for each model."""
    counts = np.zeros((2, size))
    token = F.col("pair").bitwiseAND((1 << TOKEN_BITS) - 1).alias("token")
    # One row for each token of the vocabulary at most.
    for row in pairs.groupBy(token).agg(*[F.sum(c).alias(m) for m, c in _split(F.col("n")).items()]).collect():
        counts[:, row.token] = row.target, row.background
    scale = np.array([1.0, max(1, counts[0].sum()) / max(1, counts[1].sum())])[:, None]
    alone = (counts * scale + TOKEN_PRIOR) / ((counts * scale).sum(1, keepdims=True) + TOKEN_PRIOR * size)
    of_tokens = np.log(counts * scale / PAIR_PRIOR + 1) - np.log(alone)
    table = pairs.sparkSession.createDataFrame(pa.table({"token": np.arange(size), "p_target": alone[0], "p_background": alone[1]}))
    known = pairs.withColumn("token", token).join(F.broadcast(table), "token")
    term = lambda m, k: F.round(-F.log(1 + _split(F.col("n"))[m] * float(scale[k, 0]) / (PAIR_PRIOR * F.col(f"p_{m}"))) * UNIT)
    of_pairs = known.select("pair", sum(_split(F.col("n")).values()).alias("n"), *[term(m, k).cast("long").alias(m) for k, m in enumerate(("target", "background"))])
    return of_pairs, np.round(of_tokens * UNIT)


def most_frequent(terms: DataFrame) -> Column:
    """Whether a row of ``terms`` is among the MOST_FREQUENT by ``n``; of equally frequent rows all are or none."""
    least, held = 1 << 62, 0
    for row in terms.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > MOST_FREQUENT:
            break
        least = row.n
    return F.col("n") >= least


def _place(pairs: np.ndarray | Column) -> np.ndarray | Column:
    """A pair's bit in the bitmap. Both tokens take part, so that neither common firsts nor seconds fall together."""
    return (pairs * 31 + pairs % 1048573) % (BITS - 3)


def _bitmap(terms: DataFrame) -> np.ndarray:
    """A bit for each pair's place, set where a pair has it."""
    place = _place(F.col("pair"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    marks = terms.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return bits


def _look_up(vocabulary: str, edge: int, shared):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = KnownWords(word_encoder(vocabulary))
        of_tokens, bits, frequent, *losses = shared.value
        for batch in slices(batches):
            pairs, n = text_pairs(batch["text"], known_words, edge)
            row, total = np.repeat(np.arange(batch.num_rows), n), []
            place = _place(pairs)
            likely = (bits[place >> 6] >> (place & 63)) & 1 > 0
            at = np.minimum(np.searchsorted(frequent, pairs), max(0, len(frequent) - 1))
            known = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            for single, double in zip(of_tokens, losses):
                sums = np.bincount(row, single[pairs & ((1 << TOKEN_BITS) - 1)], batch.num_rows)
                total.append((sums + np.bincount(row[known], double[at[known]], batch.num_rows)).astype(np.int64))
            rest = likely & ~known
            bounds = np.concatenate([[0], np.cumsum(np.bincount(row[rest], minlength=batch.num_rows))]).astype(np.int32)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "n": pa.array(n, pa.int64()),
                    "target": pa.array(total[0]),
                    "background": pa.array(total[1]),
                    "others": pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs[rest])),
                }
            )

    return look_up


def score_by_difference(spark: SparkSession, docs: DataFrame, target: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` of every row of ``docs``.

    ``target`` holds texts of the kind wanted; ``vocabulary`` is a file of byte-pair ranks. Losses are means over a
    document's tokens and its end, in nats; ``score`` is the first less the second. A null or empty text has no losses
    and scores 0. A document that is itself in one of the samples fits that model somewhat better than others of its kind do.
    Repeated rows each keep a row and count each.
    """
    edge = len(load_encoding(vocabulary)[1]) - 1
    tables = WorkTables(spark, "scoring")
    counted = [
        sample.select("text").mapInArrow(_count(vocabulary, edge, unit), "pair long, n long")
        for sample, unit in ((target, 1 << HALF), (background_sample(docs, target), 1))
    ]
    pairs = tables.save(counted[0].unionByName(counted[1]).groupBy("pair").agg(F.sum("n").alias("n")))
    terms, of_tokens = pair_terms(pairs, edge + 1)
    is_frequent = most_frequent(terms)
    held = terms.where(is_frequent).select("pair", "target", "background").toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((of_tokens, _bitmap(terms), *[held[c].to_numpy() for c in held.column_names]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n long, target long, background long, others array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = tables.save(numbered.mapInArrow(_look_up(vocabulary, edge, shared), schema))
    others = rows.select("row", F.explode("others").alias("pair")).join(terms.where(~is_frequent), "pair")
    sums = others.groupBy("row").agg(F.sum("target").alias("more_target"), F.sum("background").alias("more_background"))
    mean = lambda m: (F.when(F.col("n") > 0, F.col(m) + F.coalesce(f"more_{m}", F.lit(0))) / F.col("n") / F.lit(float(UNIT))).alias(f"{m}_loss")
    scored = rows.drop("others").join(sums, "row", "left")
    scored = scored.select("doc_id", F.greatest(F.col("n") - 1, F.lit(0)).alias("n_tokens"), mean("target"), mean("background"))
    return scored.withColumn("score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))
