"""The languages of a text and how much of it is in each.

Every language has a model of three-byte runs of letters, which gives a word's
likelihood in that language. A text is seen as a mixture: each word comes from
one of the languages, with a share that is the same for the whole text.
Expectation-maximisation finds the shares under which the text is likeliest.
More languages always fit better, so each one beyond the first has to earn
a penalty that grows with the logarithm of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.word_hashes import slices, text_buffer

# Places for letter runs in a language's model; runs that share one count together.
SLOTS = 1 << 17
SMOOTHING = 0.1
ROUNDS = 30
# Log-likelihood that a further language has to add for each unit of the logarithm of the number of words.
PENALTY = 4.0
UNDETERMINED = "und"

# Letters in lower case; bytes from 128 on belong to letters, all others part words.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Languages(NamedTuple):
    """Names and, for each, the log-likelihood of a letter run by its slot."""

    names: list[str]
    scores: np.ndarray


class LetterRuns(NamedTuple):
    """Slots of all letter runs of some texts, where each word's runs begin, and where each text's words begin."""

    slots: np.ndarray
    words: np.ndarray
    texts: np.ndarray


def letter_runs(texts: pa.Array) -> LetterRuns:
    """Runs of three letters in every word, its ends counting as letters too."""
    data, offsets = text_buffer(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    low, high = int(offsets[0]), int(offsets[-1])
    rows = offsets - low + np.arange(len(offsets))
    # A space before each text and one at the very end.
    letters = np.full(high - low + len(offsets), 32, np.uint32)
    body = np.ones(len(letters), bool)
    body[rows] = False
    letters[body] = _LETTERS[data[low:high]]
    centre = np.flatnonzero(letters != 32)
    code = (letters[centre - 1] << 16) | (letters[centre] << 8) | letters[centre + 1]
    slots = (code * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
    words = np.flatnonzero(letters[centre - 1] == 32)
    return LetterRuns(slots.astype(np.int64), words, np.searchsorted(centre[words], rows))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            counts = np.bincount(letter_runs(batch.filter(pc.equal(batch["lang"], lang))["text"]).slots, minlength=SLOTS)
            totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(slots), pa.string()), "slot": slots.astype(np.int32), "n": counts[slots]})


def fit_languages(docs: DataFrame) -> Languages:
    """Learn a model of each ``lang`` from the ``text`` of every row that has both.

    Each task adds up its counts first, and a model has at most SLOTS of them, so little is shuffled or held by the driver.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    langs = counts["lang"].to_pylist()
    names = sorted(set(langs))
    found = np.full((len(names), SLOTS), SMOOTHING)
    if names:
        found[np.searchsorted(names, langs), counts["slot"].to_numpy()] += counts["n"].to_numpy()
    return Languages(names, np.log(found / found.sum(1, keepdims=True)).astype(np.float32))


def fit_shares(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares of the ``allowed`` languages and its log-likelihood under them.

    ``likely`` has a row for each language and a column for each word; ``first`` says where each text's
    words begin, and no text is without any.
    """
    sizes = np.diff(np.append(first, likely.shape[1]))
    shares = allowed / allowed.sum(0)
    for _ in range(ROUNDS):
        parts = likely * np.repeat(shares, sizes, axis=1)
        total = parts.sum(0)
        new = np.add.reduceat(parts / total, first, axis=1) / sizes
        done = np.abs(new - shares).max(initial=0) < 1e-3
        shares = new
        if done:
            break
    total = (likely * np.repeat(shares, sizes, axis=1)).sum(0)
    return shares, np.add.reduceat(np.log(total, dtype=np.float64), first)


def mixtures(runs: LetterRuns, model: Languages) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the chosen languages of each text, and their shares when all languages may take part.

    All texts have words. The latter start from half a word for every language, so they stay careful on short texts.
    """
    first, count = runs.texts[:-1], len(runs.texts) - 1
    logs = np.stack([np.add.reduceat(scores[runs.slots], runs.words) for scores in model.scores])
    best = logs.max(0)
    # No word is impossible in any language, however long it is.
    likely = np.exp(np.maximum(logs - best, -30))
    sizes = np.diff(runs.texts)
    everywhere = np.ones((len(model.names), count))
    all_shares, all_fit = fit_shares(likely, first, everywhere)
    single = np.add.reduceat(np.log(likely, dtype=np.float64), first, axis=1)
    chosen = np.zeros_like(all_shares)
    chosen[single.argmax(0), np.arange(count)] = 1
    score, cost = single.max(0), PENALTY * np.log1p(sizes)
    rank = (-all_shares).argsort(0, kind="stable").argsort(0, kind="stable")
    for size in range(2, len(model.names) + 1):
        # No set of this size fits better than all languages together.
        open_texts = np.flatnonzero(all_fit - cost * (size - 1) > score)
        if not len(open_texts):
            break
        member = np.zeros(count, bool)
        member[open_texts] = True
        starts = np.concatenate([[0], np.cumsum(sizes[open_texts])])[:-1]
        shares, fit = fit_shares(likely[:, np.repeat(member, sizes)], starts, (rank[:, open_texts] < size) * 1.0)
        better = fit - cost[open_texts] * (size - 1) > score[open_texts]
        chosen[:, open_texts[better]] = shares[:, better]
        score[open_texts[better]] = (fit - cost[open_texts] * (size - 1))[better]
    return chosen, (all_shares * sizes + 0.5) / (sizes + 0.5 * len(model.names))


def identify_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` of every row of ``docs``.

    ``languages`` lists the languages found in the text with their shares, the largest first, and
    ``lang_pred`` is the first of them. ``score``, from 0 to 1, is its share when every language may take
    part; it is lower where little text speaks for it. A text that is null or has no letter is ``und`` with a
    score of 0, as is every text under a model without languages. Repeated rows each keep a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, found = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            readable = np.flatnonzero(batch["has_letter"].to_numpy(zero_copy_only=False)) if model.names else np.zeros(0, int)
            if len(readable):
                chosen, careful = mixtures(letter_runs(batch["text"].take(pa.array(readable))), model)
                top = chosen.argmax(0)
                scores[readable] = careful[top, np.arange(len(top))]
                for i, text, order in zip(readable.tolist(), range(len(top)), (-chosen).argsort(0, kind="stable").T.tolist()):
                    found[i] = [{"lang": model.names[k], "share": float(chosen[k, text])} for k in order if chosen[k, text] > 0]
                    names[i] = found[i][0]["lang"]
            shares = pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names), "score": scores, "languages": shares})

    schema = f"doc_id {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letters).mapInArrow(identify, schema)
