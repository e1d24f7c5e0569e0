"""Languages of texts: accuracy on held-out documents, mixed texts, and odd rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from podium.llm.language_mixture import fit_languages, identify_languages
from podium.llm.queries import document_languages
from podium.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score int, languages string, slot int"


def frame(spark, rows):
    """Documents with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return fit_languages(read_table(spark, sf001, "documents"))


def test_held_out_documents_are_recognised(spark, sf001):
    known = read_table(spark, sf001, "documents").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(known, "doc_id")
    right, count = found.agg(F.avg(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert count > 100 and right > 0.98
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_mixed_texts_name_each_language_with_its_share(spark, sf001, model):
    docs = read_table(spark, sf001, "documents").where("length(text) between 1500 and 4000")
    text = {r.lang: r.text for r in docs.groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).collect()}
    part = lambda lang, words: " ".join(re.findall(r"[^\W\d_]+", text[lang])[:words])
    rows = [(1, part("en", 150) + "\n" + part("fr", 50), None), (2, part("de", 100) + "\n" + part("es", 90), None), (3, part("es", 200), None)]
    found = {r.doc_id: {p.lang: p.share for p in r.languages} for r in identify_languages(frame(spark, rows), model).collect()}
    assert set(found[1]) == {"en", "fr"} and found[1]["en"] == pytest.approx(0.75, abs=0.08)
    assert set(found[2]) == {"de", "es"} and found[2]["de"] == pytest.approx(0.53, abs=0.08)
    assert found[3] == {"es": 1.0}


def test_odd_rows(spark, model):
    texts = [None, "", " \n", "1234 -- 5", "the", "the", "é" * 50_000, "日本語", "the of and " * 40_000]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "the of and is", None)]
    found = {r.doc_id: r for r in identify_languages(frame(spark, rows), model).collect()}
    assert len(found) == len(rows)
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4 and found[0].score == 0 and found[0].languages == []
    assert found[4][1:] == found[5][1:] and found[4].lang_pred == "en"
    assert found[8].lang_pred == found[None].lang_pred == "en" and found[8].score > found[None].score
    assert all(r.lang_pred in [*model.names, "und"] for r in found.values())


def test_without_rows_or_known_languages(spark, model):
    assert identify_languages(frame(spark, []), model).count() == 0
    nothing = fit_languages(frame(spark, [(1, "the", None), (2, None, "en")]))
    assert nothing.names == []
    assert [r.lang_pred for r in identify_languages(frame(spark, [(1, "the", None)]), nothing).collect()] == ["und"]
