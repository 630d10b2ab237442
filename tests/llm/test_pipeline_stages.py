"""Stages of the corpus pipeline on small tables. All texts, ids and labels here are
made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomcast.llm import language
from loomcast.llm.support import prepare

DOCS = ("doc_id long, text string, lang string, source string, n_chars int, toxicity string, repeats int, mix double, "
        "`a.b` string, others string")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels: clean ones, insults, copies and odd rows."""
    rng = random.Random(9)
    passage = words(rng, 60)
    rows = []
    for i in range(400):
        text = words(rng, 40) + (" grumble sneer spite" if i % 5 == 0 else "")
        rows.append((i, text + (" " + passage if i in (11, 12, 13) else "")))
    rows += [(400, rows[1][1]), (401, rows[2][1] + " end"), (402, None), (403, ""), (404, " \n"), (None, "no id here"), (3, rows[3][1]),
             (405, passage), (406, "x" * 70_000)]
    extra = [("own", 7, 0.5, "dot", "more")] * len(rows)
    docs = prepare(spark).createDataFrame(
        [(i, t, None if (i or 0) % 9 == 0 else "en", None if (i or 0) % 7 == 0 else f"s{(i or 0) % 3}", len(t or ""), *e)
         for (i, t), e in zip(rows, extra)], DOCS)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(0, 400, 2)], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, rows, passage


def test_stages_keep_columns_and_take_effect(spark, corpus):
    folder, rows, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, names = docs, docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).checkpoint()
        assert after.columns == names and after.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        assert after.where("toxicity <> 'own' or repeats <> 7 or mix <> 0.5 or `a.b` <> 'dot' or others <> 'more'").isEmpty()
        seen[name] = {(r.doc_id, r.text) for r in after.select("doc_id", "text").collect()}
        before = after
    ids = {name: {i for i, _ in found} for name, found in seen.items()}
    clean = {i for i, _ in rows if i is None or i >= 400 or i % 5}
    assert len(clean - ids["toxicity"]) <= 4 and len(ids["toxicity"] - clean) <= 4
    assert ids["toxicity"] - ids["near_duplicates"] == {400, 401} & ids["toxicity"]
    held = [i for i, t in seen["repeated_passages"] if t and passage in t]
    assert held == [11] and 405 not in ids["repeated_passages"]
    assert {402, 403, 404, None} <= ids["repeated_passages"]
    assert ids["source_mix"] <= ids["repeated_passages"] and len(ids["source_mix"]) > 100
    pieces = corpus_pipeline.tokenize(spark, before, folder)
    assert {r.doc_id for r in pieces.where("n_pieces > 0").collect()} == {i for i, t in seen["source_mix"] if t}


def test_empty_documents_pass_every_stage(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_signs_and_digits_are_no_letters(spark):
    rows = [(1, "the cat and the dog"), (2, "le chat et le chien"), (3, "½ ①"), (4, "²"), (5, "12 _ !"), (6, "ª cat")]
    docs = prepare(spark).createDataFrame(rows, "doc_id long, text string")
    model = language.fit_languages(docs.where("doc_id < 3").withColumn("lang", F.when(F.col("doc_id") == 1, "en").otherwise("fr")))
    found = {r.doc_id: (r.lang, r.score) for r in language.detect_languages(docs, model).select("doc_id", "language.*").collect()}
    assert [found[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3 and found[6][0] != "und"
