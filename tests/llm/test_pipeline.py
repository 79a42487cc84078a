"""The corpus pipeline and each of its stages (all texts made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from test_operators import prose

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCUMENT)


def kept(df):
    assert df.columns == pipeline.COLUMNS
    return {r.doc_id: r.text for r in df.collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == pipeline.COLUMNS
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").join(docs.select("doc_id"), "doc_id")
    share = dict(labels.join(left.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left")
                 .groupBy("toxic").agg(F.avg(F.coalesce("stays", F.lit(0)))).collect())
    assert share[0] > 0.97 and share[1] < 0.1  # some labels call junk text toxic that holds nothing offensive


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = prose(1, 300)
    docs = documents(spark, [(4, text), (2, text), (3, text.replace(" ", "  ", 9) + " more"), (5, prose(2, 300)), (6, None), (7, ""),
                             (None, text), (5, prose(2, 300))])
    assert sorted(kept(pipeline.drop_near_duplicates(spark, docs, "")), key=str) == [2, 5, 6, 7, None]


def test_passages_that_came_earlier_are_cut(spark):
    passage, own = prose(3, 60), prose(4, 80)
    docs = documents(spark, [(1, own + " " + passage), (2, passage), (3, prose(5, 40) + passage + prose(6, 40)), (4, None), (5, "")])
    left = pipeline.cut_repeats(spark, docs, "")
    assert left.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert kept(left) == {1: own + " " + passage, 3: prose(5, 40) + prose(6, 40), 4: "", 5: ""}


def test_benchmark_text_goes(spark, tmp_path):
    item = prose(7, 30)
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, prose(8, 50) + " " + item), (2, prose(9, 50)), (3, None), (4, prose(8, 900) + " " + item)])
    assert set(kept(pipeline.drop_contaminated(spark, docs, str(tmp_path)))) == {2, 3, 4}


def test_tokens_decode_to_the_text(spark):
    rows = pipeline.tokenize(spark, documents(spark, [(1, prose(1, 50)), (2, None), (3, "naïve 漢字 \U0001f600\n\n")]), "").collect()
    assert all(r.exact for r in rows) and {r.doc_id: r.n_tokens > 0 for r in rows} == {1: True, 2: False, 3: True}


@pytest.mark.parametrize("rows", [0, 1])
def test_whole_run_over_almost_nothing(spark, tmp_path, rows):
    documents(spark, [(1, prose(1, 50))][:rows]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "ids", "n_tokens", "exact", "lang", "source"] and found.count() <= rows
