"""Each stage of the corpus pipeline keeps what it should, takes out what it should, and survives odd rows."""

import uuid

import pytest

import corpus_pipeline as pipeline
from shoplens.session import checkpoint_root
from tests.llm.conftest import COLUMNS, prose


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with one benchmark item."""
    path = f"{checkpoint_root(spark)}/corpus-test-{uuid.uuid4().hex}"
    spark.createDataFrame([("q1", prose(90, 30))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows], COLUMNS)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return out.collect()


def test_language_stage_keeps_known_languages(spark, folder):
    rows = [(i, prose(i, 80, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, prose(100, 80, "de"), None), (101, None, "en"), (102, "123 ...", "en")]
    found = {r.doc_id: r.lang for r in kept(pipeline.keep_known_languages, spark, frame(spark, rows), folder)}
    assert found == {i: lang for i, _, lang in rows[:40]} | {100: "de"}


def test_duplicate_stage_keeps_one_row_of_each_group(spark, folder):
    a, b, c = prose(1, 400), prose(2, 400), prose(3, 400)
    rows = [(1, a, "en"), (2, a, "en"), (3, b, "en"), (3, c, "en"), (None, prose(4, 400), "en"), (None, prose(4, 400), "en"), (4, b, "en"), (4, b, "en")]
    texts = sorted(r.text for r in kept(pipeline.keep_one_of_each_group, spark, frame(spark, rows), folder))
    assert texts == sorted([a, b, c, prose(4, 400)])


def test_decontamination_stage_drops_benchmark_passages(spark, folder):
    leak = f"{prose(5, 50)} {' '.join(prose(90, 30).split()[8:20])} {prose(6, 50)}"
    rows = [(1, prose(7, 100), "en"), (2, leak, "en"), (3, None, "en"), (4, "", "en")]
    assert sorted(r.doc_id for r in kept(pipeline.keep_uncontaminated, spark, frame(spark, rows), folder)) == [1, 3, 4]


def test_masking_stage_keeps_every_document(spark, folder):
    # Invented address and text.
    rows = [(1, "write to jane.roe@example.org today", "en"), (2, prose(8, 50), "en"), (3, None, "en")]
    found = {r.doc_id: r for r in kept(pipeline.mask_personal_data, spark, frame(spark, rows), folder)}
    assert "example" not in found[1].text and found[1].text.startswith("write to ") and found[1].n_chars == len(found[1].text)
    assert found[2].text == prose(8, 50) and found[3].text is None


def test_all_stages_together(spark, folder):
    rows = [(i, prose(i, 80, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(30)] + [(50, prose(3, 80), "en")]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in packed}) == 30 and all(len(r.ids) == r.length for r in packed)
