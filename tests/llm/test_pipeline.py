"""All stages of the corpus pipeline on small made-up rows with odd values and clashing columns."""

import os

import corpus_pipeline
import pytest

CLASHING = ["target", "source_size", "copies", "_id", "_digest", "digest", "score", "spans", "lang_pred",
            "a.b", "c0"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts of two invented languages, some repeated, null, empty or without letters."""
    words = {"aa": "bala kulo lomi", "bb": "strim grex volk"}
    rows = []
    for i in range(60):
        lang = "ab"[i % 2] * 2
        text = " ".join(f"{w}{'xyz'[i % 3]}{w[::-1]}" for w in words[lang].split()) + f" {words[lang]} " * (i % 7)
        rows.append((i, text, lang if i % 5 else None, None if i % 4 == 0 else f"s{i % 3}"))
    rows += [(100, None, None, None), (101, "", "aa", "s1"), (102, "12 !!", None, "s1"), rows[3], rows[3]]
    schema = "doc_id long, text string, lang string, source string" + "".join(
        f", `{name}` string" for name in CLASHING)
    docs = spark.createDataFrame([(*r, *(f"{name} {r[0]}" for name in CLASHING)) for r in rows], schema)
    path = str(tmp_path_factory.mktemp("delivery"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_leave_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in CLASHING), name
        if name != "source mix":
            assert len(rows) <= before
        before = len(rows)
        docs = spark.createDataFrame(rows, docs.schema)
    assert not {100, 101, 102} & {r["doc_id"] for r in rows}


def test_run_keeps_only_what_each_stage_returned(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() > 0 and tokens.filter("size(token_ids) = 0").count() == 0
    stored = os.path.dirname(tokens.inputFiles()[0].removeprefix("file://"))
    assert os.path.basename(stored).startswith("stage-")


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
