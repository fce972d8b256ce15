"""The pipeline's stages over documents built here, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def prose(seed, letters, words=90):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def test_stages_keep_clean_documents(spark, scratch_dir):
    texts = [(at, prose(at, "abcdefg"), "aa") for at in range(30)]
    texts += [(100 + at, prose(at, "nopqrst"), "nn") for at in range(30)]
    near = texts[3][1].rsplit(" ", 1)[0] + " end"
    texts += [(200, texts[0][1], "aa"), (201, near, None), (202, None, "aa"), (203, "123 456", "aa"),
              (204, texts[5][1] + " mail me.now@site.example", None), (7, texts[7][1], "aa"),
              (None, prose(77, "abcdefg"), None)]
    rows = [(i, text, lang, None, text and len(text), None) for i, text, lang in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(scratch_dir, "documents"))
    docs = spark.read.parquet(table_path(scratch_dir, "documents"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        kept.append(docs.count())
    everything = len(texts)
    assert kept == [everything - 2, everything - 4, everything - 6, everything - 6]
    left = {row.doc_id: row for row in docs.collect()}
    assert {200, None} <= set(left) and not {0, 202, 203} & set(left)
    assert len({3, 201} & set(left)) == len({5, 204} & set(left)) == 1
    assert all(row.n_chars == len(row.text) for row in left.values())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(left)


def test_stages_accept_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).collect() == []
