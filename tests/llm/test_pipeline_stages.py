"""Each stage of the corpus pipeline on small made-up tables, with nulls, repeats and empty tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from pooltrack.llm import bpe

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts):
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Made-up insults among made-up ordinary words.
    texts = [" ".join(f"plain{(i * 31 + j * 17) % 211}word" for j in range(30)) + " grumblefink snorvelhead" * (i % 4 == 0)
             for i in range(240)]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, docs, root):
    result = stage(spark, docs, root)
    assert result.columns == docs.columns
    return {r.doc_id: r.text for r in result.collect()}


def test_toxic_documents_go_and_others_stay(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert set(kept(corpus_pipeline.drop_toxic, spark, docs, root)) == {i for i in range(240) if i % 4}


def test_one_document_of_each_group_stays(spark, root):
    text = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [text, text, text + " more", "another text of its own", None, "", None])
    assert set(kept(corpus_pipeline.drop_near_copies, spark, docs, root)) == {0, 3, 4, 5, 6}


def test_documents_with_benchmark_passages_go(spark, root):
    passage = " ".join(f"Question{i}" for i in range(20))
    docs = documents(spark, [f"before {passage} after", "question1 question2 alone", None, ""])
    assert set(kept(corpus_pipeline.drop_contaminated, spark, docs, root)) == {1, 2, 3}


def test_secrets_are_masked_and_lengths_follow(spark, root):
    # Made-up credentials.
    docs = documents(spark, ["my password=abcd1234efgh is", "nothing here", None])
    found = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, root).collect()}
    assert "abcd1234" not in found[0].text and found[0].n_chars == len(found[0].text)
    assert (found[1].text, found[1].n_chars, found[2].text, found[2].n_chars) == ("nothing here", 12, None, None)


def test_token_ids_decode_to_the_text(spark, root):
    codec = bpe.BytePairCodec(bpe.read_ranks(bpe.rank_file()))
    rows = corpus_pipeline.encode(spark, documents(spark, ["some text", "", None]), root).collect()
    assert [codec.decode(np.array(r.token_ids)).decode() for r in sorted(rows)] == ["some text", "", ""]


def test_empty_documents_pass_every_stage(spark, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), root).count() == 0
