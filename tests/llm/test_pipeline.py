"""End-to-end pipeline tests on a corpus with a test case for each stage. The toxic terms are synthetic."""

import pytest

import corpus_pipeline
from lineworks.llm.corpus import read_table, stored
from tests.llm.corpora import REQUIRES_TOKENIZERS, text, write_corpus

pytestmark = REQUIRES_TOKENIZERS


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = text("passage", 55)
    benchmark_item = text("item", 15)
    clean = {doc_id: text(doc_id, 80) for doc_id in range(100)}
    toxic = {
        doc_id: f"{text(doc_id, 20)} gronkwit {text(-doc_id, 20)} zworf"
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0], 201: f"{clean[1]} more"}
    overlapping = {300: f"{text(300, 80)} {passage}", 301: f"{passage} {text(301, 80)}"}
    contaminated = {400: f"{text(400, 80)} {benchmark_item}"}
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(10, 115)]
    rows = (clean | toxic | duplicates | overlapping | contaminated).items()
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    trimmed = overlapping | {301: text(301, 80)}
    remaining_by_stage = [
        duplicates | overlapping | contaminated,
        overlapping | contaminated,
        trimmed | contaminated,
        trimmed,
    ]
    expected_by_stage = [clean | remaining for remaining in remaining_by_stage]
    docs = original = read_table(spark, corpus_dir, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = stored(stage(spark, docs, corpus_dir))
        assert (
            docs.dtypes == original.dtypes
            and dict(docs.select("doc_id", "text").collect()) == expected
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert {piece.doc_id for piece in pieces.collect()} == expected_by_stage[-1].keys()


@pytest.mark.parametrize("corpus", ["awkward", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, corpus):
    assert corpus_pipeline.run(spark, request.getfixturevalue(corpus)).isEmpty() == (
        corpus == "empty"
    )
