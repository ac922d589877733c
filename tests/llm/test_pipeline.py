"""Test the corpus pipeline stages in isolation and end to end."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketflow.llm.queries import read_vocabulary
from marketflow.llm.tokenization import decode_ids
from marketflow.session import arrow_schema
from marketflow.sources.folders import Folder
from tests.llm.corpora import EDGE_CASE_ROWS, SCHEMAS, generate_prose, table, sort_rows

# The credential and the corrupted texts are synthetic test data.
SECRET = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
CLEAN_DOCS = {n: f"{generate_prose(n, 150)} Donaudampfschifffahrt." for n in range(40)}
LOW_QUALITY_DOCS = {
    n: generate_prose(n, 150).upper().replace(" ", "$$$ ") for n in range(40, 60)
}
DUPLICATE_DOCS = {60: CLEAN_DOCS[1], 61: CLEAN_DOCS[2].replace(" ", "  ", 9)}
CONTAMINATED_DOCS = {
    62: f"{generate_prose(62, 100)} {generate_prose(99, 30)} {generate_prose(63, 50)}"
}
DOCS_WITH_SECRET = {
    63: f'{generate_prose(64, 100)} token = "{SECRET}" {generate_prose(65, 50)}'
}


def make_document_rows(pairs):
    return [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in pairs
    ]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_document_rows(
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | DOCS_WITH_SECRET
                | {64: None, 65: ""}
            ).items()
        ),
        "labels": [(n, int(n in CLEAN_DOCS)) for n in range(10, 55)],
        "benchmark": [(0, generate_prose(99, 30))],
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.table(list(zip(*rows)), schema=arrow_schema(SCHEMAS[name])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_pipeline_tokenizes_only_clean_and_redacted_documents(spark, corpus):
    texts = dict(
        decode_ids(corpus_pipeline.run(spark, corpus), read_vocabulary()).collect()
    )
    assert texts == CLEAN_DOCS | {
        63: DOCS_WITH_SECRET[63].replace(SECRET, "[REDACTED]")
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    def interrupt_third_stage(folder, note):
        if folder.path.endswith("benchmark_decontamination"):
            raise InterruptedError
        mark_complete(folder, note)

    mark_complete = Folder.mark_complete
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark_complete", interrupt_third_stage)
        corpus_pipeline.run(spark, corpus, str(tmp_path))

    corpus_pipeline.main([corpus, str(tmp_path)])
    stage_names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert counts == ("44", "42", "41", "41", "41")
    assert [
        len(list((tmp_path / name).glob("*/_SUCCESS"))) for name in stage_names
    ] == [1, 1, 2, 1, 1]
    assert sorted(pq.read_table(paths[-1])["doc_id"].to_pylist()) == [
        *CLEAN_DOCS,
        *DOCS_WITH_SECRET,
    ]

    other_corpus_dir = shutil.copytree(corpus, tmp_path / "other_tables")
    with pytest.raises(ValueError, match="another folder"):
        corpus_pipeline.run(spark, str(other_corpus_dir), str(tmp_path))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    result = stage(spark, table(spark, [], SCHEMAS["documents"]), corpus)
    assert result.collect() == []
    assert (result.columns == corpus_pipeline.COLUMNS) == (
        stage is not corpus_pipeline.tokenize
    )


def test_every_stage_handles_edge_case_rows(spark, corpus):
    rows = make_document_rows(
        [
            *CLEAN_DOCS.items(),
            *LOW_QUALITY_DOCS.items(),
            *DOCS_WITH_SECRET.items(),
            (1, CLEAN_DOCS[1]),
            *EDGE_CASE_ROWS,
        ]
    )
    documents = table(spark, rows, SCHEMAS["documents"])
    high_quality, deduplicated, decontaminated, redacted, encoded = (
        stage(spark, documents, corpus).collect() for _, stage in corpus_pipeline.STAGES
    )
    assert set(CLEAN_DOCS) <= {row.doc_id for row in high_quality}
    assert {row.doc_id for row in high_quality}.isdisjoint(
        [*LOW_QUALITY_DOCS, 9001, 9002, 9003]
    )
    assert sort_rows(deduplicated) == sort_rows(
        {row for row in rows if row[0] not in (None, 9002, 9003)}
    )
    assert sort_rows(decontaminated) == sort_rows(rows)
    assert sort_rows(redacted) == sort_rows(
        make_document_rows(
            (doc_id, text and text.replace(SECRET, "[REDACTED]"))
            for doc_id, text, *_ in rows
        )
    )
    assert sort_rows((row.doc_id, row.n_tokens > 0) for row in encoded) == sort_rows(
        (doc_id, bool(text)) for doc_id, text, *_ in rows
    )
