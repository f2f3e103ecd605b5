"""End-to-end pipeline tests on synthetic documents: edge-case rows plus one injected case per stage."""

import shutil

import pytest

import corpus_pipeline
from gableflow.storage import materialize
from tests.llm.helpers import EDGE_CASE_ROWS, assert_columns_untouched, make_documents

FOOTER = "This footer appears at the bottom of every page."
LONG_TEXT = EDGE_CASE_ROWS[-2][1]
INJECTED_TEXTS = {
    20: "You pathetic idiot, you worthless stupid loser.",
    21: f"First article.\n{FOOTER}",
    22: f"Second article.\n{FOOTER.replace('every', 'evry')}",
    23: f"Reprinted with permission: {LONG_TEXT}",
    24: "Write to ann.lee@mail.example.org today.",
    25: f"Reprinted with permission: {LONG_TEXT[:90_000]}"
    + LONG_TEXT[90_000:].replace(" ", "\n", 1),
}


def test_each_stage_transforms_documents_and_preserves_columns(spark, data_dir):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *INJECTED_TEXTS.items()])
    outputs = {}
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, docs, data_dir))
        assert_columns_untouched(cleaned_df, docs)
        docs, outputs[name] = cleaned_df, dict(
            cleaned_df.select("doc_id", "text").collect()
        )

    assert outputs["toxicity"].keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS} | {
        21,
        22,
        23,
        24,
        25,
    }
    assert outputs["toxicity"].keys() - outputs["line_dedup"].keys() == {5, 23}
    assert (outputs["line_dedup"][21], outputs["line_dedup"][22]) == (
        INJECTED_TEXTS[21],
        "Second article.",
    )
    assert outputs["line_dedup"].keys() - outputs["simhash_dedup"].keys() == {3, 4, 25}
    assert outputs["pii"] == outputs["simhash_dedup"] | {
        1: outputs["pii"][1],
        24: "Write to [EMAIL] today.",
    }
    assert pack_stage(spark, docs, data_dir).filter("piece = 0").count() == docs.count()


@pytest.fixture
def no_documents(data_dir, empty_dir, tmp_path):
    shutil.copytree(f"{empty_dir}/documents.parquet", tmp_path / "documents.parquet")
    shutil.copy(f"{data_dir}/labels.parquet", tmp_path)
    return str(tmp_path)


def test_empty_corpus_passes_through_all_stages(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).collect() == []
