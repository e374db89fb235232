"""Tests for the corpus pipeline. All texts and the email address are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.jobs import BYTE_TOKENIZER
from martwright.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import table, with_conflicting_columns

STORY = " ".join(f"the dog number {n} sleeps" for n in range(30))
LETTER = "der hund schreibt an bello@hunde.test.org"
LONG_TEXT = "die katze schläft " * 50_000
ROWS = [
    (1, STORY, "en", "books"),
    (1, STORY, "en", "books"),
    (2, STORY + " well", "en", "web"),
    (3, LETTER, "de", None, len(LETTER)),
    (None, "the dog sleeps", None, "web"),
    (4, None, "en", "web"),
    (5, "", None, None),
    (6, "12345", "de", "web"),
    (7, LONG_TEXT, "de", "web"),
]


@pytest.fixture
def run_on(spark, tmp_path):
    def run(rows):
        with_conflicting_columns(table(spark, rows)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def test_each_stage_transforms_previous_stage_output(run_on, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, folder):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, folder)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = run_on(ROWS).collect()

    raw, lang_identified, deduplicated, pseudonymized, mixed = stage_inputs
    assert all(rows[0].__fields__ == raw[0].__fields__ for rows in stage_inputs)
    assert [row.doc_id for row in lang_identified if row.doc_id in (4, 5, 6)] == []
    assert len(lang_identified) == 6
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 3, 7]
    (letter,) = set(pseudonymized) - set(deduplicated)
    assert "bello" not in letter.text and letter.n_chars == len(letter.text)
    assert set(mixed) <= set(pseudonymized) and mixed.count(letter) == 3

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = [tokenizer.decode(row.token_ids) for row in encoded]
    assert sorted(decoded) == sorted(row.text for row in mixed)


def test_empty_corpus_returns_empty_result(run_on):
    assert run_on([]).isEmpty()
