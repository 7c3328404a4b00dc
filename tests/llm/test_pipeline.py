"""Test the corpus pipeline end to end with injected records, and each stage with edge-case input."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pingtrail.llm.corpus import read_corpus
from tests.llm import brute_force
from tests.llm.support import make_edge_case_documents, prose
from tests.support import get_file_mtimes, make_df, collect_sorted_rows


def test_pipeline_cleans_injected_records_and_resumes_after_failure(
    spark,
    corpus_dir,
    sample_texts,
    sample_labels,
    word_vocabulary,
    tmp_path,
    monkeypatch,
):
    clean_text = max(
        (sample_texts[doc_id] for doc_id, is_good in sample_labels.items() if is_good),
        key=len,
    )
    first_half = clean_text[: len(clean_text) // 2]
    # Synthetic test data: spam, duplicates and a fake credential.
    injected_texts = {
        5001: "BUY!! " * 200,
        5002: clean_text,
        5003: f"{clean_text} Also.",
        5004: f"{first_half} password=made-up",
        5005: None,
    }
    source_df = read_corpus(spark, corpus_dir)
    output_dir = tmp_path / "output"
    injected_df = make_df(spark, injected_texts.items(), "doc_id bigint, text string")
    source_df.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, sample_labels.items(), "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "redact_secrets", lambda docs: 1 / 0)
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    mtimes_before_resume = get_file_mtimes(output_dir)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() <= get_file_mtimes(output_dir).items()
    )

    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(output_dir.glob("[1-4]_*"))
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, redacted = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert [
        sorted(injected_texts.keys() & stage_texts.keys())
        for stage_texts in (filtered, exact_deduped, near_deduped)
    ] == [[5002, 5003, 5004], [5002, 5003, 5004], [5002, 5004]]
    assert sum(sample_labels.get(doc_id, 0) for doc_id in filtered) >= 0.99 * sum(
        sample_labels.values()
    )
    assert set(exact_deduped) == set(
        {
            brute_force.ascii_lower(text): doc_id for doc_id, text in filtered.items()
        }.values()
    )
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in exact_deduped.items()
    }
    assert (
        set(near_deduped)
        == set(redacted)
        == set(brute_force.components(fingerprints).values())
    )
    assert not any(map(brute_force.secrets, redacted.values())) and redacted[
        5004
    ].endswith("password=[REDACTED]")
    assert all(
        redacted[doc_id] == text
        for doc_id, text in near_deduped.items()
        if not brute_force.secrets(text)
    )

    tokenizer = Tokenizer.from_buffer(word_vocabulary)
    packed_ids = dict.fromkeys(redacted, b"")
    for doc_id, _, ids in collect_sorted_rows(pieces_df, "doc_id", "start", "ids"):
        packed_ids[doc_id] += ids
    for doc_id, text in redacted.items():
        assert packed_ids[doc_id] == brute_force.as_bytes(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, corpus_dir)
    empty_result_df = stage(spark, make_edge_case_documents(spark, []), corpus_dir)
    assert collect_sorted_rows(result_df) and not collect_sorted_rows(empty_result_df)
    assert result_df.dtypes == empty_result_df.dtypes and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_invalid_utf8(spark, corpus_dir, name, stage):
    # Synthetic document containing invalid UTF-8 bytes.
    corrupt_df = make_df(
        spark,
        [(1, prose(1).encode() + b" caf\xc3 \xff end.")],
        "doc_id bigint, text binary",
    )
    assert collect_sorted_rows(
        stage(spark, corrupt_df.selectExpr("doc_id", "string(text)"), corpus_dir),
        "doc_id",
    ) == [(1,)]
