"""End-to-end tests for the documents-to-token-IDs pipeline. The API key in the test data is fake."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from cargoloom.llm import plans
from cargoloom.llm.bpe import Tokenizer, read_ranks
from cargoloom.session import scratch_table
from corpus_pipeline import STAGES, encode_tokens, mix_sources, redact_secrets, run
from tests.compare import physical_plan, collect_records, values
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


def test_output_tokens_reflect_every_stage(spark, realistic, write_corpus):
    clean_rows = [
        row
        for row in realistic.rows[:300]
        if len(row["text"]) > 3000 and not re.search("[0-9|!#]", row["text"])
    ]
    clean_rows = list(
        {
            row["text"][:200]: {**row, "source": f"source {row['doc_id'] % 2}"}
            for row in clean_rows
        }.values()
    )
    secret_row = {**clean_rows.pop(), "source": "source 0"}
    rows = [
        *clean_rows,
        {**secret_row, "text": secret_row["text"] + " api_key=MadeUpForThisTest"},
        {**clean_rows[0], "doc_id": 1001},
        {
            **clean_rows[1],
            "doc_id": 1002,
            "text": clean_rows[1]["text"].replace(" ", "  "),
        },
        {**clean_rows[2], "doc_id": 1003, "text": "1234 5678"},
    ]
    corpus = write_corpus(rows)
    stage_dfs = [plans.documents(spark, corpus.folder)]
    for _, stage in STAGES:
        stage_dfs.append(scratch_table(stage(spark, stage_dfs[-1], corpus.folder)))
    (
        input_df,
        language_filtered_df,
        deduplicated_df,
        redacted_df,
        mixed_df,
        encoded_df,
    ) = stage_dfs

    assert set(values(input_df, "doc_id")) - set(
        values(language_filtered_df, "doc_id")
    ) == {1003}
    assert set(values(language_filtered_df, "doc_id")) - set(
        values(deduplicated_df, "doc_id")
    ) == {1001, 1002}
    redacted_text = secret_row["text"] + " api_key=[SECRET]"
    assert values(redacted_df.exceptAll(deduplicated_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    chars_by_source = dict(values(mixed_df.groupBy("source").sum("n_chars")))
    assert chars_by_source["source 0"] / chars_by_source["source 1"] == pytest.approx(
        5 / 2, rel=0.2
    )
    assert max(Counter(values(mixed_df, "doc_id")).values()) in (2, 3)

    sorted_rows = sorted(collect_records(encoded_df), key=lambda row: row["sequence"])
    assert [row["sequence"] for row in sorted_rows] == list(range(mixed_df.count()))
    decoded = Tokenizer(read_ranks()).decode(
        pa.array([row["token_ids"] for row in sorted_rows])
    )
    assert decoded.to_pylist() == [
        row["text"].encode()
        for row in collect_records(mix_sources(spark, redacted_df, corpus.folder))
    ]
    assert (
        sorted(
            collect_records(run(spark, corpus.folder)), key=lambda row: row["sequence"]
        )
        == sorted_rows
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage, rows):
    docs = documents(spark, rows)
    result_df = stage(spark, scratch_table(with_clashing_columns(docs)), "")
    assert bool(collect_records(result_df)) == bool(rows)
    assert result_df.dtypes == docs.dtypes or stage is encode_tokens


def test_unmaterialised_rows_have_null_sequence(spark):
    assert values(
        encode_tokens(spark, documents(spark, [{}]), ""), "sequence", "token_ids"
    ) == [(None, [])]


def test_empty_corpus_produces_no_tokens(spark, write_corpus):
    assert collect_records(run(spark, write_corpus([]).folder)) == []


def test_secret_mixing_and_pii_plans_have_no_python_udfs(spark, realistic):
    docs = plans.documents(spark, realistic.folder)
    native_jobs = (
        plans.secret_findings,
        plans.source_mix,
        plans.personal_data_findings,
    )
    job_dfs = [job(spark, realistic.folder) for job in native_jobs]
    for result_df in [
        *job_dfs,
        redact_secrets(spark, docs, ""),
        mix_sources(spark, docs, ""),
    ]:
        assert not re.search(
            r"\n\(\d+\) \w*(Python|Arrow|Pandas|Cartesian|NestedLoop)",
            physical_plan(result_df),
        )
    assert "Exchange" not in physical_plan(job_dfs[0])
