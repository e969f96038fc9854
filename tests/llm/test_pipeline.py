from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from roadlake.llm import queries
from roadlake.llm.staging import stage_to_disk
from roadlake.session import run_concurrently
from roadlake.sources.inputs import read_input
from tests.llm.corpus import (
    documents,
    in_order,
    needs_tokenizers,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows
from tests.test_retries import fail_first_task_attempt

pytestmark = needs_tokenizers

JOBS = [
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.katz_scores,
    queries.secret_spans,
    queries.source_mix,
    queries.language_predictions,
    queries.simhash_components,
]


def test_each_stage_processes_previous_stage_output(spark, stored):
    texts = [generate_text(n, 200) for n in range(60)]
    # Add a duplicate, a synthetic low-quality text, and a text with a fake password.
    texts += [
        texts[0],
        texts[1].replace(" ", "### "),
        f"{generate_text(62, 200)} password=madeupmadeup",
    ]
    rows = [
        (n, text, "en", f"source {n % 2}") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    data_dir = stored(rows, [(n, int(n != 61)) for n in range(63)])

    docs_df = read_input(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_input(spark, data_dir, "documents").dtypes
        docs_df = stage_to_disk(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed = (
        Counter(r.doc_id for r in rows) for rows in results[:4]
    )

    assert set(range(61)) | {62} <= filtered.keys() and not filtered.keys() & {
        61,
        901,
        902,
        904,
        908,
    }
    assert filtered - deduplicated == {60: 1, 909: 1} and redacted == deduplicated
    assert [row.text[-17:] for row in results[2] if row.doc_id == 62] == [
        "password=[SECRET]"
    ]
    assert mixed.keys() <= redacted.keys() and mixed.total() > redacted.total()
    assert Counter(chunk.doc_id for chunk in results[4] if chunk.start == 0) == mixed
    assert in_order(corpus_pipeline.run(spark, data_dir).collect()) == in_order(
        results[4]
    )


@pytest.mark.parametrize("rows", [0, 3], ids=["empty", "all null"])
def test_jobs_preserve_row_count_on_empty_or_all_null_input(spark, stored, rows):
    data_dir = stored([(None,) * 4] * rows, [(None,) * 2] * rows, [(None,) * 3] * rows)
    jobs = [*JOBS, corpus_pipeline.run]
    results = run_concurrently(
        spark, *(lambda job=job: job(spark, data_dir).collect() for job in jobs)
    )
    assert list(map(len, results)) == [rows] * len(JOBS) + [0]


def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path):
    # Deliberately invalid UTF-8 on both sides of a fake token.
    invalid_suffix = b" \xc3(\xff \xe2\x82 token=madeupmadeup \xf0 end"
    docs_df = documents(
        spark, make_document_rows(generate_text(n, 30) for n in range(3))
    )

    def run_jobs(name, suffix):
        data_dir = f"{tmp_path}/{name}"
        text_col = concat("text", lit(suffix).cast("string"))
        docs_df.withColumn("text", text_col).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        redacted_df = corpus_pipeline.redact(
            spark, read_input(spark, data_dir, "documents"), data_dir
        )
        jobs = [queries.packed_pieces, queries.language_predictions]
        return [
            in_order(df.collect())
            for df in (redacted_df, *(job(spark, data_dir) for job in jobs))
        ]

    assert run_jobs("broken", invalid_suffix) == run_jobs(
        "mended", invalid_suffix.decode(errors="replace")
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unaffected_by_repartitioning_and_task_retries(
    spark, sample_dir, monkeypatch, job
):
    expected = job(spark, sample_dir).collect()
    monkeypatch.setattr(
        queries,
        "read_input",
        lambda *args: fail_first_task_attempt(read_input(*args).repartition(3)),
    )
    assert_same_rows(job(spark, sample_dir).collect(), expected)
