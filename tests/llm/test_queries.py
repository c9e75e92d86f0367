"""End-to-end tests for the reports and the corpus pipeline on Parquet inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import unhex

import corpus_pipeline
from stallbook.crosscheck import build_crosscheck_sql
from stallbook.llm import queries
from stallbook.llm.__main__ import main
from stallbook.llm.corpus import materialize
from stallbook.llm.queries import REPORTS
from stallbook.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support.compare import assert_matches_sql, to_multiset
from tests.test_lost_executors import simulate_executor_loss


def write_input_tables(spark, data_dir, docs_df, labels=(), items=()):
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_literal_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "report", [queries.exact_duplicate_groups, queries.near_duplicate_groups]
)
def test_report_matches_sql_after_executor_loss(spark, sample_dump, report):
    actual_df = report(spark, sample_dump)
    actual_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(actual_df, build_crosscheck_sql(report), sample_dump)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, tmp_path, report):
    assert (
        report(
            spark, write_input_tables(spark, tmp_path, create_documents_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("report", REPORTS)
def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path, report):
    # Synthetic test text with a deliberately invalid UTF-8 byte.
    docs_df = create_documents_df(spark, [(1, "61FF62"), (2, None)], 1)
    docs_df = docs_df.withColumn("text", unhex("text").cast("string"))
    rows = report(spark, write_input_tables(spark, tmp_path, docs_df)).collect()
    assert {row.doc_id for row in rows} == {1, 2}
    assert all(row.n_bytes == 5 for row in rows if row.doc_id == 1 and "n_bytes" in row)


def test_cli_writes_report(spark, tmp_path, target):
    data_dir = write_input_tables(
        spark, tmp_path, create_documents_df(spark, [(1, "a b"), (2, "x " * 1024)])
    )
    main(["document_token_counts", data_dir, "--output", target])
    assert to_multiset(spark.read.parquet(target)) == to_multiset(
        [(1, 3, 2, False), (2, 2048, 1025, True)]
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100 + n)) for n in range(80)]
    benchmark_text = generate_text(999, 30)
    low_quality_rows = [
        (100 + n, generate_text(100 + n, 90).replace(" ", "$$$ ")) for n in range(40)
    ]
    injected_rows = [
        (200, clean_rows[0][1].replace(" ", "  ", 1)),
        (201, replace_random_words(clean_rows[1][1], 0, 1)),
        (202, f"{generate_text(202, 100)} {benchmark_text}"),
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in clean_rows + low_quality_rows
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, clean_rows[2], *low_quality_rows, *injected_rows]
    )
    data_dir = write_input_tables(
        spark, tmp_path, docs_df, labels, [(0, benchmark_text)]
    )

    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped[name], docs_df = (
            sorted(
                row[0]
                for row in (to_multiset(docs_df) - to_multiset(output_df)).elements()
            ),
            output_df,
        )
    assert dropped == {
        "quality": [doc_id for doc_id, _ in low_quality_rows],
        "exact_dedup": [2, 200],
        "near_dedup": [201],
        "decontamination": [202],
    }

    tokens_by_doc = {}
    for sequence in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(sequence.doc_id, []).extend(
            np.frombuffer(sequence.token_ids, "<u4")
        )
    assert tokens_by_doc == {
        i: [*reference_token_ids(queries.PACKING_TOKENIZER, text), 2]
        for i, text in clean_rows
    }


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    nulls = [(None, None)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        create_documents_df(spark, EDGE_CASE_ROWS),
        labels=nulls,
        items=nulls,
    )
    doc_ids_df = (
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    )
    assert to_multiset(doc_ids_df) == to_multiset(
        zip([1, 3, 4, 5, 5, None, -7, 2**40, 8])
    )
