"""Test licence detection on notices embedded in synthetic text."""

import re

from stallbook.llm import queries
from stallbook.llm.license_templates import TEMPLATES
from stallbook.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_library_sql,
    generate_text,
)
from tests.support.compare import assert_matches_sql, to_multiset


def detect_license_labels(spark, texts):
    rows = [
        (n, f"{generate_text(n, 20)}\n{text}\n{generate_text(-n, 20)}")
        for n, text in enumerate(texts)
    ]
    results = sorted(find_licenses(create_documents_df(spark, rows)).collect())
    return [[notice.label for notice in row.notices] for row in results]


def test_each_template_matches_only_its_own_label(spark):
    notices = [
        re.sub(r"[\[\]]", "", text).replace(" ", "\n * ").upper()
        for _, text in TEMPLATES
    ]
    assert detect_license_labels(spark, notices) == [[label] for label, _ in TEMPLATES]


def test_matching_tolerates_rewording_but_requires_key_phrases_in_order(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person or firm obtaining a copy of "
        "this software and associated files, to deal in the Software without restriction"
    )
    texts = [
        grant,
        grant.replace("free of charge", "for a charge"),
        " ".join(reversed(grant.split())),
        "All rights reserved. Released under the MIT License. All rights reserved.",
        "All our rights are reserved",
    ]
    expected = [["mit"], [], [], ["proprietary", "mit", "proprietary"], []]
    assert detect_license_labels(spark, texts) == expected


def test_handles_edge_case_rows_without_matching_across_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "the MIT"),
        (21, "license"),
        (22, "émit license, mit_license"),
    ]
    rows.append((23, f"{generate_text(5, 100_000)} Apache-License"))
    docs_df = create_documents_df(spark, rows, 1).sortWithinPartitions("doc_id")
    results = find_licenses(docs_df).collect()
    word_re = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
    assert to_multiset(row[:2] for row in results) == to_multiset(
        (i, len(word_re.findall(t or ""))) for i, t in rows
    )
    mentions = {
        row.doc_id: list(map(tuple, row.mentions)) for row in results if row.mentions
    }
    assert mentions == {22: [("mit", 2)], 23: [("apache", 100_000)]}


def test_sample_corpus_matches_sql_and_extends_base_labels(spark, sample_dump):
    actual_df = queries.license_labels(spark, sample_dump)
    assert_matches_sql(
        actual_df.drop("labels", "score"),
        read_library_sql("license_mentions"),
        sample_dump,
    )
    rows = actual_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {"cc-by-nc", "proprietary"} <= {row.labels for row in rows}
