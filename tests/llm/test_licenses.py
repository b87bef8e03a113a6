import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedscope.llm import jobs, jobs_sql
from feedscope.llm.arrays import RaggedArray
from feedscope.llm.license_templates import (
    NOTICES,
    Template,
    one_of,
    optional,
    replaceable,
)
from feedscope.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.support import documents, prose, rows_of, sql_rows


def matches(templates, text: str, replaceable_words: int = 24) -> list[tuple]:
    automaton = TemplateAutomaton(templates, replaceable_words)
    return automaton.matches(
        automaton.number_words(RaggedArray.of_binary(pa.array([text])))
    )[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("x Use granted to, for FREE", [(1, 5, 1.0)]),
        ("notice: use granted to Ann Lee for no fee", [(0, 9, 1 - 2 / 9)]),
        ("use granted hereby and now to for free", [(0, 8, 1.0)]),
        ("use granted and now to for free", []),
        ("use granted to a b c d for free", []),
        ("use denied to Ann for free", []),
        ("use granted to Ann for no", []),
    ],
)
def test_template_allows_variation_only_in_marked_regions(text, expected):
    nested_optional = optional(f"hereby {optional('and now')}")
    markup = f"{optional('Notice')} use granted {nested_optional} to {replaceable('name')} for {one_of('free', 'no fee')}"
    assert [
        match[2:]
        for match in matches([Template("t", "t", markup)], text, replaceable_words=3)
    ] == expected


@pytest.mark.parametrize(
    "markup",
    [optional("all"), replaceable("all"), "a <<beginOptional>> b", "a <<endOptional>>"],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError, match="broken"):
        TemplateAutomaton([Template("broken", "x", markup)], 3)


# The notices and copyright holders are synthetic test data.
@pytest.mark.parametrize(
    "text, labels",
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Released under the terms of the GNU Lesser General Public Licence v2.1",
            {"lgpl-2.1"},
        ),
        ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc-sa"}),
        (
            "Copyright (c) 2021 Example Ltd. All rights reserved.",
            {"all-rights-reserved"},
        ),
        ("// SPDX-License-Identifier: Apache-2.0", {"apache-2"}),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this tool, to deal "
            "in the Software without restriction",
            {"mit"},
        ),
        (
            "Permission is hereby granted, for a charge, to any person obtaining a copy",
            set(),
        ),
    ],
)
def test_detects_common_license_notices(text, labels):
    assert {match[1] for match in matches(NOTICES, text)} == labels


def test_scan_handles_edge_cases_and_long_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        (4, "nc"),
        *[(None, "CC_BY_NC cc by ncé")] * 2,
    ]
    docs = documents(spark, [*rows, (5, prose(300_000, 0) + " cc-by-nc")]).withColumn(
        "matches", lit(1)
    )
    actual = (
        scan_licenses(docs).select("doc_id", "n_words", "matches.first_word").collect()
    )
    assert actual == [
        (1, 0, []),
        (2, 0, []),
        (3, 2, []),
        (4, 1, []),
        *[(None, 6, [0])] * 2,
        (5, 300_003, [300_000]),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_job_matches_reference_sql_and_adds_labels(spark, corpus_dir):
    rows = rows_of(jobs.document_licenses(spark, corpus_dir))
    assert [row[:6] for row in rows] == sql_rows(jobs_sql.LICENSE_PHRASES, corpus_dir)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(","))
        and (row[7] > 0) == bool(row[6])
        for row in rows
    )
    assert any(row[5] for row in rows) and any(row[5] != row[6] for row in rows)
