from __future__ import annotations

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql
from varve.llm import queries
from varve.llm.quality import (
    SIGNALS,
    QualityRules,
    apply_quality_rules,
    filter_by_quality,
)
from varve.llm.statements import QUALITY_SIGNALS_SQL

COPYRIGHT_NOTICE = (
    "Copyright {}, all rights reserved by the owners of this site and their partners"
)


def test_signals_match_sql_for_edge_case_and_long_texts(spark, tmp_path):
    repetitive_texts = [
        "a a a a a a",
        "x\n\nx\n \n \nx \nx",
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}",
        generate_text(3, 60_000),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            generate_text(1, 5),
            generate_text(4, 9),
            generate_text(4, 10),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = apply_quality_rules(docs_df)

    assert_matches_sql(
        result_df.select("doc_id", *SIGNALS, "base_failed"),
        str(tmp_path),
        QUALITY_SIGNALS_SQL,
    )
    assert all(
        row.kept != row.base_failed and row.clean_text == (row.text or "")
        for row in result_df.collect()
    )


def test_boilerplate_removal_is_scoped_to_host(spark):
    bodies = [generate_text(seed, 30) for seed in range(17)]
    notices = [
        (
            COPYRIGHT_NOTICE.format(1990 + n).upper()
            if n % 2
            else f"  {COPYRIGHT_NOTICE.format(n)}!"
        )
        for n in range(17)
    ]
    texts = [
        f"{notice}\n{body}\n\n{notice}" if n == 0 else f"{body}\n{notice}"
        for n, (body, notice) in enumerate(zip(bodies, notices))
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts, ["a"] * 6 + [None] * 6 + ["b"] * 5)
    )

    assert collect_column_by_id(result_df, "clean_text") == [
        f"{bodies[0]}\n",
        *bodies[1:12],
        *texts[12:],
    ]
    assert (
        collect_column_by_id(result_df, "n_boilerplate_lines")
        == [2] + [1] * 11 + [0] * 5
    )


def test_large_host_keeps_repeated_lines_only_if_short_and_within_max_line_share(spark):
    clean_texts = [
        f"{generate_text(seed, 30)}\n{'And so it was.' if seed < 8 else ''}"
        for seed in range(40)
    ]
    footers = (
        [f"\n{COPYRIGHT_NOTICE}"] * 8
        + ["\nSign up for our letter"] * 8
        + ["\nRead more"] * 9
        + [""] * 15
    )
    texts = [text + footer for text, footer in zip(clean_texts, footers, strict=True)]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts), QualityRules(max_line_share=0.2)
    )
    assert collect_column_by_id(result_df, "clean_text") == clean_texts


def test_long_line_threshold_is_independent_of_host_size(spark):
    bodies = [*(generate_text(seed, 30) for seed in range(5)), "hardly anything"]
    boilerplate_texts = [f"{body}\n{COPYRIGHT_NOTICE}" for body in bodies]
    filler_texts = [generate_text(seed, 12) for seed in range(10, 4010)]
    docs_df = create_documents_df(
        spark, boilerplate_texts * 2 + filler_texts, ["small"] * 6 + ["hot"] * 4006
    )
    results = [
        (row.clean_text, row.kept)
        for row in sorted(apply_quality_rules(docs_df).collect())
    ]

    assert results[:6] == results[6:12] == list(zip(bodies, [True] * 5 + [False]))
    assert results[12:] == [(text, True) for text in filler_texts]


def test_removes_host_boilerplate_but_keeps_lines_shared_by_near_duplicates(spark):
    lines = [generate_text(seed, 20) for seed in range(100, 110)]
    near_duplicates = [
        "\n".join(
            [
                *lines[: n % 10],
                f"{lines[n % 10]} {generate_text(n, 2)}",
                *lines[n % 10 + 1 :],
            ]
        )
        for n in range(30)
    ]
    clean_texts = [
        *near_duplicates,
        *(generate_text(seed, 30) for seed in range(200, 205)),
    ]
    result_df = filter_by_quality(
        create_documents_df(
            spark, [f"{text}\n{COPYRIGHT_NOTICE}" for text in clean_texts]
        )
    )
    assert collect_column_by_id(result_df, "text") == clean_texts


def test_drops_mostly_boilerplate_documents_and_keeps_exact_duplicates(spark):
    bodies = [generate_text(seed, 30) for seed in range(5)]
    texts = [f"{body}\n{COPYRIGHT_NOTICE}" for body in [*bodies, "hardly anything"]] + [
        generate_text(9, 30)
    ] * 300
    docs_df = create_documents_df(spark, texts)
    result_df = filter_by_quality(docs_df)

    assert result_df.columns == docs_df.columns
    assert collect_column_by_id(result_df, "text") == [*bodies, *texts[6:]]


def test_quality_query_keeps_documents_labeled_high_quality(spark, corpus):
    result_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(
        result_df.select("doc_id", *SIGNALS, "base_failed"), corpus, QUALITY_SIGNALS_SQL
    )

    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result_df.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) > 0.99 * len(kept_flags)
