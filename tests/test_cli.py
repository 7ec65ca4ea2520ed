from __future__ import annotations

import uuid

import pytest
from pyspark.sql.types import StringType

from tests.support import to_multiset, collect_row_counts
from varve import Lake, read_as_of, read_run_log
from varve.cli import REPORTS, main


def test_weekly_workflow_end_to_end(spark, lake, tmp_path):
    export_dir = tmp_path / "export"
    catalog_database = f"raw_{uuid.uuid4().hex}"
    spark.range(40, numPartitions=8).write.parquet(str(export_dir / "sales.parquet"))
    # Write invalid Parquet so this table fails to ingest until the file is replaced.
    (export_dir / "returns.parquet").write_text("junk")
    common_args = ["--lake-root", lake.root, "--database", "erp"]

    assert (
        main(
            [
                "ingest",
                *common_args,
                "--export",
                str(export_dir),
                "--run-date",
                "2026-03-02",
            ]
        )
        == 1
    )
    spark.range(1).write.mode("overwrite").parquet(str(export_dir / "returns.parquet"))
    assert main(["resume", *common_args, "--export", str(export_dir)]) == 0
    assert main(["compact", *common_args, "--table", "sales"]) == 0
    assert main(["compact", *common_args, "--table", "misspelt"]) == 1
    assert main(["register", *common_args, "--catalog-database", catalog_database]) == 0
    for name in REPORTS:
        assert (
            main(
                [
                    "report",
                    name,
                    "--lake-root",
                    lake.root,
                    "--output",
                    str(tmp_path / name),
                ]
            )
            == 0
        )

    assert collect_row_counts(
        read_run_log(lake), "run_id", "table_name", "status"
    ) == to_multiset(
        (1, "sales", "written"), (1, "returns", "failed"), (2, "returns", "written")
    )
    assert spark.table(f"{catalog_database}.sales").filter("month = 3").count() == 40
    metrics_df = spark.read.parquet(str(tmp_path / "metrics"))
    assert collect_row_counts(
        metrics_df, "table_name", "row_count", "file_count"
    ) == to_multiset(("sales", 40, 1), ("returns", 1, 1))
    for report_name in ("reconcile", "stray-files", "fragmented", "drift"):
        assert spark.read.parquet(str(tmp_path / report_name)).isEmpty()


def test_ingest_can_exclude_unreadable_source_tables(spark, lake, test_data):
    ingest_args = ["ingest", "--lake-root", lake.root, "--database", "erp_main"]
    ingest_args += ["--export-with-catalog", str(test_data / "sf0.001")]

    assert (
        main([*ingest_args, "--exclude", "audit_trail", "--exclude", "receivables"])
        == 0
    )

    snapshot = lake.table("erp_main", "custom_fields").snapshot_as_of()
    assert (snapshot.schema["field_value"].dataType, snapshot.codec) == (
        StringType(),
        "snappy",
    )
    assert snapshot.uses_legacy_calendar


def test_increment_and_verify_detect_appended_rows(spark, lake, tmp_path):
    ledger_path = str(tmp_path / "export" / "ledger.parquet")
    common_args = [
        "--lake-root",
        lake.root,
        "--database",
        "erp",
        "--export",
        str(tmp_path / "export"),
    ]
    increment_args = [
        "increment",
        *common_args,
        "--table",
        "ledger",
        "--cursor-column",
        "id",
        "--run-date",
    ]
    verify_args = [
        "verify",
        *common_args,
        "--table",
        "ledger",
        "--run-date",
        "2026-02-23",
        "--differences",
    ]

    spark.range(3).write.parquet(ledger_path)
    assert (
        main(["ingest", *common_args, "--run-date", "2026-02-23"])
        == main([*increment_args, "2026-02-23"])
        == 0
    )
    assert main([*verify_args, str(tmp_path / "before")]) == 0

    spark.range(3, 5).write.mode("append").parquet(ledger_path)
    assert main([*increment_args, "2026-03-02"]) == 0
    assert main([*verify_args, str(tmp_path / "after")]) == 1
    assert collect_row_counts(
        read_as_of(Lake(spark, lake.root, "increments").table("erp", "ledger")), "id"
    ) == to_multiset((3,), (4,))


@pytest.mark.parametrize(
    "arguments",
    [
        "--database erp --export somewhere",
        "--lake-root lake --export somewhere",
        "--lake-root lake --database erp",
        "--lake-root lake --database erp --host db.example.invalid",
        "--lake-root lake --database erp --host db.example.invalid --user me --password-env NOT_SET_ANYWHERE",
    ],
)
def test_missing_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["ingest", *arguments.split()])
    assert exc_info.value.code == 2
