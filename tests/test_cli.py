from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.ingestion.inspection import conform_schema
from tallyhouse.session import materialize
from tallyhouse.sources.archive import Archive
from tests.comparing import collect_sorted
from tests.made_up import write_folder, write_landing


def test_ingest_check_and_truncate(spark, tmp_path, capsys):
    lines = ["transaction_nsid;foreign_currency", *["1;eko"] * 1200]
    folder = write_folder(tmp_path / "in", {"transactionline.csv": lines})
    warehouse = str(tmp_path / "warehouse")

    assert main(["ingest", folder, warehouse, "--date", "2025-01-01"], spark) == 0
    assert main(["check", warehouse], spark) == 0
    report = " ".join(capsys.readouterr().out.split())
    assert "FAIL Transaction lines missing transactions 1,200" in report
    assert "FAIL Transaction currencies missing USD FX rates 1 missing: EKO" in report
    assert "PASS Transaction lines missing items 0" in report

    main(["truncate", warehouse], spark)
    main(["check", warehouse], spark)
    assert "FAIL" not in capsys.readouterr().out


def test_setup_adopt_and_drop(spark, tmp_path, awkward_tables, namespace, capsys):
    warehouse_args = [str(tmp_path), "--namespace", namespace]
    main(["setup", *warehouse_args], spark)
    assert spark.table(f"{namespace}.stg_item").isEmpty()

    main(["adopt", awkward_tables, *warehouse_args], spark)
    main(["run", "stg_item_pattern", str(tmp_path)], spark)
    assert "|Winter " in capsys.readouterr().out

    main(["drop", *warehouse_args], spark)
    main(["unused", *warehouse_args], spark)
    assert not spark.catalog.tableExists(f"{namespace}.raw_item")
    assert capsys.readouterr().out == f"file:{tmp_path}/generation-1\n"


def test_rejected_delivery_returns_nonzero_exit_code(spark, tmp_path):
    landing = write_landing(tmp_path / "in", {"2025-01-01": {"item.csv": ["colour"]}})
    assert main(["catch-up", landing, str(tmp_path / "warehouse")], spark) == 1
    assert (
        main(["ingest", f"{landing}/2025-01-01", str(tmp_path / "warehouse")], spark)
        == 1
    )


def test_route_prints_dry_run_plan(spark, tmp_path, capsys):
    main(
        [
            "route",
            write_landing(tmp_path, {"2025-01-01": {"Item.csv": [], "x.csv": []}}),
        ],
        spark,
    )
    routes = capsys.readouterr().out.splitlines()
    assert {"2025-01-01 LOAD Item.csv raw_item", "2025-01-01 SKIP x.csv -"} < set(
        routes
    )
    assert len(routes) == 12


def test_archive_preserves_lines_and_line_numbers(spark, tmp_path, as_if_large):
    # The malformed record is deliberate test data.
    lines = ["item_nsid", *map(str, range(3000)), "", "three"]
    files = {"item.csv": lines, "a [1].csv": ["x"], "b.txt": ["y"], "c.csv": []}
    landing = write_landing(tmp_path / "in", {"2025-01-01": files})
    archive = str(tmp_path / "archive")
    for _ in range(2):
        main(["archive", landing, archive], spark)

    archived_df = Archive.open(spark, archive).lines.select(
        "file_name", "line_no", "line_text"
    )
    expected = [("item.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert collect_sorted(archived_df) == [("a [1].csv", 1, "x"), *expected]
    assert collect_sorted(conform_schema(spark, archive)) == [
        (date(2025, 1, 1), "item.csv", len(lines), "item_nsid", "bad_value")
    ]


def test_run_accepts_job_parameters_as_options(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["run", "top_customers", sample_tables, "--places", "2", "--save", output_path],
        spark,
    )
    assert collect_sorted(
        spark.read.parquet(output_path).select("place").distinct()
    ) == [(1,), (2,)]


def test_run_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "quality_report" in capsys.readouterr().out


MODEL_TOML = """
[[entities]]
name = "vendor"
key = ["code"]
fields = { code = { type = "string", max_length = 3, is_code = true } }
"""


def test_loads_custom_model_and_saves_duplicate_key_report(spark, tmp_path):
    (tmp_path / "model.toml").write_text(MODEL_TOML)
    model_args = ["--model", f"{tmp_path}/model.toml"]
    warehouse = f"{tmp_path}/warehouse"
    landing = write_landing(
        tmp_path / "in", {"2025-01-01": {"vendor.csv": ["code", "a", " A"]}}
    )
    assert main([*model_args, "catch-up", landing, warehouse], spark) == 0
    main([*model_args, "check", warehouse, "--save", f"{tmp_path}/report"], spark)
    duplicates_df = spark.read.parquet(f"{tmp_path}/report").filter(
        "measure = 'duplicate_count'"
    )
    assert collect_sorted(duplicates_df) == [
        ("stg_vendor", "duplicate_count", "A", 2, None)
    ]

    (tmp_path / "model.toml").write_text(MODEL_TOML.replace("max_length", "longest"))
    with pytest.raises(ValueError, match="unknown setting.*longest"):
        main([*model_args, "check", warehouse], spark)


def test_infers_column_types_from_folder(spark, tmp_path, capsys):
    folder = write_folder(tmp_path / "in", {"new.csv": ["due", "31/01/2024"]})
    main(["infer", folder, f"{tmp_path}/out"], spark)
    assert "|due|date|" in capsys.readouterr().out.replace(" ", "")


def test_unused_lists_scratch_folders_with_scratch_flag(spark, tmp_path, capsys):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    main(["unused", str(tmp_path), "--scratch"], spark)
    assert file.split("/")[-2] in capsys.readouterr().out
