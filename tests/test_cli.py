"""Test listing and running jobs from the command line."""

from __future__ import annotations

import pytest

from einklang.cli import main
from einklang.jobs import all_jobs


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_ingests_single_source_and_stages_it_from_warehouse(
    spark, small, tmp_path, capsys
):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schema-prefix",
        "cli_",
    ]
    main(
        [
            "ingest_all_sources",
            "--data",
            small,
            "--sources",
            "source_b",
            *warehouse_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert "raw_source_b_contracts" in stdout and "source_a" not in stdout
    main(["stage_b_customers", "--output", str(tmp_path / "staged"), *warehouse_args])
    staged_df = spark.read.parquet(str(tmp_path / "staged"))
    assert (
        staged_df.count() == spark.table("cli_raw.raw_source_b_customers").count() > 0
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["tidy_up", "--data", "x"], "no job"),
        (["person_totals"], "give --data"),
        (["person_totals", "--data", "x", "--strict"], "does not take --strict"),
        (["schema_match_embeddings", "--data", "x"], "needs --word-vectors"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
