"""Tests for CLI job dispatch and option forwarding."""

import duckdb
import pytest

from cardmart.cli import discover_jobs, main
from tests.support import get_sample_folder


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_group_by_and_filter_options_override_defaults(spark, tmp_path):
    options = [
        "--by",
        "ano",
        "mes",
        "--where",
        "ano=2023",
        "--where",
        "mes=4",
        "--where",
        "mes=5",
    ]
    main(
        [
            "spend_measures",
            get_sample_folder("sf0.001"),
            *options,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output = duckdb.read_parquet(f"{tmp_path}/out/*.parquet")
    assert sorted(row[:2] for row in output.fetchall()) == [(2023, 4), (2023, 5)]
