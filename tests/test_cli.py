"""The command line runs an analysis and publishes the clean table."""

from __future__ import annotations

import os

import pytest

from salescope.__main__ import main
from tests.conftest import data_root


def test_query_and_publish(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "segments")
    main(["query", "segment_summary", "--data-dir", folder, "--out", out])
    assert spark.read.parquet(out).count() > 0
    clean = str(tmp_path / "clean")
    main(["publish", "--data-dir", folder, "--out", clean, "--csv", str(tmp_path / "clean_csv")])
    assert any(name.startswith("YearMonth=") for name in os.listdir(clean))
    assert any(name.endswith(".csv") for name in os.listdir(tmp_path / "clean_csv"))


def test_query_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "top")
    main(["query", "top_products", "--data-dir", small_dir, "--set", "n=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit, match="unknown parameter 'size'"):
        main(["query", "top_products", "--data-dir", small_dir, "--set", "size=3"])
