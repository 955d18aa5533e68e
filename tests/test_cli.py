"""The command-line runner, called in-process."""

from lendlake.__main__ import main
from lendlake.sources.store import TableStore

from oracle import data_dir


def test_report_to_parquet(spark, tmp_path):
    out = str(tmp_path / "popular")
    main(["popular_books", data_dir("sf0.001"), "--param", "n=3", "--out", out])
    assert spark.read.parquet(out).count() == 3


def test_store_commands(spark, tmp_path):
    store = str(tmp_path / "store")
    main(["store", "init", store, data_dir("sf0.001")])
    main(["store", "daily", store, "--as-of", "2024-07-01 12:00:00"])
    versions = TableStore(spark, store).versions()
    assert versions == [1, 2, 3]
