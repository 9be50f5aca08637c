"""Versioned tables show one version at a time."""

from trialscope.sources.tables import new_run_dir, read_table, table_path, write_version


def test_read_table_returns_the_newest_version_only(spark):
    folder = new_run_dir(spark, "tables-test")
    for rows in (range(3), range(10, 12)):
        write_version(spark.createDataFrame([(i,) for i in rows], "n long"), table_path(folder, "numbers"))
    table = read_table(spark, folder, "numbers")
    assert table.columns == ["n"] and sorted(r.n for r in table.collect()) == [10, 11]
    spark.range(2).write.parquet(table_path(folder, "plain"))
    assert read_table(spark, folder, "plain").count() == 2
