"""The quality report counts each column on its own."""

from telemetrix.operators.quality import ping_quality_report


def test_report_counts_columns_without_copying_rows(spark, capsys):
    # Made-up readings: repeats, a blank text, nulls and two kinds of zero.
    rows = [("a", 0.0, 1), ("a", -0.0, 1), (" ", None, 2), (None, float("nan"), 2), ("b", float("nan"), None)]
    table = spark.createDataFrame(rows, "`the.name` string, level double, n bigint")
    report = ping_quality_report(table)
    got = {r.column_name: (r.n_rows, r.n_null, r.n_blank, r.n_distinct) for r in report.collect()}
    assert got == {"the.name": (5, 1, 1, 3), "level": (5, 1, 0, 2), "n": (5, 1, 0, 2)}
    assert {tuple(r)[1:] for r in ping_quality_report(table.limit(0)).collect()} == {(0, 0, 0, 0)}
    report.explain()
    assert "Expand" not in capsys.readouterr().out
