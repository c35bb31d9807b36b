"""CSV tables come back value for value."""

import datetime as dt

from telemetrix.sources.tables import read_csv_table, write_csv_table


def test_odd_values_survive(spark, tmp_path):
    # Made-up values that CSV files easily change.
    texts = ["", None, " a ", "\t", 'say "hi"', '"', "a,b", "back\\slash", "\\", '\\"', "two\nlines", "a\r\nb", "a\rb",
             "Zażółć \U0001f600", "#note", "null", "\\N", "text"]
    rows = [(i, t, 0.1 + i, dt.datetime(2024, 3, 10, 2, 30, 0, i), None if i % 2 else i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "n long, text string, x double, at timestamp_ntz, flag int")
    write_csv_table(table.repartition(3), str(tmp_path / "table"), rows_per_file=4)
    assert sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "table"), table.schema).collect()) == rows
