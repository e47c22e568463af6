"""Each check finds its violations in made-up failing rows and passes clean rows."""


def test_row_count_drift_flags_large_changes(spark):
    from shelfline.operators.operations import row_count_drift

    schema = "table_name string, row_count long"
    previous = spark.createDataFrame([("a", 100), ("b", 100), ("gone", 5)], schema)
    current = spark.createDataFrame([("a", 110), ("b", 150), ("new", 7)], schema)
    got = {r.table_name: (r.change_pct, r.flagged) for r in row_count_drift(current, previous, 20.0).collect()}
    assert got == {"a": (10.0, False), "b": (50.0, True), "new": (None, True), "gone": (None, True)}
    first = {r.table_name: r.flagged for r in row_count_drift(current, None).collect()}
    assert first == {"a": False, "b": False, "new": False}
