from soundframe.operators.duplicates import catalogue_duplicates

# Made-up listings: one song in two spellings and a copy, another market, and rows without a name.
ROWS = [
    (5, "Blue Day", "Ann", "us", float("nan")),
    (2, " blue day", "ANN ", "us", float("nan")),
    (9, " blue day", "ANN ", "us", float("nan")),
    (3, "Blue Day", "Ann", "gb", 1.0),
    (4, "Blue  Day", "Ann", "us", 1.0),
    (6, None, "Ann", "us", 1.0),
    (7, None, "Ann", "us", 1.0),
    (8, "ΣΑΣ", "Ann", "us", None),
    (1, "σασ", "Ann", "us", None),
]


def test_lowest_row_is_kept(spark):
    table = spark.createDataFrame(ROWS, "row_id long, title string, artist string, country string, tempo double")
    got = {r.row_id: (r.kept_row_id, r.identical) for r in catalogue_duplicates(table).collect()}
    assert got == {
        1: (1, True), 8: (1, False), 2: (2, True), 5: (2, False), 9: (2, True),
        3: (3, True), 4: (4, True), 6: (6, True), 7: (7, True),
    }
    assert not catalogue_duplicates(table.limit(0)).collect()
