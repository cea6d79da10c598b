import datetime
import os
import tempfile

from soundframe.plans import charts
from soundframe.sources import charts as chart_files
from soundframe.sources import read_chart_entries, typed_catalogue
from tests.conftest import data_dir

HEADER = (
    "Title,Artist,Genre,country,Release_date,Popularity,USA,rap,k-pop,danceability,energy,"
    "instrumentalness,valence,liveliness,speechiness,acoustics,tempo,duration_ms,time_signature,"
    "Days_since_release,n_words,syuzhet_norm,bing_norm,afinn_norm,nrc_norm,syuzhet,bing,extra"
)
# Made-up catalogue lines for the test: a quoted title holding a comma, padded and
# unreadable numbers, a bare-year date and an impossible day.
LINES = [
    '"hello, world",Some One,pop,us,1999-02-28, 9.5 ,1.0,0,0,0.5,0.5,0.1,0.2,0.3,0.4,0.5,120,200000,4,100,300,1,1,1,1,1,1,x',
    "b,Other,k-pop,kr,1999,n/a,0,0,1,NaN,0.5,0.1,0.2,0.3,0.4,0.5,120,200000,4,100,,1,1,1,1,1,1,y",
    "c,Other,rap,gb,1999-02-30,,,1,0,0.5,0.5,0.1,0.2,0.3,0.4,0.5,120,200000,4,100,300,1,1,1,1,1,1,z",
]


def test_catalogue_csv_loads_by_name(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-csv-")
    path = os.path.join(folder, "songs.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + "\n".join(LINES) + "\n")
    typed = typed_catalogue(spark, path, fmt="csv")
    assert len(typed.columns) == 22 and "extra" not in typed.columns and "bing" not in typed.columns
    rows = {r.title: r for r in typed.collect()}
    assert rows["hello, world"].release_date == datetime.date(1999, 2, 28)
    assert rows["hello, world"].popularity == 9.5 and rows["hello, world"].usa == 1
    assert rows["b"].release_date is None and rows["b"].popularity is None
    assert rows["b"].k_pop == 1 and rows["b"].danceability is None and rows["b"].n_words is None
    assert rows["c"].release_date is None and rows["c"].usa is None and rows["c"].rap == 1
    assert len({r.row_id for r in rows.values()}) == 3


def test_chart_csv_uses_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="charts-csv-")
    path = os.path.join(folder, "charts.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("position,track,date,country,uri,loaded_at\n")
        fh.write("3,song a ,2020-01-01,us,mus:track:x,2020-01-02 10:00:00\n")
        fh.write(",song b,2020-01-01,,,2020-01-02 11:00:00\n")
    charts = read_chart_entries(spark, path, fmt="csv")
    assert dict(charts.dtypes) == {
        "position": "int",
        "track": "string",
        "date": "date",
        "country": "string",
        "uri": "string",
        "loaded_at": "timestamp_ntz",
    }
    got = [(r.position, r.track) for r in charts.collect()]
    assert got == [(3, "song a "), (None, "song b")]


def test_chart_ingest_reports_the_size_of_its_table(spark, caplog):
    with caplog.at_level("INFO", logger=charts.__name__):
        table = charts.ingest_chart_entries(spark, data_dir("odd"))
    assert f"{table.count()} rows, {len(table.columns)} columns" in caplog.text


def test_chart_files_may_differ_in_layout(spark, tmp_path):
    # Made-up chart files: another column order in each, quotes, commas, backslashes and outer spaces.
    (tmp_path / "a b.csv").write_text('track,position,date\n"He said ""hi"", twice",1,2018-01-01\n', encoding="utf-8")
    (tmp_path / "b%20.csv").write_text('\ufeffdate,Country,position,uri,track\n2020-01-01,us,2,u1, a\\b \n,"",x,,c\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("position,track\n", encoding="utf-8")
    (tmp_path / "d.csv").write_text("", encoding="utf-8")
    day = datetime.date
    assert {tuple(r)[:5] for r in read_chart_entries(spark, str(tmp_path), fmt="csv").collect()} == {
        (1, 'He said "hi", twice', day(2018, 1, 1), None, None),
        (2, " a\\b ", day(2020, 1, 1), "us", "u1"),
        (None, "c", None, None, None),
    }


def test_headers_are_found_without_sorting_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("track,position\n" + "a,1\n" * 1000, encoding="utf-8")
    (tmp_path / "b.csv").write_text("position,track\n", encoding="utf-8")
    headers = chart_files.file_headers(spark, str(tmp_path))
    assert sorted((r.file_path[-5:], r.header) for r in headers.collect()) == [("a.csv", "track,position"), ("b.csv", "position,track")]
    assert "Sort" not in headers._jdf.queryExecution().executedPlan().toString()
