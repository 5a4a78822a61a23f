"""Sources: HTML table cells and number sequences."""

from __future__ import annotations

from tafelwerk.sources.delimited import sequence_table
from tafelwerk.sources.html import extract_html_tables

# A made-up page for the test.
PAGE = """<html><body><p>Preise</p><!-- <table><tr><td>x</td></tr><tr><td>y</td></tr></table> -->
<table class="a>b"><thead><tr><th>Marke</th><th>PS<br>neu</th></tr></thead>
<tr><td>Audi &amp; Co</td><td> 150&nbsp;&#8364; </td></tr>
<tr><td><b>V</b>W</td><td></td><td>1 &lt;b&gt; 2</td></tr></table>
<TABLE><TR><TD>a</TD></TR></TABLE><Table><tr></tr><TR><TD>z</TD></TR></table></body></html>"""


def test_html_cells(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no table</p>"), (3, None)], "page_id long, html string")
    got = {tuple(r)[:4]: (r["header"], r["text"]) for r in extract_html_tables(pages, "page_id").collect()}
    assert got == {
        (1, 1, 1, 1): ("Marke", "Audi & Co"), (1, 1, 1, 2): ("PS neu", "150 €"),
        (1, 1, 2, 1): ("Marke", "VW"), (1, 1, 2, 2): ("PS neu", ""), (1, 1, 2, 3): (None, "1 <b> 2"),
        (1, 3, 1, 1): (None, "z")}


def test_sequences(spark):
    assert [r.x for r in sequence_table(spark, 0, 1, step=0.25).collect()] == [0, 0.25, 0.5, 0.75]
    assert [r.x for r in sequence_table(spark, 2, 3, n=3).collect()] == [2.0, 2.5, 3.0]


def test_csv_round_trip_with_awkward_text(spark, tmp_path):
    import datetime as dt

    from tafelwerk.sources.delimited import read_csv, same_rows, write_csv
    # Made-up rows with separators, quotes, line breaks and blanks inside fields.
    rows = [(1, "a, b", ' say "hi" ', "line1\nline2", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, "", None, "  padded  ", None), (3, "x;y", "tab\there", "end,", dt.datetime(2025, 12, 31))]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, t timestamp_ntz")
    path = str(tmp_path / "out")
    write_csv(df, path)
    write_csv(df, path)                      # replacing an existing folder
    assert same_rows(df, read_csv(spark, path, df.schema))
    header = [f for f in (tmp_path / "out").iterdir() if f.name.endswith(".csv")][0].read_text().splitlines()[0]
    assert header == "id,a,b,c,t"
