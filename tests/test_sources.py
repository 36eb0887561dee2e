import io
import zipfile
from tidewater.sources.archives import read_zipped_lines, unzip_lines
from tidewater.sources.files import read_csv, read_lines


def test_zipped_lines(spark, tmp_path):
    # two small archives of invented export lines
    for name, members in {"a.zip": {"x.tsv": "h\n1\n2\n", "y.tsv": "h\n3\n"}, "b.zip": {"z.tsv": "h\n"}}.items():
        with zipfile.ZipFile(tmp_path / name, "w") as zf:
            for m, text in members.items():
                zf.writestr(m, text)
    (tmp_path / "ignored.txt").write_text("not an archive")
    rows = sorted(tuple(r) for r in read_zipped_lines(spark, str(tmp_path)).collect())
    assert rows == [("a.zip", "x.tsv", 1, "h"), ("a.zip", "x.tsv", 2, "1"), ("a.zip", "x.tsv", 3, "2"),
                    ("a.zip", "y.tsv", 1, "h"), ("a.zip", "y.tsv", 2, "3"), ("b.zip", "z.tsv", 1, "h")]


def test_zipped_lines_end_at_line_feeds_only(spark):
    # made-up text with other separators inside a line
    text, packed = "a\u2028b\x0cc\x85d\n\nlast", io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("m.txt", text)
    rows = spark.createDataFrame([("x/one.zip", bytearray(packed.getvalue()))], "path string, content binary")
    assert [tuple(r) for r in unzip_lines(rows).collect()] == [
        ("one.zip", "m.txt", i, line) for i, line in enumerate(text.split("\n"), start=1)]


def test_read_lines_drops_repeated_headers(spark, tmp_path):
    (tmp_path / "f1.txt").write_text("head\nr1\nhead\nr2\n")
    (tmp_path / "f2.txt").write_text("head\nr3\n")
    got = sorted(r.value for r in read_lines(spark, str(tmp_path), drop_header=True).collect())
    assert got == ["r1", "r2", "r3"]


def test_read_csv_quoted(spark, tmp_path):
    # a made-up penalty list with a comma inside a quoted name
    (tmp_path / "c.csv").write_text('Company,Parent_Company\n"X, Inc.","P ""Q"""\nY,\n')
    rows = read_csv(spark, str(tmp_path / "c.csv"), "Company string, Parent_Company string").collect()
    assert [tuple(r) for r in rows] == [("X, Inc.", 'P "Q"'), ("Y", None)]
