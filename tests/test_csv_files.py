"""CSV readers: columns bound by header name across layouts, and typed conversion.

The files are the small made-up delivery of the golden-archive test.
"""

from pyspark.sql import functions as F

from incidentlake.sources.csv_files import csv_to_parquet, read_csv_by_header
from test_golden_archive import FILES


def _write(tmp_path):
    rows = []
    for name, text in FILES.items():
        if not name.endswith(".csv"):
            continue
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        rows.append((f"file://{path}", text.split("\n", 1)[0]))
    return rows


def test_columns_are_bound_by_header_name(spark, tmp_path):
    files = spark.createDataFrame(_write(tmp_path), "path string, header_line string")
    street = files.where(~F.col("path").contains("outcomes"))
    rows = read_csv_by_header(spark, street, ["crime_id", "month", "longitude", "latitude", "location"]).collect()
    b1 = sorted((r.month, r.longitude, r.latitude) for r in rows if r.crime_id == "b1")
    assert b1 == [("2022-02", "-0.1", "50.8"), ("2022-03", "-0.1", "50.8")]
    a1 = [r for r in rows if r.crime_id == "a1"][0]
    assert a1.location == 'The "Bell", east'
    assert len(rows) == 10
    assert all(r.location is None for r in rows if r.crime_id in ("b1", "c1"))


def test_typed_conversion(spark, tmp_path):
    _write(tmp_path)
    src = tmp_path / "2022-02" / "2022-02-south-street.csv"
    df = csv_to_parquet(spark, str(src), str(tmp_path / "out"))
    types = dict(df.dtypes)
    assert types["Latitude"] == "double" and types["Longitude"] == "double"
    assert df.count() == 2
