"""CSV exports: header binding, quoted multi-line fields, strict and lenient conversion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.sources.csv import ingest_report, read_csv_inferred, read_csv_table

# A made-up review export: columns out of order, an extra column, a comment
# holding a comma, doubled quotes and a CRLF line break, an empty field.
REVIEWS = (
    'order_id,review_score,extra_note,review_id,review_comment_message,'
    'review_creation_date,review_comment_title,review_answer_timestamp\n'
    'o1,5,x,r1,"bom, ""muito"" bom\r\nchegou",2022-01-02 00:00:00,,2022-01-03 10:11:12\n'
    'o2, 4 ,,r2,,2022-02-02 00:00:00,Ótimo,\n'
)


def write(tmp_path, name, text):
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part-0.csv").write_bytes(text.encode("utf-8"))
    return str(folder)


def test_reads_by_header_name_with_multiline_quotes(spark, tmp_path):
    path = write(tmp_path, "reviews", REVIEWS)
    df = read_csv_table(spark, path, "order_reviews")
    assert df.columns[:7] == ["review_id", "order_id", "review_score", "review_comment_title",
                              "review_comment_message", "review_creation_date",
                              "review_answer_timestamp"]
    assert df.columns[7:] == ["extra_note"]
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].review_comment_message == 'bom, "muito" bom\r\nchegou'
    assert rows["r1"].review_comment_title is None
    assert rows["r2"].review_score == " 4 "
    assert rows["r2"].review_comment_title == "Ótimo"
    assert rows["r2"].review_answer_timestamp is None
    assert str(rows["r1"].review_answer_timestamp) == "2022-01-03 10:11:12"


def test_zip_with_leading_zero(spark, tmp_path):
    path = write(tmp_path, "customers", "customer_id,customer_zip_code_prefix\nc1,01037\n")
    row = read_csv_table(spark, path, "customers").collect()[0]
    assert row.customer_zip_code_prefix == 1037
    assert row.customer_unique_id is None
    inferred = read_csv_inferred(spark, path).collect()[0]
    assert inferred.customer_zip_code_prefix == 1037


def test_strict_and_lenient_conversion(spark, tmp_path):
    path = write(tmp_path, "items", "order_id,order_item_id,price\no1,one,1.5\no2,2,NaN\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "order_items").collect()
    rows = read_csv_table(spark, path, "order_items", lenient=True).orderBy("order_id").collect()
    assert rows[0].order_item_id is None and rows[0].price == 1.5
    assert rows[1].order_item_id == 2 and rows[1].price != rows[1].price


def test_large_file_without_free_text_is_read_by_several_tasks(spark, tmp_path):
    lines = "".join(f"{i},-23.5,-46.6,sao paulo,SP\n" for i in range(20_000))
    header = ("geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,"
              "geolocation_city,geolocation_state\n")
    path = write(tmp_path, "geolocation", header + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = read_csv_table(spark, path, "geolocation")
        assert read.select(F.spark_partition_id()).distinct().count() > 1
        assert read.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_counts_rows_and_differences(spark, tmp_path):
    path = write(tmp_path, "customers", "customer_id,customer_zip_code_prefix\nc1,1\nc1,1\nc2,2\n")
    original = read_csv_table(spark, path, "customers").dropDuplicates()
    report = ingest_report(spark, {"customers": path}, {"customers": original})
    assert [tuple(r) for r in report.collect()] == [("customers", 3, 1)]
