"""Delivered files read back exactly, and the calendar dimension."""

from __future__ import annotations

import datetime as dt
import os

from salesmart.operators.dimensions import build_date_dimension
from salesmart.operators.cleansing import clean_transactions, valid_product_rows
from salesmart.plans import jobs
from salesmart.sources.files import read_master_file, read_transaction_files

# Made-up shop exports: a quoted comma, a CRLF file, a blank line, a short
# row, a repeated header and a line written twice.
SHOP_A = (
    "order_id,order_date,product_id,customer_id,customer_name,gender,quantity_ordered\n"
    '1,01/05/19 10:00,1,100,"Doe, Jane",F,2\n'
    "\n"
    "2,4/9/19 8:46,2,101,Sam Roe,M,1\n"
    "2,4/9/19 8:46,2,101,Sam Roe,M,1\n"
    "3,07/13/2019 09:00,1\n"
    "order_id,order_date,product_id,customer_id,customer_name,gender,quantity_ordered\n"
)
SHOP_B = (
    "OrderId,OrderDate,ProductId,CustomerId,CustomerName,Gender,QuantityOrdered\r\n"
    "4,12/31/19 23:59,1,102,Ann Poe,F,7\r\n"
)

# Made-up master delivery with a quoted comma in a supplier name.
MASTER = (
    "productID,productName,productPrice,supplierID,supplierName,storeID,storeName\n"
    "1,Trail Camera,100.00$,10,Aero,1,North Shop\n"
    '2,Desk Speaker,19.99$,20,"Sound, Inc.",#2,South Shop\n'
    "3,Broken Price,N/A,30,Wireco,1,North Shop\n"
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_transaction_files_keep_every_line(spark, scratch_dir):
    _write(scratch_dir, "a.csv", SHOP_A)
    _write(scratch_dir, "b.csv", SHOP_B)
    lines = read_transaction_files(spark, scratch_dir)
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    expected = sorted(
        [("a.csv", i + 1, t) for i, t in enumerate(SHOP_A.split("\n")[:-1])]
        + [("b.csv", i + 1, t) for i, t in enumerate(SHOP_B.split("\n")[:-1])]
    )
    assert rows == expected
    assert lines.select("line_id").distinct().count() == lines.count()
    clean = clean_transactions(lines).collect()
    assert sorted(r.order_id for r in clean) == [1, 2, 2, 4]
    typed = {r.order_id: r for r in clean}
    assert typed[1].customer_name == "Doe, Jane"
    assert typed[2].order_date == dt.datetime(2019, 4, 9, 8, 46)
    assert typed[4].quantity_ordered == 7


def test_master_file_binds_by_position(spark, scratch_dir):
    _write(scratch_dir, "master.csv", MASTER)
    raw = read_master_file(spark, scratch_dir)
    rows = sorted(raw.collect(), key=lambda r: r.md_row)
    assert [r.md_row for r in rows] == [1, 2, 3]
    assert rows[1].supplier_name == "Sound, Inc."
    assert rows[1].store_id == "#2"
    valid = {r.product_id: r for r in valid_product_rows(raw).collect()}
    assert sorted(valid) == [1, 2]
    assert str(valid[1].product_price) == "100.00"
    assert valid[2].store_id == 2


def test_date_dimension_of_2019(spark):
    days = build_date_dimension(spark, "2019-01-01", "2019-12-31").collect()
    assert len(days) == 365
    assert sum(d.is_weekend for d in days) == 104
    assert days[0].date_key == 20190101 and days[0].day_of_week == 3


def test_order_date_dimension_covers_whole_years(spark, sf0001):
    dim = jobs.date_dimension(spark, sf0001)
    years = {r.year for r in dim.select("year").distinct().collect()}
    # Repaired zero dates are facts of 1970-01-01.
    assert years == {1970, 2018, 2019, 2020}
    assert dim.count() == 365 + 365 + 365 + 366


def test_shuffle_partitions_follow_input_size():
    from salesmart.session import shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 8
    assert shuffle_partitions_for(100 * 2**40, 8000) == 409600


def test_fields_of_lines_with_stray_quotes(spark):
    from salesmart.sources.csv_lines import split_fields

    lines = ['1,"a, ""b""",2', '1,O"Neil,M,2', '"' * 20_000 + ",x", "a,,"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = [r[0] for r in df.select(split_fields("line")).collect()]
    assert rows[0] == ["1", 'a, "b"', "2"]
    assert rows[1] == ["1", 'O"Neil,M,2']
    assert rows[2][1] == "x"
    assert rows[3] == ["a", None, None]
