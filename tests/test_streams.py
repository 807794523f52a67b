"""Streaming jobs end with the same tables as the batch jobs, also when the
stream is stopped part-way and resumed from its checkpoint.

The tests lay out raw line files in a landing folder themselves: the lines of
each loaded year written as one delivery, oldest first.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kpiforge.sources import tables
from kpiforge.streaming import retail_streams as rs

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def land(spark, data_dir, landing, years):
    lines = tables.raw_order_lines(spark, data_dir)
    for y in years:
        lines.where(F.year("loaded_date") == y).write.mode("append").parquet(landing)


def loaded_years(spark, data_dir):
    lines = tables.raw_order_lines(spark, data_dir)
    return sorted(r[0] for r in lines.select(F.year("loaded_date")).distinct().collect())


def line_values(df):
    return sorted(df.drop("detail_id", "etl_loaded_at").collect())


# Invented exports: a byte order mark, both kinds of line ends, quoted line breaks, commas and quotes, a last record
# without a line end, an absent field, a surplus one, a file without records, and one file delivered twice.
HEADERS = {"2024-01-01": ["\ufefforder_id,order_date,customer_name,state,city\r\nb-1,05-01-2024,\"Rao, A\",Goa,\"Old\r\nTown\"\r\n"],
           "2024-01-02": ["ID,D,N,S,C\nB-2,06-01-2024,Ann,Delhi,Delhi,surplus\nB-3,06-01-2024,Ann,Delhi\nB-4,06-01-2024,Ann,,Delhi\n\n"]}
TWICE = "order_id,amount,profit,quantity,category,sub_category,payment_mode\nB-1,10.5,1,2,Furniture,\"Desk \"\"L\"\"\",COD\nB-2,7,,1,Toys,Kite,UPI"
LINES = {"2024-01-03": [TWICE, "\"a\nb\",x\n\"B-2\",\" 7\",\"1\",\"1\",\"Toys\",\"Kite\",\"UPI\"\n"],
         "2024-01-05": ["header only\n", TWICE, "h\r\nb-2,7,1,1,\"To\nys\",Kite,upi\r\nB-9,7,1,1,Toys,Kite,UPI\r\nB-2,7,1,1,Toys,\"\",UPI"]}


def land_files(folder, files):
    for date, texts in files.items():
        for at, text in enumerate(texts):
            path = folder / f"loaded_date={date}" / f"{at}.csv"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())


def test_stream_state_leaves_the_memory_and_the_session_keeps_its_settings(spark, tmp_path):
    # One made-up line; the checkpoint names the state store that the query uses.
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    spark.createDataFrame([("B-1", "10", "1", "1", "Clothing", "Saree", "UPI", None)], rs.RAW_LINE_SCHEMA).write.parquet(landing)
    orders = spark.createDataFrame([("B-1",)], "order_id string")
    before = spark.conf.get(rs.STATE_STORE_CONF, None)
    rs.run_to_end(rs.ingest_lines(rs.raw_line_stream(spark, landing), orders, out, checkpoint))
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(rs.STATE_STORE_CONF, None) == before
    # The state of a micro-batch is saved as what it adds, not as a whole copy.
    assert list((tmp_path / "checkpoint" / "state").rglob("1.changelog"))
