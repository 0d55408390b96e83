"""A folder of monthly files: sound ones become one table, damaged ones a line in the report."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.plans import runs
from meterline.sources.monthly import load_monthly_folder, read_monthly_trips
from support import normalise, sf_dir


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_mixed_folder(spark):
    data, folder = sf_dir("odd"), tempfile.mkdtemp(prefix="monthly-files-")
    current, legacy = (pq.read_table(os.path.join(data, f"{name}.parquet")) for name in ("taxi_trips", "taxi_trips_legacy"))
    half = current.num_rows // 2
    distance = current.schema.get_field_index("trip_distance")
    instant = current.schema.get_field_index("tpep_pickup_datetime")
    second = current.slice(half)
    second = second.set_column(instant, "TPEP_pickup_datetime", second.column(instant).cast(pa.timestamp("us", "UTC")))
    second = second.set_column(distance, "trip_distance", second.column(distance).cast(pa.float32()))
    files = {
        "first": current.slice(0, half), "old layout": legacy, "second": second, "empty": legacy.slice(0, 0),
        "lacks": current.drop_columns(["fare_amount", "VendorID"]),
        "text": current.set_column(distance, "Trip_Distance", current.column(distance).cast(pa.string())),
    }
    for name, table in files.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    with open(f"{folder}/torn.parquet", "wb") as file:
        file.write(b"PAR1 made up, as if a download had stopped")
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("not a trip file")

    location = tempfile.mkdtemp(prefix="monthly-trips-") + "/trips"
    report = {r.file_name: tuple(r)[1:] for r in load_monthly_folder(spark, folder, location).collect()}
    assert report.pop("torn")[:2] == (False, 0)
    assert report == {
        "first": (True, half, [], []), "second": (True, current.num_rows - half, [], []),
        "old layout": (True, legacy.num_rows, [], []), "empty": (True, 0, [], []),
        "lacks": (False, 0, ["fare_amount", "vendor_id"], []), "text": (False, 0, [], ["trip_distance"]),
    }
    # One file stores distances in 32 bits.
    whole = runs.run_scan_trip_files(spark, data)
    loaded = read_monthly_trips(spark, location)
    assert loaded.columns == whole.columns
    short = F.col("trip_distance").cast("float")
    assert rows(loaded.withColumn("trip_distance", short)) == rows(whole.withColumn("trip_distance", short))


def test_nothing_accepted(spark):
    folder, location = tempfile.mkdtemp(prefix="monthly-files-"), tempfile.mkdtemp(prefix="monthly-trips-") + "/trips"
    pq.write_table(pa.table({"a": [1]}), f"{folder}/other.parquet")
    (only,) = load_monthly_folder(spark, folder, location).collect()
    assert not only.accepted and len(only.missing_columns) == 19
    assert read_monthly_trips(spark, location).count() == 0
