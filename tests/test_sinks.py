"""Writers: ordered text round trips, text layouts and keyed merges."""

import glob
import tempfile

from types import SimpleNamespace

from pyspark.sql import functions as F

from seastate.session import write_and_read
from seastate.sinks import formats
from seastate.plans import products
from seastate.sinks.text import read_ordered_text, write_ordered_text, write_text_tables


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_ordered_text_round_trip_across_parts(spark):
    n = 5000
    df = spark.range(n).select(
        (F.col("id") % 3).cast("bigint").alias("device_id"),
        F.lit(0).alias("version_group"),
        F.floor(F.col("id") / 3).cast("long").alias("seq"),
        F.concat(F.lit("line "), F.col("id").cast("string")).alias("line"),
    ).repartition(7)
    path = fresh()
    write_ordered_text(df, path, ["device_id", "version_group"])
    back = read_ordered_text(spark, path, ["device_id", "version_group"])
    got = sorted((r["device_id"], r["seq"], r["line"]) for r in back.collect())
    want = sorted((r["device_id"], r["seq"], r["line"]) for r in df.collect())
    assert got == want


def test_gzip_text_round_trip(spark):
    df = spark.createDataFrame([(1, 0, i, f"x{i}") for i in range(10)],
                               "device_id bigint, version_group int, seq long, line string")
    path = fresh()
    write_ordered_text(df, path, ["device_id", "version_group"], compression="gzip")
    back = read_ordered_text(spark, path, ["device_id", "version_group"])
    assert sorted((r["seq"], r["line"]) for r in back.collect()) == [(i, f"x{i}") for i in range(10)]


def test_bulk_line_layout(spark):
    df = spark.createDataFrame(
        [(1666809098.0, 1.234, None, 10.24, 270.0, 45.0, 12.5, 81.028468)],
        "epoch double, hm0 double, tm01 double, tp double, mean_dir double, peak_dir double, "
        "mean_spread double, peak_spread double",
    )
    line = df.select(formats.bulk_line().alias("l")).first()["l"]
    assert line == "2022, 10, 26, 18, 31, 38, 0,   1.23,    nan,  10.24, 270.00,  45.00,  12.50,  81.03 "


def test_series_line_layout(spark):
    df = spark.createDataFrame([(1610000000.1, 0.123, -0.05, None)], "epoch double, x_m double, y_m double, z_m double")
    line = df.select(formats.series_line("displacement").alias("l")).first()["l"]
    assert line == "2021,1,7,6,13,20,99,1.23000e-01,-5.00000e-02,nan"


def test_numbers_round_as_printf_does(spark):
    df = spark.createDataFrame([(1610000000.0, 8, [0.15625, None, 1.005, float("nan")], 0.125), (1610000000.0, 8, None, None)],
                               "epoch double, dof int, bin_values array<double>, temp_c double")
    spectra, none = [r[0] for r in df.select(formats.spectra_line()).collect()]
    assert spectra.endswith(" , 8 , 1.562e-01 , nan , 1.005e+00 , nan") and none.endswith(" , 8 , ")
    assert [r[0][-5:] for r in df.select(formats.series_line("sst")).collect()] == [" 0.12", "0,nan"]


def test_parts_hold_whole_groups_or_fixed_numbers_of_lines(spark):
    df = spark.range(-1, 250).select(F.lit(1).cast("long").alias("device_id"), F.lit(0).alias("version_group"), F.col("id").alias("seq"), F.col("id").cast("string").alias("line"))
    small = df.where("seq < 40").withColumn("device_id", F.lit(2).cast("long"))
    path = fresh()
    write_ordered_text(df.unionByName(small).repartition(5), path, ["device_id", "version_group"], lines_per_part=100)
    files = {d: sorted(glob.glob(f"{path}/device_id={d}/version_group=0/part-*")) for d in (1, 2)}
    lines = {d: [open(f).read().split() for f in files[d]] for d in files}
    assert [len(x) for x in lines[1]] == [100, 100, 51] and [len(x) for x in lines[2]] == [41]
    assert sum(lines[1], []) == [str(k) for k in range(-1, 250)]
    back = read_ordered_text(spark, path, ["device_id", "version_group"], first_seq=-1)
    assert back.where("line <> cast(seq as string)").isEmpty() and back.count() == 292


def test_text_tables_keep_order_and_small_ones_are_one_file(spark, tmp_path):
    rows = [(1, 0, f, k) for f, n in (("0000", 30), ("0001", 250), ("0002", 40)) for k in range(2, n + 2)]
    rows += [(2, 1, f, k) for f in ("0000", "0001", "0003") for k in range(5, 35)]
    df = spark.createDataFrame(rows, "device_id bigint, version_group int, file_name string, line_no int").repartition(6)
    path = str(tmp_path / "t")
    write_text_tables(df, path, products.GROUP, F.concat_ws(",", "file_name", "line_no"), "# head", lines_per_part=100)
    for device, group in ((1, 0), (2, 1)):
        files = sorted((tmp_path / "t" / f"device_id={device}" / f"version_group={group}").glob("part-*"))
        want = ["# head"] + [f"{f},{k}" for d, _, f, k in rows if d == device]
        assert sum((f.read_text().splitlines() for f in files), []) == want
        assert (len(files) == 1) == (device == 2)
    back = read_ordered_text(spark, path, products.GROUP, first_seq=-1)
    assert sorted((r.device_id, r.seq) for r in back.collect()) == [(1, k) for k in range(-1, 320)] + [(2, k) for k in range(-1, 90)]


def test_series_are_worked_out_once_for_their_text(spark, monkeypatch, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    schema = "device_id bigint, version_group int, file_name string, line_no int, epoch double, temp_c double"
    df = spark.createDataFrame([(1, 0, "0000_SST.CSV", k, 1.6e9 + k, k / 8) for k in range(2, 52)], schema)
    monkeypatch.setattr(products, "series_frames", lambda fleet, names: {"sst": df.mapInPandas(count, schema)})
    products.write_series_csv(SimpleNamespace(spark=spark), str(tmp_path / "t"), ["sst"])
    assert seen.value == 50
    assert products.read_series_csv(spark, str(tmp_path / "t")).count() == 51


def test_each_folder_gets_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    df = spark.range(4000).selectExpr("id", "id % 7 AS device_id", "cast(id % 3 AS int) AS version_group").repartition(16)
    back = write_and_read(df, f"{tmp_path}/t", ["device_id", "version_group"])
    assert len(list(tmp_path.glob("t/*/*/*.parquet"))) == 21
    assert sorted(map(tuple, back.collect())) == [(i, i % 7, i % 3) for i in range(4000)]
