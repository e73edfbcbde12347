import datetime as dt

from pyspark.sql import functions as F

from helpers import ride, rides_df
from velora.plans.cleaning import clean_rides
from velora.streaming import cleaning


def test_stream_clean_equals_batch_and_restart_adds_nothing(spark, data_dir, work_dir):
    tables = f"{data_dir}/sf0.001"
    for q in cleaning.start_cleaning(spark, tables, work_dir):
        q.awaitTermination()
    cols = ["ride_id", "started_at", "ended_at", "source_file", "duration_min"]
    first = sorted(map(tuple, cleaning.read_clean(spark, work_dir).select(*cols).collect()), key=repr)
    batch = sorted(map(tuple, clean_rides(spark, tables).select(*cols).collect()), key=repr)
    assert first == batch
    for q in cleaning.start_cleaning(spark, tables, work_dir):
        q.awaitTermination()
    again = sorted(map(tuple, cleaning.read_clean(spark, work_dir).select(*cols).collect()), key=repr)
    assert again == first
    assert "start_date" in cleaning.read_clean(spark, work_dir).columns


def test_contract_per_delivery_does_not_depend_on_how_rows_arrive(spark, work_dir):
    trips = [ride(f"A{i}", minutes=4.0 + i % 3, source="a") for i in range(9)] + [ride(f"B{i}", minutes=0.5, source="b") for i in range(3)] + [ride("A1", source="b")]
    reports = []
    for name, parts in (("one", 1), ("many", 5)):
        rides_df(spark, trips).repartition(parts).write.parquet(f"{work_dir}/{name}/rides.parquet")
        for _ in range(2):  # the restart finds nothing new
            cleaning.start_contract(spark, f"{work_dir}/{name}", f"{work_dir}/{name}/out", files_per_trigger=1).awaitTermination()
        reports.append({(r.source_file, r.rule, r.column): (r.observed, r.passed) for r in cleaning.contract_report(spark, f"{work_dir}/{name}/out").collect()})
    assert reports[0] == reports[1] and len(reports[0]) == 2 * 17 + 4
    report = reports[0]
    assert report["a", "all", "*"] == (0.0, True)
    assert report["b", "range", "duration_min"] == (3.0, False) and report["b", "all", "*"] == (1.0, False)
    assert report[None, "unique", "ride_id"] == (1.0, False) and report[None, "min_rows", "*"] == (13.0, False)
    assert report[None, "median_band", "duration_min"] == (5.0, True) and report[None, "all", "*"] == (2.0, False)
