import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from helpers import ride, rides_df
from velora.plans.refresh import file_actions, published, refresh_table
from velora.preset import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)
LISTING = "file_path string, file_size bigint, modified_at timestamp_ntz, header_line string"
FINGERPRINT = "file_path string, file_size bigint, modified_at timestamp_ntz"
DAY = dt.datetime(2026, 7, 1)


def listing(spark, **files):
    return spark.createDataFrame([(name, size, DAY, header) for name, (size, header) in files.items()], LISTING)


def state(spark, folder):
    return tuple(sorted((r.source_file, r.ride_id) for r in published(spark, folder, part).collect()) for part in ("clean", "quarantine"))


def test_actions(spark):
    files = listing(spark, a=(5, HEADER), b=(5, HEADER), c=(5, HEADER), d=(5, "ride_id"), e=(0, None), **{"f.tmp": (9, HEADER)})
    seen = spark.createDataFrame([("a", 5, DAY), ("a", 5, DAY), ("b", 4, DAY), ("z", 1, DAY)], FINGERPRINT)
    assert {r.file_path: r.action for r in file_actions(files, seen).collect()} == {
        "a": "unchanged", "b": "changed", "c": "new", "d": "refused", "e": "ignored", "f.tmp": "ignored"}


@pytest.fixture()
def trips():
    """Two files: a good trip, one without a destination, one in a place far away; and a single good trip."""
    return [ride("A1", source="a"), ride("A2", end=None, source="a"), ride("A3", end_lat=10.0, source="a"), ride("B1", source="b")]


def test_counts_and_second_run_and_changed_file(spark, work_dir, trips):
    none, both = spark.createDataFrame([], FINGERPRINT), listing(spark, a=(5, HEADER), b=(5, HEADER))
    first = {r.file_path: tuple(r)[1:] for r in refresh_table(both, none, rides_df(spark, trips), work_dir).collect()}
    assert first == {"a": ("new", 3, 1, 1, 1), "b": ("new", 1, 0, 0, 1)}
    assert state(spark, work_dir) == ([("a", "A1"), ("b", "B1")], [("a", "A3")])
    again = refresh_table(both, none, rides_df(spark, trips), work_dir).collect()
    assert {tuple(r)[1:] for r in again} == {("unchanged", 0, 0, 0, 0)}
    # The changed file has fewer trips, on another day.
    later = [ride("A9", started=dt.datetime(2026, 7, 20, 9), source="a"), trips[-1]]
    changed = refresh_table(listing(spark, a=(6, HEADER), b=(5, HEADER)), none, rides_df(spark, later), work_dir)
    assert {r.file_path: r.action for r in changed.collect()} == {"a": "changed", "b": "unchanged"}
    assert state(spark, work_dir) == ([("a", "A9"), ("b", "B1")], [])


@pytest.mark.parametrize("stop_at", ["clean", "quarantine", "manifest"])
def test_a_rerun_after_a_stop_gives_the_same_table(spark, work_dir, trips, monkeypatch, stop_at):
    none, both, write = spark.createDataFrame([], FINGERPRINT), listing(spark, a=(5, HEADER), b=(5, HEADER)), DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith(f"/{stop_at}") and self._df.count():
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError):
        refresh_table(both, none, rides_df(spark, trips), work_dir)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    refresh_table(both, none, rides_df(spark, trips), work_dir)
    assert state(spark, work_dir) == ([("a", "A1"), ("b", "B1")], [("a", "A3")])
