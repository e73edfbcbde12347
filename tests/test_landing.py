import datetime as dt
import os

from velora.operators.clocks import shifted_clocks

DECLARED = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
            "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")
LISTING = "file_path string, file_size bigint, modified_at timestamp_ntz, header_line string"


def write(folder, rel, header, lines):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(header + "\n" + "".join(line + "\n" for line in lines))
    return os.path.getsize(path)


def test_clock_of_a_file_runs_ahead(spark):
    # b has the hours of a and c, five hours late
    hours = {"a": [7, 8, 8, 17], "b": [12, 13, 13, 22], "c": [7, 8, 8, 17]}
    rows = [(f, dt.datetime(2026, 7, 1 + i, h)) for f, own in hours.items() for i, h in enumerate(own)] + [("a", None)]
    trips = spark.createDataFrame(rows, "source_file string, started_at timestamp_ntz")
    got = {r.source_file: r for r in shifted_clocks(trips).collect()}
    assert (got["b"].n, got["b"].peak_hour, got["b"].shift_hours, got["b"].suspicious, got["b"].difference) == (4, 13, 5, True, 2.0)
    assert (got["a"].n, got["a"].peak_hour, got["a"].shift_hours, got["a"].suspicious, got["a"].difference) == (4, 8, 0, False, 1.0)
    alone = shifted_clocks(trips.filter("source_file = 'a'")).first()
    assert (alone.difference, alone.shift_hours, alone.suspicious) == (None, None, False)
