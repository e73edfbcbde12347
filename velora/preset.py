"""Constants of the bike-share trip pipeline.

Operators take these as default arguments; callers may pass their own.
"""

# The 13 trip columns of a landing file, in their declared order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

TIMESTAMP_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")

# A trip with any of these missing has no known destination.
DESTINATION_COLUMNS = ("end_station_id", "end_station_name", "end_lat", "end_lng")

# Cleaning limits, in minutes: longest plausible trip and the false-trip limit
# for trips that return to their start station.
MAX_TRIP_MINUTES = 1440.0
FALSE_TRIP_MINUTES = 2.0

# Category domains.
RIDEABLE_TYPES = ("classic_bike", "electric_bike")
MEMBER_TYPES = ("member", "casual")

# Coordinate box of the trip contracts (inclusive), degrees.
CONTRACT_LAT = (40.60, 40.85)
CONTRACT_LNG = (-74.20, -73.90)

# Narrower box accepted from scoring requests (inclusive), degrees.
REQUEST_LAT = (40.65, 40.80)
REQUEST_LNG = (-74.12, -73.95)

# Contract thresholds.
MIN_ROWS = 1000
MAX_DESTINATION_NULL_SHARE = 0.05
DERIVED_TOLERANCE_MIN = 0.01
MEDIAN_BAND_MIN = (3.0, 15.0)
MIN_DURATION_MIN = 1.0

# Model inputs and target.
NUMERIC_FEATURES = ("distance_km",)
CATEGORICAL_FEATURES = ("member_casual", "rideable_type", "hour", "weekday")
TARGET = "duration_min"
SEED = 42
TEST_SHARE = 0.2

# Drift: numeric and categorical columns, decision floors and alert share.
DRIFT_NUMERIC = ("distance_km", "duration_min")
DRIFT_CATEGORICAL = ("member_casual", "rideable_type", "hour", "weekday")
PSI_FLOOR = 0.10
CRAMERS_V_FLOOR = 0.10
ALERT_SHARE = 0.30
NULL_BASELINE_REPETITIONS = 30
NULL_BASELINE_FACTOR = 5.0
P_VALUE_FLAG = 0.05

# Promotion: a candidate must beat the champion's MAE by this relative margin.
PROMOTION_MARGIN = 0.02

# Grid search: ridge penalties, boosting rounds and learning rates.
RIDGE_ALPHAS = (0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)
BOOSTING_ROUNDS = (100, 300, 500)
BOOSTING_RATES = (0.03, 0.1, 0.3, 0.5)

# Monitoring: histogram bounds of predicted minutes and of call latency
# (the latter are the default buckets of a Prometheus client histogram).
PREDICTION_BUCKETS = (1, 2, 5, 10, 15, 20, 30, 45, 60, 90, 120)
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10)
MONITOR_WINDOW = "5 minutes"
MONITOR_WINDOW_SECONDS = 300
MONITOR_LATENESS = "6 hours"
ERROR_RATE_FLOOR = 0.0001

# Display labels of the exploration report, which is in Spanish: days from Monday on, user types and bike types.
WEEKDAY_LABELS = ("lun", "mar", "mié", "jue", "vie", "sáb", "dom")
USER_LABELS = {"member": "miembro", "casual": "casual"}
BIKE_LABELS = {"classic_bike": "clásica", "electric_bike": "eléctrica"}
