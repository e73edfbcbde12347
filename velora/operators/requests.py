"""Validation of scoring requests received as JSON text.

Each body is parsed once into a VARIANT, which keeps JSON types: a number
sent as text, a JSON null and a real number stay distinguishable, where a
typed ``from_json`` would silently coerce them. All checks are built-in
expressions, so validation is a narrow projection that also runs on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.preset import MEMBER_TYPES, REQUEST_LAT, REQUEST_LNG, RIDEABLE_TYPES

REQUEST_FIELDS = ("started_at", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "rideable_type")
COORDINATES = {"start_lat": REQUEST_LAT, "start_lng": REQUEST_LNG, "end_lat": REQUEST_LAT, "end_lng": REQUEST_LNG}
DOMAINS = {"member_casual": MEMBER_TYPES, "rideable_type": RIDEABLE_TYPES}
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A date with a time of day, and the same followed by a zone: Z, an offset such as +02:00, or a name.
LOCAL_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?"
ZONE = r"\s*(\[?[A-Za-z][A-Za-z_/]*)?([+-]\d{1,2}(:?\d{2}){0,2})?\]?"


def _field_type(v: Column, name: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    VOID (JSON null) and so on; NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _whole_json(body: Column) -> Column:
    """The body as a VARIANT, NULL unless it is one JSON value and nothing else.

    The parser stops after the first value and ignores what follows. Here the
    body is the first item of an array that its own hash closes, which is only
    reached when nothing else follows the body.
    """
    end = F.xxhash64(body)
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), end.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == end, F.try_variant_get(both, "$[0]", "variant"))


def validate_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Append ``valid``, ``errors`` and the typed request fields.

    ``errors`` holds sorted distinct codes: ``malformed`` alone when the body
    is not one JSON object; otherwise ``missing:<f>``, ``extra:<f>``,
    ``type:<f>``, ``range:<f>``, ``domain:<f>`` and ``timezone``. All typed
    fields are NULL when the body is invalid.
    """
    v = _whole_json(F.col(body))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    keys = F.json_object_keys(F.trim(F.col(body)))
    codes, typed = [], {}
    for name in REQUEST_FIELDS:
        t = _field_type(v, name)
        present = F.array_contains(keys, name)
        codes.append(F.when(~present, F.lit(f"missing:{name}")))
        if name in COORDINATES:
            lo, hi = COORDINATES[name]
            is_number = t.rlike(NUMBER_TYPES)
            value = F.try_variant_get(v, f"$.{name}", "double")
            in_box = value.between(lo, hi)
            codes.append(F.when(present & ~is_number, F.lit(f"type:{name}")))
            codes.append(F.when(present & is_number & ~in_box, F.lit(f"range:{name}")))
            typed[name] = value
        elif name == "started_at":
            text = F.try_variant_get(v, f"$.{name}", "string")
            is_text = t == "STRING"
            is_local = text.rlike(LOCAL_TIME + r"\s*$")
            zoned = ~is_local & text.rlike(LOCAL_TIME + ZONE + r"\s*$")
            parsed = F.when(is_local, F.trim(text).try_cast("timestamp_ntz"))
            codes.append(F.when(present & ~is_text, F.lit("type:started_at")))
            codes.append(F.when(present & is_text & zoned, F.lit("timezone")))
            codes.append(F.when(present & is_text & ~zoned & parsed.isNull(), F.lit("type:started_at")))
            typed[name] = parsed
        else:
            text = F.try_variant_get(v, f"$.{name}", "string")
            is_text = t == "STRING"
            allowed = text.isin(*DOMAINS[name])
            codes.append(F.when(present & ~is_text, F.lit(f"type:{name}")))
            codes.append(F.when(present & is_text & ~allowed, F.lit(f"domain:{name}")))
            typed[name] = text
    extras = F.transform(F.array_except(keys, F.array(*[F.lit(f) for f in REQUEST_FIELDS])),
                         lambda k: F.concat(F.lit("extra:"), k))
    found = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*codes)), extras)))
    errors = F.when(is_object, found).otherwise(F.array(F.lit("malformed")))
    out = df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    return out.withColumns({name: F.when(F.col("valid"), expr) for name, expr in typed.items()})


REQUEST_OUTPUT = ("request_id", "batch_id", "valid", "errors", *REQUEST_FIELDS)


def validate_batches(validated: DataFrame, max_requests: int = 1000) -> DataFrame:
    """Accept or reject each client call as a whole: between 1 and
    ``max_requests`` rows, all valid. One aggregation with a map-side combine,
    so a call of any size costs one partial count per task."""
    g = validated.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_requests"),
                                          F.count_if(~F.col("valid")).alias("n_invalid"))
    accepted = (F.col("n_requests") >= 1) & (F.col("n_requests") <= max_requests) & (F.col("n_invalid") == 0)
    reason = (F.when(F.col("n_requests") > max_requests, F.lit("too_large"))
              .when(F.col("n_invalid") > 0, F.lit("invalid_request")))
    return g.select("batch_id", "n_requests", "n_invalid", accepted.alias("accepted"), reason.alias("reason"))
