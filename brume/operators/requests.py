"""Fog-probability requests: parsing, validation, routing, scoring and the what-if form.

A request payload is JSON text holding the 24 model features and an optional
``model``. Parsing stays in Spark expressions: the payload becomes a VARIANT, so
each value keeps its JSON type (number, boolean, string, null), and every
check below is a column expression evaluated per row without Python.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume import schemas as S
from brume.ml.train import LOGISTIC, RANDOM_FOREST, class_one_probability
from brume.operators.ranking import exact_medians
from brume.operators.sizing import settle
from brume.session import shared_dir

MALFORMED = "Malformed request"
STATUS_OK = 200
STATUS_BAD = 400
PROBABILITY_DECIMALS = 4

# What-if form: defaults for inputs left empty, in feature order (temperature,
# dew point, humidity, wind speed, wind direction, visibility, altimeter, rain).
FORM_INPUTS = [
    "temp_c", "dewpoint_c", "humidity_percent", "wind_speed_mps", "wind_direction_deg",
    "visibility_km", "altimeter_inhg", "precip_1hr_in",
]
FORM_DEFAULTS = [12.0, 10.0, 95.0, 2.0, 180.0, 5.0, 30.0, 0.0]
FORM_MESSAGE_PREFIX = "🌫️ Fog Probability: "


def parse_payload(payload: Column) -> Column:
    """The payload as a VARIANT, NULL when it is not valid JSON.

    Bare ``NaN``/``Infinity`` tokens are JSON numbers to the scoring service but
    not to the VARIANT parser; they are rewritten to an overflowing number, which
    parses to an infinite double and so stays non-finite. The rewrite only touches
    a token between separators, so valid JSON stays valid even when such text occurs
    inside a string. The parser stops after the first value; a payload that is still
    valid as an array's only item and as an object's only field has nothing after it.
    """
    fixed = F.regexp_replace(payload, r"([:,\[]\s*)(?:-?Infinity|NaN)(?=\s*[,}\]])", "$11e999")
    alone = [F.try_parse_json(F.concat(F.lit(a), fixed, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"p":', "}"))]
    return F.when(alone[0] & alone[1], F.try_parse_json(fixed))


# A JSON value's text when it is a number, a boolean or a numeric string with
# surrounding white space; anything else fails this check.
_VALUE_TEXT = r"^\s*[-+.0-9eE]+\s*$|^(true|false)$"


def assess_value(item: Column) -> Column:
    """struct(code, value) of one feature given as a VARIANT (SQL NULL when absent).

    Codes: 0 ok, 1 missing, 2 invalid. Valid values are finite JSON numbers, true
    (1) and false (0), and strings that read as a decimal number after trimming
    white space. Casting the VARIANT to double accepts exactly those and also
    lenient spellings of numbers in strings, which the text check rejects; a JSON
    null, array or object casts to NULL, and a string "true" casts to NULL.
    """
    number = item.try_cast("double")
    ok = (F.abs(number) < F.lit(float("inf"))) & item.try_cast("string").rlike(_VALUE_TEXT)
    code = F.when(item.isNull(), F.lit(1)).when(ok, F.lit(0)).otherwise(F.lit(2))
    return F.struct(code.alias("code"), F.when(ok, number).alias("value"))


def route_model(model: Column) -> Column:
    """``random_forest`` only when the payload's ``model`` (a VARIANT) is exactly
    that string; ``logistic`` otherwise (absent, null, another type or spelling)."""
    return F.when(F.to_json(model) == F.lit(f'"{RANDOM_FOREST}"'), F.lit(RANDOM_FOREST)).otherwise(
        F.lit(LOGISTIC)
    )


def first_problem(assessed: Column) -> Column:
    """The error of the first feature, in feature order, whose code is not 0.

    ``assessed`` is the array of (code, value) structs. The first bad position
    comes from ``array_position`` and the name from one lookup, so the expression
    stays small for any number of features.
    """
    names = F.array(*[F.lit(n) for n in S.MODEL_FEATURES])
    idx = F.array_position(F.transform(assessed, lambda a: a["code"] != 0), True).cast("int")
    code = F.element_at(assessed, F.greatest(idx, F.lit(1)))["code"]
    prefix = F.when(code == 1, F.lit("Missing field: '")).otherwise(F.lit("Invalid field: '"))
    return F.when(idx > 0, F.concat(prefix, F.element_at(names, F.greatest(idx, F.lit(1))), F.lit("'")))


_ITEMS = "struct<" + ",".join(f"{n}:variant" for n in S.MODEL_FEATURES + ["model"]) + ">"


def assess_requests(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``model`` (route), ``features`` (24 doubles, NULL when rejected) and
    ``error`` (NULL when accepted).

    The payload is parsed once and its 24 values pulled out together by one cast
    of the VARIANT to a struct; each value then takes a few compiled expressions.
    """
    # Of a repeated key the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = parse_payload(F.col(payload))
    # Valid JSON whose text opens with a brace is an object.
    is_object = v.isNotNull() & F.coalesce(F.col(payload).rlike(r"^\s*\{"), F.lit(False))
    parsed = requests.withColumns({"_is_object": is_object, "_items": F.try_variant_get(v, "$", _ITEMS)})
    parsed = parsed.withColumn("_model", route_model(F.col("_items.model")))
    items = F.array(*[F.col(f"_items.{n}") for n in S.MODEL_FEATURES])
    assessed = parsed.withColumn("_a", F.transform(items, assess_value))
    error = F.when(~F.col("_is_object"), F.lit(MALFORMED)).otherwise(first_problem(F.col("_a")))
    out = assessed.withColumns({"model": F.col("_model"), "error": error})
    out = out.withColumn(
        "features", F.when(F.col("error").isNull(), F.transform(F.col("_a"), lambda a: a["value"]))
    )
    return out.drop("_is_object", "_model", "_items", "_a")


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds.

    Written as a generator over a one-element array rather than a filter: the
    optimizer pushes a filter below the projection that computes its condition and
    would evaluate the whole payload assessment twice, but it does not push through
    a generator, so each row is assessed once.
    """
    return df.select(F.inline(F.filter(F.array(F.struct(*columns)), lambda _: condition)))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests: id, arrival time, routed model and the 24 features."""
    assessed = assess_requests(requests)
    return rows_where(assessed, F.col("error").isNull(), ["request_id", "received_at", "model", "features"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with the service's error message and status 400."""
    assessed = assess_requests(requests)
    return rows_where(
        assessed,
        F.col("error").isNotNull(),
        ["request_id", "received_at", "error", F.lit(STATUS_BAD).alias("status")],
    )


def _feature_columns(features: Column) -> list[Column]:
    return [features[i].alias(name) for i, name in enumerate(S.MODEL_FEATURES)]


def score_assessed(assessed: DataFrame, models: dict[str, PipelineModel], keys: list[str]) -> DataFrame:
    """Score assessed requests: each accepted row by its routed model and that
    model's own scaler; rejected rows keep their error with status 400."""
    parts = []
    for name, model in models.items():
        routed = rows_where(
            assessed, F.col("error").isNull() & (F.col("model") == F.lit(name)), [*keys, "model", "features"]
        )
        rows = routed.select(*keys, "model", *_feature_columns(F.col("features")))
        scored = class_one_probability(model, rows)
        parts.append(
            scored.select(
                *keys,
                "model",
                F.bround(F.col("probability"), PROBABILITY_DECIMALS).alias("probability_of_fog"),
                F.lit(None).cast("string").alias("error"),
                F.lit(STATUS_OK).alias("status"),
            )
        )
    rejected = rows_where(
        assessed,
        F.col("error").isNotNull(),
        [
            *keys,
            F.lit(None).cast("string").alias("model"),
            F.lit(None).cast("double").alias("probability_of_fog"),
            "error",
            F.lit(STATUS_BAD).alias("status"),
        ],
    )
    out = rejected
    for p in parts:
        out = out.unionByName(p)
    return out


def score_requests(requests: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """One result row per request: routed model and probability (4 decimals), or
    the error with status 400.

    In batch, the compact assessment (ids, route, error, 24 numbers) is computed
    once and checkpointed, since the accepted rows of each route and the rejected
    rows are read from it separately; a stream's micro-batches are scored directly.
    """
    assessed = assess_requests(requests).drop("payload")
    if not assessed.isStreaming:
        shared_dir(assessed.sparkSession)
        assessed = assessed.checkpoint()
    return score_assessed(assessed, models, ["request_id", "received_at"])


def expand_what_if(forms: DataFrame) -> DataFrame:
    """The form's eight inputs as the 24-feature request: lags, means and
    yesterday's readings copy today's, deltas are 0, night 1, month 11 and
    yesterday foggy 1. A NULL input stays NULL wherever it is copied."""
    c = {name: F.col(name).cast("double") for name in FORM_INPUTS}
    values = {
        **c,
        "temp_c_lag_1hr": c["temp_c"],
        "humidity_lag_1hr": c["humidity_percent"],
        "visibility_lag_1hr": c["visibility_km"],
        "temp_delta_1hr": F.lit(0.0),
        "humidity_delta_1hr": F.lit(0.0),
        "visibility_delta_1hr": F.lit(0.0),
        "temp_avg_3hr": c["temp_c"],
        "humidity_avg_3hr": c["humidity_percent"],
        "visibility_avg_3hr": c["visibility_km"],
        "is_night": F.lit(1.0),
        "month": F.lit(11.0),
        "temp_c_7pm_yesterday": c["temp_c"],
        "dewpoint_c_7pm_yesterday": c["dewpoint_c"],
        "humidity_7pm_yesterday": c["humidity_percent"],
        "visibility_7pm_yesterday": c["visibility_km"],
        "is_foggy_at_7pm_yesterday": F.lit(1.0),
    }
    return forms.select("submission_id", F.array(*[values[n] for n in S.MODEL_FEATURES]).alias("features"))


def complete_form_inputs(forms: DataFrame) -> DataFrame:
    """Submissions with every input left empty set to the form's starting value, and
    ``filled_inputs``, the names of those inputs in form order."""
    filled = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in FORM_INPUTS]))
    values = [
        F.coalesce(F.col(n).cast("double"), F.lit(start)).alias(n) for n, start in zip(FORM_INPUTS, FORM_DEFAULTS)
    ]
    return forms.select("submission_id", *values, filled.alias("filled_inputs"))


def earliest_copy(columns: list[str]) -> Column:
    """Aggregate over the copies of one request: the columns other than ``request_id`` of the
    copy received first."""
    rest = [c for c in columns if c not in ("request_id", "received_at")]
    return F.min(F.struct("received_at", *rest))


def request_latency(requests: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Per client and UTC day: requests, those received more than ``late_hours`` after they
    were sent, and the median and longest delay in seconds.

    Copies of a request count once, by the copy received first. The delay is negative when
    the client's clock runs ahead."""
    first = requests.groupBy("request_id").agg(earliest_copy(["sent_at", "client"]).alias("c")).select("c.*")
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    delays = first.select("client", F.to_date("received_at").alias("day"), delay.alias("delay")).checkpoint()
    totals = delays.groupBy("client", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("delay") > F.lit(late_hours * 3600)).alias("late_requests"),
        F.max("delay").alias("max_delay_seconds"),
    )
    medians = exact_medians(delays, ["client", "day"], "delay").withColumnRenamed("median", "median_delay_seconds")
    return totals.join(medians, ["client", "day"], "left").select(
        "client", "day", "requests", "late_requests", "median_delay_seconds", "max_delay_seconds"
    )


def feature_drift(accepted: DataFrame, training: DataFrame) -> DataFrame:
    """Per UTC day and model feature: how the day's requests compare with the training rows.

    ``accepted`` holds parsed requests, of which each id counts once, by the copy received
    first; ``training`` holds the features as double columns. ``outside_share`` is the share of
    requests below the smallest or above the largest training value."""

    def by_feature(rows: DataFrame, keep: list[Column], values: list[Column]) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in zip(S.MODEL_FEATURES, values)]
        return rows.select(*keep, F.inline(F.array(*cells)))

    first = accepted.groupBy("request_id").agg(earliest_copy(["features"]).alias("c")).select("c.*")
    items = [F.col("features")[i] for i in range(len(S.MODEL_FEATURES))]
    asked = by_feature(first, [F.to_date("received_at").alias("day")], items).checkpoint()
    learned = by_feature(training, [], [F.col(n) for n in S.MODEL_FEATURES])
    limits = learned.groupBy("feature").agg(F.min("value").alias("_low"), F.max("value").alias("_high"))
    limits = limits.join(exact_medians(learned, ["feature"], "value"), "feature")
    limits = settle(limits.withColumnRenamed("median", "training_median"))
    outside = (F.col("value") < F.col("_low")) | (F.col("value") > F.col("_high"))
    days = asked.join(limits, "feature", "left").groupBy("day", "feature").agg(
        F.count(F.lit(1)).alias("requests"),
        F.first("training_median").alias("training_median"),
        F.avg(outside.cast("int")).alias("outside_share"),
    )
    medians = exact_medians(asked, ["day", "feature"], "value").withColumnRenamed("median", "request_median")
    return days.join(medians, ["day", "feature"]).select(
        "day", "feature", "requests", "request_median", "training_median", "outside_share"
    )


def format_probability(df: DataFrame) -> DataFrame:
    """Add ``message``: the probability as a percentage with two decimals, as the
    form shows it, or ``Error: `` and the error text."""
    percent = F.format_string("%.2f", F.col("probability_of_fog") * F.lit(100.0))
    message = F.when(
        F.col("error").isNull(), F.concat(F.lit(FORM_MESSAGE_PREFIX), percent, F.lit("%"))
    ).otherwise(F.concat(F.lit("Error: "), F.col("error")))
    return df.withColumn("message", message)


def what_if_forecast(forms: DataFrame, logistic: PipelineModel) -> DataFrame:
    """Score form submissions with the logistic model and format the message the
    form shows; a NULL input yields the service's error for the first NULL feature."""
    expanded = expand_what_if(forms)
    states = F.transform(
        F.col("features"),
        lambda x: F.struct(F.when(x.isNull(), F.lit(2)).otherwise(F.lit(0)).alias("code")),
    )
    assessed = expanded.withColumns({"error": first_problem(states), "model": F.lit(LOGISTIC)})
    scored = score_assessed(assessed, {LOGISTIC: logistic}, ["submission_id"])
    return format_probability(scored).select("submission_id", "probability_of_fog", "message")


def request_error_summary(rejected: DataFrame) -> DataFrame:
    """Rejected requests per UTC day and error: rows and distinct request ids."""
    return rejected.groupBy(F.to_date("received_at").alias("day"), "error").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("request_id").alias("distinct_requests")
    )
