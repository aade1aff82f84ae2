"""Defaults and validation for queued user forecast requests."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, when

from matchrank.functions.calendar import run_stamp
from matchrank.functions.parsing import finite_or_null
from matchrank.functions.text import empty_as_null
from matchrank.options import (
    DEFAULT_OPTIONS,
    MODEL_TYPES,
    RATING_COLUMNS,
    ForecastOptions,
)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and add its ``run_stamp`` and ``status`` (``ok`` or a rejection reason)."""
    defaults = {name: lit(value) for name, value in vars(DEFAULT_OPTIONS).items()}
    status = (
        when(~col("model_type").isin(*MODEL_TYPES), "bad_model_type")
        .when(~col("rating_col").isin(*RATING_COLUMNS), "bad_rating_col")
        .when(expr("alpha IS NULL OR alpha < 0"), "bad_alpha")
        .when(expr("sos_weight IS NULL"), "bad_sos_weight")
        .otherwise("ok")
    )
    return requests.select(
        "run_id",
        run_stamp("requested_at").alias("run_stamp"),
        *[
            coalesce(empty_as_null(col(name)), defaults[name]).alias(name)
            for name in ("model_type", "rating_col")
        ],
        *[
            finite_or_null(coalesce(name, defaults[name])).alias(name)
            for name in ("alpha", "sos_weight")
        ],
        coalesce("sos_iters", defaults["sos_iters"]).alias("sos_iters"),
    ).withColumn("status", status)


def options_from_request(request: Row) -> ForecastOptions:
    """Build the forecast options from a resolved request."""
    return ForecastOptions(**{name: request[name] for name in vars(DEFAULT_OPTIONS)})
