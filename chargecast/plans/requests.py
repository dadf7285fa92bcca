"""Charging requests: date parsing, validity, province resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import parse_date_text
from ..functions.text import province_key
from ..session import broadcast_if_small


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``target`` (the parsed date or NULL), ``valid`` and ``invalid_reason``."""
    target = parse_date_text(F.col("target_date"))
    reason = (
        F.when(F.col("target_date").isNull(), "missing date")
        .when(F.col("target_date") == "", "empty date")
        .otherwise("not a yyyy-MM-dd or dd-MM-yyyy calendar date")
    )
    return requests.withColumn("target", target).select(
        "*",
        F.col("target").isNotNull().alias("valid"),
        F.when(F.col("target").isNull(), reason).alias("invalid_reason"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose target date parses; the others are left to :func:`quarantined_requests`."""
    return parse_requests(requests).where("valid")


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Requests set aside because their date does not parse, with the reason."""
    return parse_requests(requests).where(~F.col("valid")).select(
        "request_id", "series_id", "target_date", "invalid_reason"
    )


def resolve_province(requests: DataFrame, province_ref: DataFrame) -> DataFrame:
    """Match free-text province input to a province code and display name.

    Case, padding, hyphen versus space and composed versus decomposed accents
    do not matter. Unknown or NULL text gives NULLs and ``matched`` false. The
    province dimension is broadcast only after checking its size.
    """
    dim = broadcast_if_small(
        province_ref.select(F.col("province_code").alias("_code"), F.col("display_name").alias("_display"))
    )
    keyed = requests.withColumn("_key", province_key(F.col("province")))
    joined = keyed.join(dim, keyed["_key"] == dim["_code"], "left")
    return joined.select(
        *requests.columns,
        F.col("_code").alias("province_code"),
        F.col("_display").alias("display_name"),
        F.col("_code").isNotNull().alias("matched"),
    )
