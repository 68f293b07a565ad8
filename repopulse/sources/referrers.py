"""Validation and parsing of raw top-referrer response bodies.

A good body is a JSON array of ``{"referrer", "count", "uniques"}`` objects. A response
is accepted only when its status is 200 and every element has a string ``referrer``
and an integer ``count``; anything else is rejected whole, with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELEMENTS = "ARRAY<STRUCT<referrer: STRING, count: BIGINT>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``referrers`` (parsed list) and ``reject_reason`` (null when accepted).

    The body is parsed once, as the typed list; a quoted, fractional or null count
    becomes null there. Two checks on the raw text cover what the typed parse cannot
    see: the body must be a JSON array, and no ``"referrer"`` key may hold anything but
    a JSON string (a number would otherwise be read as its digits). Inside a JSON string
    quotes are escaped, so text within site names cannot match that pattern.
    """
    body = F.col("body")
    typed = F.from_json(body, ELEMENTS, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # As the only value of an object, the body must be one JSON value with nothing after it.
    whole = F.json_object_keys(F.concat(F.lit('{"r":'), body, F.lit("}"))) == F.array(F.lit("r"))
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(body.isNull(), F.lit("empty body"))
        .when(~body.rlike(r"^\s*\["), F.lit("body is not a JSON array"))
        .when(typed.isNull() | ~F.coalesce(whole, F.lit(False)), F.lit("body is not valid JSON"))
        .when(
            body.rlike(r'"referrer"\s*:\s*[^"\s]') | ~F.forall(typed, lambda e: e["referrer"].isNotNull()),
            F.lit("element lacks a string referrer"),
        )
        .when(~F.forall(typed, lambda e: e["count"].isNotNull()), F.lit("element lacks an integer count"))
    )
    return responses.withColumn("reject_reason", reason).withColumn(
        "referrers", F.when(F.col("reject_reason").isNull(), typed)
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used: ``response_id, run_id, repo, http_status, reason``."""
    return (
        parse_responses(responses)
        .where(F.col("reject_reason").isNotNull())
        .select("response_id", "run_id", "repo", "http_status", F.col("reject_reason").alias("reason"))
    )


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses with their parsed ``referrers`` list."""
    return (
        parse_responses(responses)
        .where(F.col("reject_reason").isNull())
        .select("response_id", "run_id", "repo", "referrers")
    )
