"""Freight-quote offers from stored quote responses.

A quote service answers each request (a destination postcode and a parcel)
with a JSON array of offers, one per carrier service. Stored responses are
flattened here into one row per offer: JSON is parsed by Spark
(``from_json``), exploded with the offer position, and the negotiated
(custom) price and delivery time win over the list values when they are set
and non-zero. Responses that are not an offer array are kept as rejects with
their postcode, so a failed quote is visible rather than silently missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OFFER_SCHEMA = ("array<struct<id:string, name:string, price:string, custom_price:string, "
                "delivery_time:string, custom_delivery_time:string, "
                "company:struct<name:string>, error:string>>")


def postcode8(c) -> Column:
    """Postcode digits left-padded with zeros to eight: non-digits dropped; a
    longer value is kept whole (``lpad`` alone would cut it to eight)."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9]", "")
    return (F.when(digits == "", F.lit(None).cast("string"))
            .when(F.length(digits) < 8, F.lpad(digits, 8, "0")).otherwise(digits))


def _set(c: Column) -> Column:
    """A value counts as set when it is not null, not blank and not zero."""
    t = F.trim(c)
    return t.isNotNull() & (t != "") & F.coalesce(t.try_cast("double") != 0, F.lit(True))


def _offers(body_col: str) -> Column:
    """The offer array; a body that is not a JSON array (an error object,
    broken text) gives null instead of being read as a one-offer array."""
    body = F.col(body_col)
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, OFFER_SCHEMA))


def quote_offers(responses: DataFrame, postcode_col: str = "postcode",
                 body_col: str = "response", keep=()) -> DataFrame:
    """One row per carrier offer: postcode (8 digits), offer position,
    carrier, service, price (decimal, custom price winning), delivery days
    (custom time winning), and the service's error text when it could not
    quote. ``keep`` columns of the response row are carried along."""
    parsed = responses.select(*keep, postcode8(postcode_col).alias("postcode"),
                              _offers(body_col).alias("offers"))
    o = F.col("o")
    price = F.when(_set(o["custom_price"]), o["custom_price"]).otherwise(o["price"])
    days = F.when(_set(o["custom_delivery_time"]), o["custom_delivery_time"]).otherwise(
        o["delivery_time"])
    # The outer form keeps Spark from adding a non-empty-array filter below
    # the parse, which would parse every response twice; responses without
    # offers give one null position here and are dropped.
    exploded = (parsed.select(*keep, "postcode", F.posexplode_outer("offers").alias("offer_no", "o"))
                .where(F.col("offer_no").isNotNull()))
    return (exploded
            .select(*keep, "postcode", (F.col("offer_no") + 1).alias("offer_no"),
                    o["company"]["name"].alias("carrier"), o["name"].alias("service"),
                    F.trim(price).try_cast("decimal(18,2)").alias("price"),
                    F.trim(days).try_cast("int").alias("delivery_days"),
                    o["error"].alias("error")))


def rejected_quotes(responses: DataFrame, postcode_col: str = "postcode",
                    body_col: str = "response") -> DataFrame:
    """Responses that are not an offer array (errors, empty or broken JSON)."""
    return responses.where(_offers(body_col).isNull()).select(
        postcode8(postcode_col).alias("postcode"), F.col(body_col).alias("response"))
