"""UTM values that are written in several ways, and the spelling to keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosschannel.plans import combined

TAGS = ("utm_source", "utm_medium", "utm_campaign")
#: What a decoder puts in place of bytes that aren't UTF-8, as text and as an escape.
REPLACEMENT, ESCAPED_REPLACEMENT = "�", "(?i)%EF%BF%BD"


def plain_form(value) -> Column:
    """A value as people read it: ``+`` and ``%XX`` escapes decoded, lower case, single spaces.

    If any ``%`` lacks its two hex digits, or the escapes aren't UTF-8, no escape is decoded.
    """
    spaced = F.replace(value, F.lit("+"), F.lit(" "))
    decoded = F.when(~spaced.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(spaced))
    meant = F.regexp_count(spaced, F.lit(REPLACEMENT)) + F.regexp_count(spaced, F.lit(ESCAPED_REPLACEMENT))
    sound = F.regexp_count(decoded, F.lit(REPLACEMENT)) == meant
    text = F.lower(F.when(sound, decoded).otherwise(spaced))
    return F.btrim(F.regexp_replace(text, r"(?U)\s+", " "))


def utm_spellings(all_channels: DataFrame) -> DataFrame:
    """Per client and tag, the plain forms with two spellings or more, and the one on most rows.

    Rows are counted per exact value first, so only distinct values are decoded and compared.
    """
    tags = F.explode(F.array(*(F.struct(F.lit(t).alias("tag"), F.col(t).alias("spelling")) for t in TAGS)))
    exact = (all_channels.select("client_id", "spend", tags.alias("used"))
             .where("used.spelling != ''").groupBy("client_id", "used.tag", "used.spelling")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("spend").alias("spend")))
    return (exact.groupBy("client_id", "tag", plain_form(F.col("spelling")).alias("value"))
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("main_spelling"),
                 F.sum("rows").alias("rows"), F.sum("spend").alias("spend"))
            .where("spellings > 1"))


def run_utm_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return utm_spellings(combined.run_all_channels_combined(spark, raw_dir))
