"""Text column expressions: query-string tags, URN ids, source names and table names.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosschannel.functions import as_col

# The three UTM tags the reports carry, in output order.
UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign")

# The channel sources a client can have, by their normalised names.
KNOWN_SOURCES = ("facebook_ads", "google_ads", "linkedin_ads")

# URN prefixes that carry LinkedIn campaign and campaign-group ids.
CAMPAIGN_URN = "urn:li:sponsoredCampaign:"
CAMPAIGN_GROUP_URN = "urn:li:sponsoredCampaignGroup:"


def text_after(column, marker: str) -> Column:
    """The text after the first occurrence of ``marker``, to the end; NULL if it does not occur.

    Case-sensitive and untrimmed. A NULL input gives NULL.
    """
    c = as_col(column)
    pos = F.instr(c, marker)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(marker))))


def tag_value(column, tag: str) -> Column:
    """Value of query-string tag ``tag``: the text after the first ``tag=`` up to the next ``&``.

    The match is unanchored and case-sensitive (``x_utm_source=a`` matches ``utm_source``), and the
    value is neither decoded nor trimmed. Nothing after the ``=`` gives ``''``; a missing tag or a
    NULL input gives NULL.
    """
    return F.substring_index(text_after(column, tag + "="), "&", 1)


def utm_columns(column) -> list[Column]:
    """``utm_source``, ``utm_medium`` and ``utm_campaign`` taken from a query-string column."""
    return [tag_value(column, t).alias(t) for t in UTM_TAGS]


def urn_id(column, prefix: str) -> Column:
    """The id after a URN prefix such as ``urn:li:sponsoredCampaign:``; NULL if absent."""
    return text_after(column, prefix)


def normalised_source(column) -> Column:
    """Source name lower-cased with every ``-`` turned into ``_``; spaces stay."""
    return F.translate(F.lower(as_col(column)), "-", "_")


def normalise_source_name(name: str) -> str:
    """The plain-Python twin of :func:`normalised_source`, for names passed as arguments."""
    return name.lower().replace("-", "_")


def is_table_name_part(column) -> Column:
    """True when the text holds only ASCII letters, digits and underscores."""
    # \z, not $: in Java regex $ also matches before a final line break.
    return as_col(column).rlike(r"^[A-Za-z0-9_]+\z")
