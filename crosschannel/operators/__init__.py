"""DataFrame-to-DataFrame operators the channel reports are composed of."""

from crosschannel.operators.columns import filter_active, pad_columns, rename_columns
from crosschannel.operators.joins import left_join_within_client, not_in_within_client
from crosschannel.operators.sets import distinct_rows, union_all

__all__ = [
    "distinct_rows", "filter_active", "left_join_within_client", "not_in_within_client",
    "pad_columns", "rename_columns", "union_all",
]
