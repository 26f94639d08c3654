"""Row operators: projections, joins, deduplication, profiles, sketches and iterative analytics."""

from tidewater.operators.columns import drop_columns, filter_equals, select_columns
from tidewater.operators.compare import bag_difference, schema_changes
from tidewater.operators.dedupe import drop_exact_duplicates, latest_per_key
from tidewater.operators.joins import broadcast_if_small, lookup_join, unmatched_rows
from tidewater.operators.profile import preview, profile_columns, profile_numeric
from tidewater.operators.sequence import with_next
from tidewater.operators.sketches import approx_distinct

__all__ = [
    "approx_distinct",
    "bag_difference",
    "broadcast_if_small",
    "drop_columns",
    "drop_exact_duplicates",
    "filter_equals",
    "latest_per_key",
    "lookup_join",
    "preview",
    "profile_columns",
    "profile_numeric",
    "schema_changes",
    "select_columns",
    "unmatched_rows",
    "with_next",
]
