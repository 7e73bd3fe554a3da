"""Reusable DataFrame operators."""

from crmhouse.operators.dedupe import distinct_with_copies, latest_in_order, latest_per_key
from crmhouse.operators.numbering import number_rows, number_rows_in_place
from crmhouse.operators.picking import active_pairs, numbered_pool, pick_active, pick_numbered

__all__ = [
    "active_pairs",
    "distinct_with_copies",
    "latest_in_order",
    "latest_per_key",
    "number_rows",
    "number_rows_in_place",
    "numbered_pool",
    "pick_active",
    "pick_numbered",
]
