"""Column expressions: time rounding, day keys, storage tiers and CSV fields."""

from fxmart.functions.predicates import is_chargeback, is_eligible
from fxmart.functions.tiers import storage_tier, tier_grain
from fxmart.functions.timefn import day_of, day_range, midnight, round_to_second

__all__ = [
    "day_of",
    "day_range",
    "is_chargeback",
    "is_eligible",
    "midnight",
    "round_to_second",
    "storage_tier",
    "tier_grain",
]
