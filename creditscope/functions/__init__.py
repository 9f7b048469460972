"""Column expressions shared by the operators."""

from creditscope.functions.flags import flag, is_yes, norm_key, recode
from creditscope.functions.tails import chi2_upper_tail, normal_two_sided
from creditscope.functions.tiers import (
    AGE_BANDS,
    TIER4_LABELS,
    TIER6_LABELS,
    age_band,
    tier4_order,
    tier6_order,
)

__all__ = [
    "AGE_BANDS",
    "TIER4_LABELS",
    "TIER6_LABELS",
    "age_band",
    "chi2_upper_tail",
    "flag",
    "is_yes",
    "norm_key",
    "normal_two_sided",
    "recode",
    "tier4_order",
    "tier6_order",
]
