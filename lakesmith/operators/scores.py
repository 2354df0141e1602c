"""Customer value scores from profile attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.functions import rules

LTV_MONTHS = 12
BEHAVIOR_CAP = 100


def user_ltv(total_spent="total_spent", purchase_count="purchase_count") -> Column:
    """12 * spent / purchases; a null spend counts 0, a null count 1; 0 for a count <= 0."""
    spent = F.coalesce(F.col(total_spent), F.lit(0.0))
    count = F.coalesce(F.col(purchase_count), F.lit(1.0))
    return F.when(count > 0, F.lit(float(LTV_MONTHS)) * spent / count).otherwise(F.lit(0.0))


def behavior_score(is_premium="is_premium", referral_count="referral_count",
                   last_login_days="last_login_days") -> Column:
    """20 if premium, 10 with a referral, 15 for a login under 7 days ago or unknown; cap 100."""
    login = F.col(last_login_days)
    return rules.capped_sum([
        F.when(F.coalesce(F.col(is_premium), F.lit(False)), 20).otherwise(0),
        F.when(F.coalesce(F.col(referral_count) > 0, F.lit(False)), 10).otherwise(0),
        F.when(login.isNull() | (login < 7), 15).otherwise(0),
    ], BEHAVIOR_CAP)
