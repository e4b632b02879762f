"""Eligibility and pricing rules as column expressions.

Two rule sets exist and deliberately disagree:

* the *payroll* rules: substring match on the normalised commute mode with
  distance caps, float money rounded to cents, keys matched case-insensitively
  and activities of any date counted;
* the *cost* rules: exact declared-mode labels, no distance check, exact
  decimal money never rounded, keys matched byte for byte and only the
  trailing twelve months counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkline.functions.money import COST, dec, round_money
from perkline.functions.text import col, contains_any, flag, is_one_of, normalize_label
from perkline.policy import (
    ACTIVE_COMMUTE_KEYWORDS,
    BONUS_COMMUTE_MODES,
    COMMUTE_STATUS_INVALID,
    COMMUTE_STATUS_VALID,
    RIDE_KEYWORDS,
    VALID_COMMUTE_MODES,
    WALK_KEYWORD,
    Policy,
)


def wellness_eligible(count, policy: Policy) -> Column:
    return F.coalesce(col(count), F.lit(0)) >= F.lit(policy.min_activities)


# -- payroll rules ---------------------------------------------------------

def active_commute(mode) -> Column:
    return active_commute_norm(normalize_label(mode))


def active_commute_norm(m) -> Column:
    """``m`` is the normalised mode label (see :func:`normalize_label`)."""
    return contains_any(m, ACTIVE_COMMUTE_KEYWORDS)


def walk_rule(mode) -> Column:
    return contains_any(normalize_label(mode), [WALK_KEYWORD])


def ride_rule(mode) -> Column:
    return contains_any(normalize_label(mode), RIDE_KEYWORDS)


def within_cap_norm(m, km, policy: Policy) -> Column:
    """Walking is capped at the walk cap, other active modes at the ride cap.
    Null or NaN distances fail; negative ones pass.  ``m`` is normalised."""
    cap = (
        F.when(contains_any(m, [WALK_KEYWORD]), F.lit(policy.walk_cap_km))
        .when(contains_any(m, RIDE_KEYWORDS), F.lit(policy.ride_cap_km))
    )
    return flag(col(km) <= cap)


def bonus_eligible_norm(m, km, policy: Policy) -> Column:
    """Payroll bonus eligibility from a normalised mode label and distance."""
    return active_commute_norm(m) & within_cap_norm(m, km, policy)


def bonus_eligible_distance(mode, km, policy: Policy) -> Column:
    return bonus_eligible_norm(normalize_label(mode), km, policy)


def bonus_amount(salary, eligible, policy: Policy) -> Column:
    """Unrounded float bonus; an eligible null salary gives null."""
    return F.when(col(eligible), col(salary) * F.lit(float(policy.bonus_rate))).otherwise(F.lit(0.0))


def payroll_money(salary, bonus) -> tuple[Column, Column, Column]:
    """Rounded salary, bonus and new salary (salary plus the unrounded bonus)."""
    return round_money(salary), round_money(bonus), round_money(col(salary) + col(bonus))


# -- cost rules ------------------------------------------------------------

def commute_status(mode, key=None) -> Column:
    status = F.when(is_one_of(mode, VALID_COMMUTE_MODES), F.lit(COMMUTE_STATUS_VALID)).otherwise(
        F.lit(COMMUTE_STATUS_INVALID)
    )
    if key is not None:
        status = F.when(col(key).isNotNull(), status)
    return status


def bonus_eligible_declared(mode, status) -> Column:
    return flag(is_one_of(mode, BONUS_COMMUTE_MODES) & (col(status) == F.lit(COMMUTE_STATUS_VALID)))


def bonus_cost(salary, eligible, policy: Policy) -> Column:
    rate = dec(policy.bonus_rate, "decimal(9,6)")
    return F.when(col(eligible), col(salary) * rate).otherwise(F.lit(0)).cast(COST)


def wellness_cost(eligible, policy: Policy) -> Column:
    per_person = dec(policy.daily_cost, "decimal(12,2)") * F.lit(policy.wellness_days)
    return F.when(col(eligible), per_person).otherwise(F.lit(0)).cast(COST)


def total_cost(bonus, wellness) -> Column:
    return (col(bonus) + col(wellness)).cast(COST)


def round_money_expr(salary, eligible, policy: Policy) -> Column:
    """Rounded float bonus for ``salary`` under ``policy`` (payroll rules)."""
    return round_money(F.when(col(eligible), col(salary) * F.lit(float(policy.bonus_rate))).otherwise(F.lit(0.0)))
