"""Benefit parameters and the fixed label lists the rules depend on."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from decimal import Decimal

# Keywords that mark an active commute in the payroll rules (substring match
# on the lower-cased, trimmed mode label).
ACTIVE_COMMUTE_KEYWORDS = ("velo", "trottinette", "marche/running", "autres")
# Keyword that selects the walking distance cap; the others use the ride cap.
WALK_KEYWORD = "marche/running"
RIDE_KEYWORDS = ("velo", "trottinette", "autres")

# Declared commute modes the cost rules accept as valid (exact, byte-wise).
VALID_COMMUTE_MODES = ("Marche/running", "Marche", "Vélo/Trottinette/Autres", "Vélo")
# Declared commute modes that earn the bonus under the cost rules.
BONUS_COMMUTE_MODES = ("Marche/running", "Vélo/Trottinette/Autres")
COMMUTE_STATUS_VALID = "Valide"
COMMUTE_STATUS_INVALID = "Non-Valide"

# Sports drawn when nobody declared one.
DEFAULT_SPORTS = ("Course à pied", "Vélo", "Marche", "Natation")
# Keys and sports used when an input source is missing altogether.
FALLBACK_EMPLOYEE_KEYS = ("59019", "19841", "56482", "21886", "81001")
FALLBACK_SPORTS = ("Course à pied", "Vélo", "Marche")

# Tokens that CSV exports use for a missing value.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class Policy:
    """One set of benefit parameters.

    ``bonus_rate`` and the money fields are exact decimals so that the cost
    rules stay exact; caps are in km.
    """

    bonus_rate: Decimal = Decimal("0.050000")
    min_activities: int = 15
    daily_cost: Decimal = Decimal("250.00")
    wellness_days: int = 5
    walk_cap_km: float = 15.0
    ride_cap_km: float = 25.0
    max_total_cost: Decimal = Decimal("1500000.00")
    default_commute_km: float = 5.0
    window_months: int = 12
    policy_id: int | None = None
    policy_name: str | None = None
    effective_from: _dt.date | None = None

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    @classmethod
    def from_row(cls, row) -> "Policy":
        """Build a policy from a ``benefit_policies`` row."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            bonus_rate=Decimal(d["bonus_rate"]),
            min_activities=int(d["min_activities"]),
            daily_cost=Decimal(d["daily_cost"]),
            wellness_days=int(d["wellness_days"]),
            walk_cap_km=float(d["walk_cap_km"]),
            ride_cap_km=float(d["ride_cap_km"]),
            max_total_cost=Decimal(d["max_total_cost"]),
            policy_id=int(d["policy_id"]),
            policy_name=d.get("policy_name"),
            effective_from=d.get("effective_from"),
        )


DEFAULT_POLICY = Policy(policy_id=1, policy_name="reference")

# Run date the monthly cost models are priced at when none is given.
DEFAULT_AS_OF = _dt.date(2025, 6, 15)
