"""Frozen configuration shared by every job.

Every threshold, status word and calendar boundary used by the jobs lives
here so that training and scoring share one definition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Journey statuses of the field-service vocabulary.
INSTALLED = "INSTALLED"
DISMANTLED = "DISMANTLED"
RETURNED = "RETURNED"
REPAIRED = "REPAIRED"
OK = "OK"
# Steps of the repair workflow between a return and a verdict.
REPAIR_STEPS = ("SENDREP", "RECEIVE", "CHECKING", "NEED REPAIR", "REPAIRING", "HOLD", "WAITING", "POSTPONED")
# Verdicts that mean the unit is broken for good (or sent to logistics as broken).
BAD_OUTCOMES = ("UNREPAIRABLE", "BROKEN", "SENDLOG (BROKEN)")
# Verdicts that count as scrap in the repair-outcome label.
SCRAP_OUTCOMES = ("UNREPAIRABLE", "BROKEN")
# Work types.
CORRECTIVE = "CORRECTIVE"
PREVENTIVE = "PREVENTIVE"
DISMANTLE = "DISMANTLE"
RECON = "RECON"
RECEPTION = "RECEPTION"

# Operational event classes, in rule priority order.
EVENT_CLASSES = (
    "ADMIN_RECON",
    "BULK_WAREHOUSE_RECEPTION",
    "WAREHOUSE_RECEPTION",
    "FAILURE_ONSET",
    "RELOCATION",
    "REPAIR_PROCESS",
    "FAILURE_OUTCOME",
    "REPAIR_COMPLETED",
    "RETURN_FLOW",
    "PREVENTIVE",
    "NORMAL_OPERATION",
)

# Installation-age bands of the baseline model: (exclusive upper bound in days, label).
AGE_BANDS = (
    (91, "000_090_DAYS"),
    (181, "091_180_DAYS"),
    (366, "181_365_DAYS"),
    (731, "366_730_DAYS"),
    (1461, "731_1460_DAYS"),
)
AGE_BAND_LAST = "1461_PLUS_DAYS"

UNKNOWN = "UNKNOWN"
LOW_HISTORICAL_SUPPORT = "LOW_HISTORICAL_SUPPORT"
LOW_SUPPORT = "LOW_SUPPORT"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@dataclass(frozen=True)
class Settings:
    """Parameters of the analytics layer. Defaults are the production values."""

    as_of: dt.datetime = field(default_factory=lambda: _ts("2026-08-01 00:00:00"))
    min_valid: dt.datetime = field(default_factory=lambda: _ts("1971-01-01 00:00:00"))
    era_split: dt.datetime = field(default_factory=lambda: _ts("2025-01-01 00:00:00"))
    scrap_era_start: dt.datetime = field(default_factory=lambda: _ts("2025-04-01 00:00:00"))
    min_observation: dt.datetime = field(default_factory=lambda: _ts("2014-01-01 00:00:00"))
    bulk_threshold: int = 100
    step_days: int = 30
    horizons: tuple[int, ...] = (30, 90, 180)
    policy: str = "recon_verified"
    strict_days: int = 30
    return_days: int = 30
    fleet_window_days: int = 90
    min_support: int = 300
    scrap_min_support: int = 20
    fuzzy_min_score: str = "0.90"
    fuzzy_min_margin: str = "0.08"
    scrap_recent_days: int = 30
    capacity: int = 200
    capacity_multiplier: int = 2
    scrap_capacity: int = 3
    seed: int = 42
