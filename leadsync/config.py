"""Run parameters and business-rule values.

``ReportRules`` is a frozen value object: every operator that applies a rule
takes it as an argument, so one job can serve several report targets with
different parameters, and a test can change one value without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Outcome codes whose lead is lost (cancelled, never signed, ...).
LOST_CODES = ("202", "204", "205", "206", "207", "208")
# Codes whose free-text remark explains an attrition or amount change.
REASON_CODES = ("200", "202", "204", "205", "206", "207", "208")
# Codes that mean the donor was reached on the phone.
REACHED_CODES = ("100", "200", "201", "202", "204", "205", "206", "207", "208", "300")

# Captions shown instead of the dialer caption for these exported statuses.
CAPTION_OVERRIDES = (
    ("VM", "Voicemail"),
    ("999", "Max belpogingen 8"),
    ("TB", "Toekomstige terugbelafspraak"),
)

# Report labels of the back-office order status ids; other ids have no label.
ORDER_STATUS_LABELS = (
    (1, "In afwachting..."),
    (2, "Afval"),
    (3, "Uitval"),
    (4, "Goedgekeurd"),
)

# Three-state flag texts used by the report (yes / no / still being called).
YES = "Ja"
NO = "Nee"
IN_PROGRESS = "Loopt nog"


@dataclass(frozen=True)
class ReportRules:
    """Parameters of one report run.

    ``as_of`` is the run time. It replaces the wall clock so that a run can be
    repeated and replayed; all windows are computed from it.
    """

    as_of: dt.datetime = dt.datetime(2025, 6, 30, 12, 0, 0)
    days_back: int = 28
    campaign: int = 18
    client: int = 11
    recording_base_url: str = "https://recordings.example/"
    # dialer system status of a lead that is still being called
    in_progress_status: int = 1
    # amount change below this many cents on outcome 200 counts as attrition
    low_amount_cents: int = 500
    # "no answer" / "busy" statuses escalate once called this often
    escalate_statuses: tuple[str, ...] = ("GG", "IG")
    escalate_min_calls: int = 6
    escalated_status: str = "999"
    lost_codes: tuple[str, ...] = LOST_CODES
    reason_codes: tuple[str, ...] = REASON_CODES
    reached_codes: tuple[str, ...] = REACHED_CODES
    caption_overrides: tuple[tuple[str, str], ...] = CAPTION_OVERRIDES
    order_status_labels: tuple[tuple[int, str], ...] = ORDER_STATUS_LABELS
    # "window": match lead keys against report rows in the look-back window
    # only; "all": against every report row.
    match_scope: str = "window"

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def signup_cutoff(self) -> dt.datetime:
        """Signup dates at midnight must be at or after this instant."""
        return self.as_of - dt.timedelta(days=self.days_back)

    @property
    def first_signup_date(self) -> dt.date:
        """First calendar date that passes the signup cut-off."""
        cutoff = self.signup_cutoff
        first = cutoff.date()
        if dt.datetime.combine(first, dt.time()) < cutoff:
            first += dt.timedelta(days=1)
        return first

    @property
    def first_order_date(self) -> dt.date:
        """Orders dated on or after this day are in the window (boundary day kept)."""
        return self.as_of_date - dt.timedelta(days=self.days_back)

    def with_(self, **changes) -> "ReportRules":
        return replace(self, **changes)
