"""Report settings: the reporting date, start dates, code lists and options.

Every report takes an explicit ``as_of`` date instead of reading the clock, so
a rerun of the same inputs gives the same rows.  Everything tied to one
institution (branch names, user ids, product codes) lives here, not in the
report code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by the reports.

    ``as_of`` replaces "today".  The start dates bound the ledger, dividend
    and card reports.  The remaining fields are institution-specific code
    lists, kept here so that the report logic stays neutral.
    """

    as_of: dt.date = dt.date(2026, 9, 15)
    ledger_start: dt.date = dt.date(2022, 1, 1)
    dividend_start: dt.date = dt.date(2022, 1, 1)
    card_start: dt.date = dt.date(2025, 1, 1)
    delinquency_months: int = 12
    ledger_detail_months: int = 36
    ledger_grid_months: int = 36

    # Folder with the ``journal`` and ``ledger`` that the ingest jobs wrote.  Without
    # it, reports clean the delivered postings and ledger lines themselves.
    clean_tables: str | None = None
    # Folder for the tables that jobs write.  Without it, each run takes a new
    # folder under the cluster's checkpoint folder.
    output: str | None = None

    # Card-flag codes on account_types.credit_card that mark a card product.
    card_flag_codes: tuple[str, ...] = ("Y", "X", "1")
    # Loan account types that are card products, excluded from loan reports.
    card_loan_types: tuple[str, ...] = ("CC", "PCO", "PCCO")
    # Special-product loan types that the loan report files as mortgages.
    mortgage_special_types: tuple[str, ...] = ("CENT", "MHS", "MH24")
    # User ids that mark accounts opened by automated processes.
    automation_user_ids: tuple[str, ...] = ("88", "87", "92", "95", "XXZ")
    # User id that marks accounts brought over by a data migration.
    migration_user_id: str = "PCN"
    # User id of the system that files loan applications automatically.
    application_system_user_id: str = "SYS"
    # Branch number of the head office.
    head_office_branch: str = "0"
    # Home state of the institution, for borrower context.
    home_state: str = "CO"
    # Neighbouring states counted as the institution's major market.
    major_states: tuple[str, ...] = ("TX", "AZ", "CA", "NM", "FL", "KS", "WA", "MO", "OK")

    # Options where the two source dialects disagree.
    age_basis: str = "calendar"  # or "completed"
    typed_members_only: bool = False
    booked_loans_only: bool = False
    match_credit_prefix: bool = False
    posted_only: bool = False
    keep_zero_paid: bool = False

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_as_of(self, as_of: dt.date) -> "ReportConfig":
        return replace(self, as_of=as_of)


DEFAULT = ReportConfig()


def month_ends_before(as_of: dt.date, n: int) -> list[dt.date]:
    """Last days of the ``n`` whole months before the month of ``as_of``, newest first."""
    out = []
    first = as_of.replace(day=1)
    for _ in range(n):
        last = first - dt.timedelta(days=1)
        out.append(last)
        first = last.replace(day=1)
    return out


def months_back(first_of_month: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months before ``first_of_month``."""
    y, m = first_of_month.year, first_of_month.month - n
    while m <= 0:
        m += 12
        y -= 1
    return dt.date(y, m, 1)
