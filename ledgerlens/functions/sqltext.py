"""Plain-SQL statements of what some queries return, for cross-checking.

Next to several operator modules lies a folder of ``.sql`` files, each named
for the table it computes and written for DuckDB over the raw extracts.  They
restate the rules in set-based SQL, independently of the Spark code, and the
tests compare both.  Files use ``${name}`` placeholders for the report
parameters and for a few shared cleaning steps.
"""

from __future__ import annotations

import os
from string import Template

from ..config import DEFAULT, ReportConfig, month_ends_before, months_back

# Shared cleaning steps, so each statement reads the raw extracts as delivered.
SNIPPETS = {
    # Newest version of each posting.
    "journal": (
        "(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
        "PARTITION BY credit_union, transaction_history_id ORDER BY modified_timestamp DESC) AS _rn "
        "FROM transaction_history) WHERE _rn = 1)"
    ),
    # Newest version of each ledger line (greatest version, then modified time).
    "ledger": (
        "(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
        "PARTITION BY credit_union, record_number ORDER BY version DESC, modified_timestamp DESC) AS _rn "
        "FROM gl_history) WHERE _rn = 1)"
    ),
    # Month-end snapshots with exact repeats collapsed.
    "eom": "(SELECT DISTINCT * FROM eom_loan)",
}

# The month-end loan book: open, owing, non-card snapshots on the chosen
# month-ends whose account, terms, product, member and entity exist.
BOOK = """(SELECT e.credit_union, e.account_id, e.record_date, a.member_number, e.balance,
        CAST(e.record_date - e.next_payment_date AS INTEGER) AS dpd, e.next_payment_date,
        l.last_payment_date
 FROM (SELECT DISTINCT * FROM eom_loan) e
 JOIN account a ON a.credit_union = e.credit_union AND a.account_id = e.account_id
 JOIN account_loan l ON l.credit_union = e.credit_union AND l.account_id = e.account_id
 JOIN account_types t ON t.credit_union = e.credit_union
      AND upper(trim(t.account_type)) = upper(trim(e.account_type))
 JOIN cu_member m ON m.credit_union = a.credit_union AND m.member_number = a.member_number
 JOIN entity n ON n.credit_union = m.credit_union AND n.entity_id = m.member_entity_id
 WHERE e.record_date IN (%s) AND e.date_closed IS NULL AND e.balance > 0 AND a.current_balance > 0
   AND coalesce(CASE WHEN trim(t.credit_card) = '' THEN NULL ELSE upper(trim(t.credit_card)) END, 'N')
       NOT IN ('Y', 'X', '1'))"""


def parameters(cfg: ReportConfig = DEFAULT) -> dict[str, str]:
    ends = month_ends_before(cfg.as_of, cfg.delinquency_months)
    grid_from = max(cfg.ledger_start, months_back(cfg.as_of.replace(day=1), cfg.ledger_grid_months))
    return {
        "as_of": f"DATE '{cfg.as_of.isoformat()}'",
        "ledger_start": f"DATE '{cfg.ledger_start.isoformat()}'",
        "dividend_start": f"DATE '{cfg.dividend_start.isoformat()}'",
        "card_start": f"DATE '{cfg.card_start.isoformat()}'",
        "grid_start": f"DATE '{grid_from.isoformat()}'",
        "m2": f"DATE '{ends[0].isoformat()}'",
        "m1": f"DATE '{ends[1].isoformat()}'",
        "month_ends": ", ".join(f"DATE '{d.isoformat()}'" for d in ends),
        "book": BOOK % ", ".join(f"DATE '{d.isoformat()}'" for d in ends),
        **SNIPPETS,
    }


def render(module_file: str, name: str, cfg: ReportConfig = DEFAULT) -> str:
    """The statement ``name`` from the ``<module>_sql`` folder beside ``module_file``."""
    base = os.path.splitext(module_file)[0] + "_sql"
    with open(os.path.join(base, f"{name}.sql"), encoding="utf-8") as fh:
        return Template(fh.read()).substitute(parameters(cfg))


def available(module_file: str) -> list[str]:
    base = os.path.splitext(module_file)[0] + "_sql"
    if not os.path.isdir(base):
        return []
    return sorted(f[:-4] for f in os.listdir(base) if f.endswith(".sql"))
