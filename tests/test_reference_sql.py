"""Every query with a plain-SQL restatement returns the same rows as that SQL.

Run on the sample extracts and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.reference import reference_names, reference_sql

from .compare import compare

NAMES = sorted(reference_names())
#: Reports with labels that their statements leave out; built rows test those.
LABELLED = {"gl_monthly_balances"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    compare(getattr(jobs, name)(spark, sf001), reference_sql(name), sf001, name in LABELLED)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    compare(getattr(jobs, name)(spark, odd), reference_sql(name), odd, name in LABELLED)
