"""Values of the member and deposit reports, worked out by hand for a few made-up people."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.config import ReportConfig
from ledgerlens.operators import deposits, members
from ledgerlens.sources.clean import clean_transactions

from .test_rules_on_built_rows import frame

CFG = ReportConfig(as_of=dt.date(2026, 9, 15))
D = dt.date

MEMBERS = [
    dict(credit_union="A", member_number=1, member_id=11, member_entity_id=100, member_type=" p", inactive_flag=" ",
         all_accounts_closed=0, join_date=D(2025, 3, 20), home_bank_date=D(2026, 1, 1), last_nondiv_activity=D(2026, 8, 10)),
    dict(credit_union="A", member_number=2, member_id=12, member_entity_id=999, member_type="B", inactive_flag="i",
         all_accounts_closed=1, join_date=D(2020, 1, 1)),
]
PEOPLE = [
    dict(credit_union="A", entity_id=100, name_first=" mary ANN", name_middle="[NULL]", name_last="O'NEIL", email1=" m@example.org ",
         dob=D(1990, 12, 31), credit_score=670, foreign_address=1, city="Denver", state="CO", physical_city=" Lima "),
    dict(credit_union="B", entity_id=100, name_last="Other"),
]
PHONES = [
    dict(credit_union=tenant, phone_number_id=n, entity_id=100, phone_number=number, primary_phone=primary)
    for n, (tenant, number, primary) in enumerate([("A", "555-1", 1), ("A", "555-2", 1), ("A", "555-9", 0), ("B", "555-8", 1)])
]
ACCOUNTS = [
    dict(credit_union="A", account_id=1, member_number=1, discriminator="S", account_type="00", access_control="b "),
    dict(credit_union="A", account_id=2, member_number=1, discriminator=" d", account_type="10"),
    dict(credit_union="A", account_id=3, member_number=1, discriminator="L", account_type="20", date_closed=D(2026, 1, 5)),
    dict(credit_union="A", account_id=4, member_number=99, discriminator="S", account_type="00"),
    dict(credit_union="A", account_id=5, member_number=2, discriminator="C", account_type="30", date_closed=D(2021, 1, 1)),
    dict(credit_union="B", account_id=1, member_number=1, discriminator="C", account_type="30"),
]


@pytest.fixture(scope="module")
def people(spark):
    return frame(spark, "cu_member", MEMBERS), frame(spark, "entity", PEOPLE), frame(spark, "phone_number", PHONES)


def assert_values(row, **expected):
    assert {name: row[name] for name in expected} == expected


def test_member_profile(spark, people):
    member, entity, phones = people
    groups = frame(spark, "eligibility_group", [])
    report = members.member_profile(member, entity, frame(spark, "account", ACCOUNTS), phones, groups, CFG).collect()
    assert len(report) == 2
    one, two = sorted(report, key=lambda r: r.member_id)
    assert_values(
        one, full_name="Mary ann O'neil", middle_name=None, member_phone="555-2", member_email="m@example.org",
        credit_score_category="Good", age=36, age_group="36-45", city_state="LIMA, Unknown", address_type_used="Physical",
        member_status="Active", member_flag_status="Active", member_tenure_days=544,
        member_tenure_category="3. Established (1-3 years)", eligibility_group="Unknown", online_banking_status="Active",
        activity_30_days="Inactive", activity_90_days="Active", total_account_count=2, savings_accounts_count=1,
        checking_accounts_count=1, loan_accounts_count=0, has_loans=False, product_relationship_category="Multi Product",
        engagement_score=70, attrition_date=None, attrition_category=None,
    )
    assert_values(
        two, full_name=None, member_phone=None, credit_score_category="No Score", age=None, age_group="Unknown",
        member_status="Inactive", member_flag_status="Inactive", member_tenure_category="5. Veteran (5+ years)",
        activity_90_days="Unknown", total_account_count=0, product_relationship_category="No Products", engagement_score=0,
        attrition_date=D(2021, 1, 1), member_lifespan_days=366, attrition_category="Medium (1-3 years)",
    )


def test_member_details_keep_accounts_without_an_owner(spark, people):
    report = members.member_details(frame(spark, "account", ACCOUNTS), *people, CFG).collect()
    rows = {(r.credit_union, r.account_id): r for r in report}
    assert len(report) == len(rows) == len(ACCOUNTS)
    assert_values(
        rows["A", 1], product_type="Savings", date_closed="Still Open", product_status="Active", member_id=11,
        full_name="Mary ann O'neil", member_phone="555-2", member_status="Active", age=36, description="",
    )
    assert_values(rows["A", 3], product_type="Loan", date_closed="2026-01-05", product_status="Closed", member_id=11)
    assert_values(rows["A", 4], member_number=99, member_id=None, full_name=None, member_status="Inactive", age=None)
    assert_values(rows["B", 1], member_id=None, full_name=None)  # the same number in another institution


def test_member_contacts(people):
    found = members.member_contacts(*people).collect()
    assert sorted(tuple(r) for r in found) == [("A", 1, "555-2", "m@example.org"), ("A", 2, None, None)]


def test_deposit_accounts(spark, people):
    posting = dict(credit_union="A", tran_code="DEP", modified_timestamp=dt.datetime(2026, 9, 1))
    postings = [
        posting | dict(transaction_history_id=1, account_id=1, date_actual=D(2026, 6, 17)),  # the 90th day back
        posting | dict(transaction_history_id=2, account_id=2, date_actual=D(2026, 9, 1), void_flag=1),
        posting | dict(transaction_history_id=3, account_id=4, date_actual=D(2026, 6, 16)),
    ]
    member, entity, phones = people
    report = deposits.deposit_accounts(
        frame(spark, "account", ACCOUNTS), member, entity, clean_transactions(frame(spark, "transaction_history", postings)),
        frame(spark, "member_application", []), phones, CFG,
    )
    columns = ["account_id", "member_phone", "deleted_status", "active_status_last_3_months", "number_of_accounts_per_member"]
    assert {tuple(r) for r in report.where("credit_union = 'A'").select(*columns).collect()} == {
        (1, "555-2", "Blocked", "Active", 2),
        (2, "555-2", "Enabled", "Inactive", 2),
        (4, None, "Enabled", "Inactive", 1),
        (5, None, "Deleted", "Inactive", 1),
    }


def test_member_engagement_at_the_edges_of_its_windows(spark):
    last = {1: D(2026, 8, 16), 2: D(2026, 8, 15), 3: D(2026, 6, 17), 4: D(2026, 6, 16), 5: None}  # 30, 31, 90 and 91 days back
    rows = [dict(credit_union="A", member_number=n, last_nondiv_activity=day) for n, day in last.items()]
    accounts = [dict(credit_union="A", account_id=n, member_number=5, discriminator="S") for n in (1, 1, 2)]
    found = members.member_engagement(frame(spark, "cu_member", rows), frame(spark, "account", accounts), CFG).collect()
    assert {tuple(r)[1:] for r in found} == {
        (1, "Inactive", "Active", "Active", 50),
        (2, "Inactive", "Inactive", "Active", 20),
        (3, "Inactive", "Inactive", "Active", 20),
        (4, "Inactive", "Inactive", "Inactive", 0),
        (5, "Inactive", "Unknown", "Unknown", 10),
    }
