"""Declared schemas of the core-banking extracts.

Tables are always read with these schemas, never inferred, so a drifting file
fails loudly instead of changing a report's types.  Money is decimal(15,2),
rates decimal(9,4), timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(9, 4)

_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
    "money": MONEY,
    "rate": RATE,
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "cu_member": _schema(
        "credit_union string, member_number long, member_id long, member_entity_id long,"
        " eligibility_group_id long, collection_queue_id long, delinquency_status_code_id long,"
        " all_accounts_closed int, branch_number int, number_of_accounts int, member_type string,"
        " inactive_flag string, join_date date, home_bank_date date, last_nondiv_activity date,"
        " date_first_delinquent date, modified_timestamp ts"
    ),
    "entity": _schema(
        "credit_union string, entity_id long, name_first string, name_middle string,"
        " name_last string, preferred_name string, email1 string, gender string, dob date,"
        " credit_score int, credit_score_code string, credit_score_date date, occupation string,"
        " address1 string, city string, state string, zip string, country string,"
        " foreign_address int, physical_address1 string, physical_city string,"
        " physical_state string, physical_zip string, physical_country string"
    ),
    "account": _schema(
        "credit_union string, account_id long, member_number long, account_number string,"
        " discriminator string, account_type string, description string, status string,"
        " access_control string, created_by_userid string, current_balance money,"
        " date_opened date, date_closed date, charge_off_date date, last_activity date"
    ),
    "account_loan": _schema(
        "credit_union string, account_id long, loan_purpose_code_id long,"
        " number_of_payments int, payments_per_year int, credit_score int,"
        " credit_score_code string, loan_officer_userid string, interest_rate rate,"
        " opening_balance money, credit_limit money, highest_balance_attained money,"
        " payment_periodic money, amount_delq money, interest_accumulated money,"
        " interest_ytd money, interest_lytd money, late_fees_ytd money, late_fees_lytd money,"
        " delq_count_30 int, delq_count_60 int, delq_count_90 int, next_payment_date date,"
        " last_payment_date date, maturity_date date, funded_date date, credit_expiration date"
    ),
    "account_types": _schema(
        "credit_union string, account_type string, description string, category string,"
        " cb_loan_type string, credit_card string, div_int_acct string, accrual_acct string"
    ),
    "transaction_history": _schema(
        "credit_union string, transaction_history_id long, account_id long, member_id long,"
        " batch_number long, gl_chart_of_account_id long, branch_config_id long, void_flag int,"
        " tran_code string, user_id string, description string, total_amount money,"
        " date_effective date, date_actual date, created_timestamp ts, modified_timestamp ts"
    ),
    "eft_card_file": _schema(
        "credit_union string, record_number long, member_number long, card_type string,"
        " reject_code string, lost_or_stolen string, share_acct_bal money, draft_acct_bal money,"
        " issue_date date, block_date date, expire_date date, last_pin_used_date date"
    ),
    "card_product": _schema(
        "card_type string, description string, card_issuer string, credit_card string,"
        " debit_card string, atm_card string, inactive_flag int"
    ),
    "gl_chart_of_accounts": _schema(
        "credit_union string, record_number long, account_number string, account_type string,"
        " description string, short_desc string, controlled string, modified_by_userid string,"
        " inactive int, restricted int, balance money, created_timestamp ts, modified_timestamp ts"
    ),
    "gl_history": _schema(
        "credit_union string, record_number long, gl_account_number string,"
        " branch_config_id long, batch_number long, group_id long, group_seq int, version int,"
        " amount money, effective_date date, reference_date date, actual_date date,"
        " description string, source string, entry_desc string, status string,"
        " posted_by_user string, created_by_userid string, created_timestamp ts,"
        " modified_timestamp ts"
    ),
    "eom_loan": _schema(
        "credit_union string, account_id long, record_date date, account_type string,"
        " balance money, next_payment_date date, date_closed date"
    ),
    "loan_deferment": _schema(
        "credit_union string, account_id long, start_date date, end_deferment_date date,"
        " date_of_first_delinquency date, account_status_prior_to_deferment string,"
        " interest_accrued money, fully_processed int, created_by_userid string,"
        " created_timestamp ts"
    ),
    # Tables that some institutions deliver and the reports can use when present.
    "phone_number": _schema("credit_union string, entity_id long, primary_phone int, phone_number string"),
    "member_application": _schema("credit_union string, member_number long"),
    "eligibility_group": _schema("credit_union string, eligibility_group_id long, description string"),
    "branch_config": _schema("credit_union string, branch_config_id long, branch_entity_id long, branch_number string"),
    "loan_application": _schema(
        "credit_union string, loan_application_id long, member_number long, account_id long,"
        " loan_app_status_id long, loan_type_id long, funded_flag int, closed_flag int,"
        " auto_approved_flag int, denial_reason1 string, denial_reason2 string,"
        " denial_reason3 string, loan_app_denial_other string, created_by_userid string,"
        " loan_officer_userid string, approving_loan_officer_userid string, loan_amount money,"
        " application_date date, action_date date, created_timestamp ts, status_description string,"
        " status_approved_flag int, status_adverse_action_flag int, status_withdrawn_flag int,"
        " status_incomplete_flag int, loan_type_description string"
    ),
    "loan_app_status": _schema(
        "credit_union string, loan_app_status_id long, approved_flag int, adverse_action_flag int,"
        " withdrawn_flag int, incomplete_flag int, description string"
    ),
    "loan_type": _schema("credit_union string, loan_type_id long, description string"),
    "loan_skip_payment": _schema(
        "credit_union string, account_id long, number_of_extensions int, skip_completed int,"
        " fee_amount money, payment_to_skip date"
    ),
    "collection_history": _schema(
        "credit_union string, account_id long, collection_custom_action_id long,"
        " promise_to_pay int, created_by_userid string, promise_to_pay_amt money,"
        " actual_amount_paid money, promise_to_pay_date date, created_timestamp ts,"
        " custom_action_description string"
    ),
    "collection_custom_action": _schema(
        "credit_union string, collection_custom_action_id long, description string"
    ),
    "account_join_collection_queue": _schema(
        "credit_union string, account_id long, collection_queue_id long, manually_added int,"
        " keep_in_queue int, created_timestamp ts"
    ),
    "collection_queue": _schema(
        "credit_union string, collection_queue_id long, days_delinquent_beg int,"
        " days_delinquent_end int, description string"
    ),
    "charge_off": _schema(
        "credit_union string, account_id long, collection_agency_id long, status string,"
        " bankruptcy string, original_principal money, principal money,"
        " recovered_principal money, recovered_interest money, recovered_fees money,"
        " last_payment_date date"
    ),
    "credit_union_info": _schema("credit_union string, credit_union_name string, flag_inactive string"),
    "tenant_map": _schema("tenant_code string, idfi long"),
}

# The clean journal and ledger the ingest jobs write: the delivered columns
# plus the derived ones, one row per posting or ledger line.  Reports read
# them instead of cleaning the delivered extracts when a folder holds them.
SCHEMAS["journal"] = T.StructType(
    list(SCHEMAS["transaction_history"].fields) + [T.StructField("month", T.DateType(), True)]
)
SCHEMAS["ledger"] = T.StructType(
    list(SCHEMAS["gl_history"].fields)
    + [T.StructField("gl_major", T.IntegerType(), True), T.StructField("month", T.DateType(), True)]
)
