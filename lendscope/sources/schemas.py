"""Declared schemas of the input tables and of the published marts.

Inputs are always read with these schemas, never inferred, so a drifting
file fails loudly at the scan instead of silently changing a join key type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
ROUNDED = T.DecimalType(38, 0)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

INPUTS: dict[str, T.StructType] = {
    "page_events": _schema(
        ("event_id", L),
        ("usr", _schema(("user_id", S))),
        ("site", S),
        ("day", D),
        ("ts", TS),
        ("received_ts", TS),
        ("path", S),
        ("payload", S),
    ),
    "card_clicks": _schema(("cust_id", L), ("site", S), ("day", D), ("card_key", S)),
    "nav_steps": _schema(("cust_id", S), ("site", S), ("day", D), ("stage", I), ("path", S)),
    "proposals": _schema(
        ("prop_id", L),
        ("cust_id", L),
        ("site", S),
        ("product", S),
        ("created", D),
        ("user_status", S),
        ("amt_lc", MONEY),
        ("amt_usd", MONEY),
        ("is_duplicate", I),
        ("category", S),
        ("status", S),
        ("expires", D),
        ("finished", TS),
    ),
    "proposal_versions": _schema(
        ("prop_id", L),
        ("cust_id", L),
        ("site", S),
        ("valid_from", TS),
        ("valid_to", TS),
        ("status", S),
        ("amt_lc", MONEY),
        ("product_type", I),
    ),
    "credits": _schema(
        ("credit_id", L),
        ("prop_id", L),
        ("cust_id", L),
        ("site", S),
        ("product", S),
        ("created", D),
        ("amt_lc", MONEY),
        ("amt_usd", MONEY),
        ("first_credit_flag", S),
        ("status", S),
        ("product_code", S),
        ("renewed_credit_id", L),
        ("extra_amt_lc", MONEY),
    ),
    "seller_months": _schema(
        ("cust_id", L),
        ("site", S),
        ("month_id", I),
        ("cust_type", S),
        ("segment", S),
        ("business_line", S),
    ),
    "kyc": _schema(("cust_id", L), ("entity_type", S)),
    "fx_rates": _schema(("site", S), ("day", D), ("rate", RATE)),
    "debt_snapshots": _schema(("cust_id", L), ("snapshot_ts", TS), ("balance", MONEY)),
    "card_accounts": _schema(("account_id", L), ("cust_id", L), ("site", S), ("created", D)),
    "card_purchases": _schema(
        ("purchase_id", L),
        ("cust_id", L),
        ("site", S),
        ("op_ts", TS),
        ("amt_lc", MONEY),
        ("status", S),
    ),
}

# Which columns each input promises to fill, whether its first column is a
# unique key, whether whole rows never repeat, and which columns identify
# copies (rows equal in them must be equal everywhere).
PROMISES: dict[str, dict] = {
    "page_events": {
        "filled": ["day", "event_id", "path", "received_ts", "site", "ts"],
        "unique": False,
        "once": False,
        "alike": ["event_id"],
    },
    "card_clicks": {"filled": ["cust_id", "day", "site"], "unique": False, "once": False, "alike": []},
    "nav_steps": {"filled": ["cust_id", "day", "site"], "unique": False, "once": False, "alike": []},
    "proposals": {
        "filled": ["amt_lc", "created", "cust_id", "prop_id", "site", "status"],
        "unique": True,
        "once": True,
        "alike": ["prop_id"],
    },
    "proposal_versions": {
        "filled": ["cust_id", "product_type", "prop_id", "site", "status", "valid_from"],
        "unique": False,
        "once": False,
        "alike": ["prop_id", "valid_from"],
    },
    "credits": {
        "filled": ["amt_lc", "created", "credit_id", "cust_id", "prop_id", "site"],
        "unique": True,
        "once": True,
        "alike": ["credit_id"],
    },
    "seller_months": {
        "filled": ["cust_id", "month_id", "site"],
        "unique": False,
        "once": True,
        "alike": ["cust_id", "month_id", "site"],
    },
    "kyc": {"filled": ["cust_id"], "unique": True, "once": True, "alike": ["cust_id"]},
    "fx_rates": {"filled": ["day", "rate", "site"], "unique": False, "once": True, "alike": ["day", "site"]},
    "debt_snapshots": {
        "filled": ["cust_id", "snapshot_ts"],
        "unique": False,
        "once": False,
        "alike": ["cust_id", "snapshot_ts"],
    },
    "card_accounts": {"filled": ["account_id", "cust_id", "site"], "unique": True, "once": True, "alike": ["account_id"]},
    "card_purchases": {"filled": ["cust_id", "op_ts", "purchase_id"], "unique": True, "once": True, "alike": ["purchase_id"]},
}

#: One row for each offer, see ``plans.outcomes``.
OFFER_OUTCOMES = _schema(
    ("prop_id", L),
    ("cust_id", L),
    ("site", S),
    ("month", D),
    ("product", S),
    ("created", D),
    ("segment", S),
    ("entity_type", S),
    ("amt_lc", MONEY),
    ("amt_usd", MONEY),
    ("viewed", T.BooleanType()),
    ("clicked", T.BooleanType()),
    ("stage", I),
    ("path", S),
    ("credit_count", L),
    ("credit_lc", T.DecimalType(28, 2)),
    ("credit_usd", T.DecimalType(28, 2)),
    ("first_credit", D),
)

FUNNEL_KEYS = ["site", "month", "product", "segment", "business_unit", "stage_label", "stage", "path"]
AMOUNTS = ["offer_lc", "offer_usd", "credit_lc", "credit_usd"]

MARTS: dict[str, T.StructType] = {
    "funnel_monthly": _schema(
        ("site", S),
        ("month", D),
        ("product", S),
        ("segment", S),
        ("business_unit", S),
        ("stage_label", S),
        ("stage", I),
        ("path", S),
        ("user_status", S),
        ("offered", L),
        ("offer_lc", ROUNDED),
        ("offer_usd", ROUNDED),
        ("originated", L),
        ("credit_lc", ROUNDED),
        ("credit_usd", ROUNDED),
    ),
    "reach_monthly": _schema(
        ("site", S),
        ("month", D),
        ("product", S),
        ("views_all", L),
        ("views", L),
        ("clicks", L),
    ),
    "funnel_cohort": _schema(
        ("site", S),
        ("month", D),
        ("product", S),
        ("segment", S),
        ("business_unit", S),
        ("stage_label", S),
        ("stage", I),
        ("path", S),
        ("first_credit_flag", S),
        ("entity_type", S),
        ("views", L),
        ("clicks", L),
        ("offered", L),
        ("offer_lc", ROUNDED),
        ("offer_usd", ROUNDED),
        ("originated", L),
        ("credit_lc", ROUNDED),
        ("credit_usd", ROUNDED),
    ),
    "portfolio_monthly": _schema(
        ("site", S),
        ("month", D),
        ("offered", L),
        ("offer_usd", T.DoubleType()),
        ("originated", L),
        ("credit_usd", T.DoubleType()),
    ),
}
