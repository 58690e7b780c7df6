"""DuckDB statements by query name, for checking the DataFrame jobs against an independent engine."""

from .operators import funnel_sql as f
from .operators import portfolio_sql as p
from .plans import filter_reports_sql as fr
from .plans import habits_sql as h
from .plans import marts_sql as m
from .plans import outcomes_sql as o
from .plans import quality_sql as q
from .plans import reports_sql as r

DUCKDB_SQL: dict[str, str] = {
    "eligible_sellers": f.ELIGIBLE_SELLERS_SQL,
    "latest_offers": f.LATEST_OFFERS_SQL,
    "card_views": f.CARD_VIEWS_SQL,
    "product_clicks": f.PRODUCT_CLICKS_SQL,
    "furthest_stage_monthly": f.FURTHEST_STAGE_MONTHLY_SQL,
    "furthest_stage_period": f.FURTHEST_STAGE_PERIOD_SQL,
    "line_stage_from_events": f.LINE_STAGE_FROM_EVENTS_SQL,
    "clicked_stages_monthly": f.CLICKED_STAGES_MONTHLY_SQL,
    "clicked_stages_period": f.CLICKED_STAGES_PERIOD_SQL,
    "same_day_audience": f.SAME_DAY_AUDIENCE_SQL,
    "attributed_credits": f.ATTRIBUTED_CREDITS_SQL,
    "offer_touch_flags": f.OFFER_TOUCH_FLAGS_SQL,
    "funnel_monthly": m.FUNNEL_MONTHLY_SQL,
    "funnel_cohort": m.FUNNEL_COHORT_SQL,
    "reach_monthly": m.REACH_MONTHLY_SQL,
    "offer_conversion_summary": m.OFFER_CONVERSION_SUMMARY_SQL,
    "month_end_rates": p.MONTH_END_RATES_SQL,
    "purchases_in_usd": p.PURCHASES_IN_USD_SQL,
    "debt_asof_balance": p.DEBT_ASOF_BALANCE_SQL,
    "active_offer_months": p.ACTIVE_OFFER_MONTHS_SQL,
    "net_renewal_offers": p.NET_RENEWAL_OFFERS_SQL,
    "versioned_express_offers": p.VERSIONED_EXPRESS_OFFERS_SQL,
    "open_consumer_offers": p.OPEN_CONSUMER_OFFERS_SQL,
    "offer_totals": p.OFFER_TOTALS_SQL,
    "loan_originations": p.LOAN_ORIGINATIONS_SQL,
    "card_originations": p.CARD_ORIGINATIONS_SQL,
    "origination_totals": p.ORIGINATION_TOTALS_SQL,
    "portfolio_monthly": p.PORTFOLIO_MONTHLY_SQL,
    "kpi_summary": r.KPI_SUMMARY_SQL,
    "summary_by_product_and_site": r.SUMMARY_BY_PRODUCT_AND_SITE_SQL,
    "funnel_steps": r.FUNNEL_STEPS_SQL,
    "cohort_funnel_steps": r.COHORT_FUNNEL_STEPS_SQL,
    "detailed_funnel_steps": r.DETAILED_FUNNEL_STEPS_SQL,
    "step_conversion": r.STEP_CONVERSION_SQL,
    "biggest_drop": r.BIGGEST_DROP_SQL,
    "leaders": r.LEADERS_SQL,
    "monthly_trend": r.MONTHLY_TREND_SQL,
    "monthly_summary": r.MONTHLY_SUMMARY_SQL,
    "monthly_breakdown": r.MONTHLY_BREAKDOWN_SQL,
    "site_comparison": r.SITE_COMPARISON_SQL,
    "product_mix": r.PRODUCT_MIX_SQL,
    "site_product_detail": r.SITE_PRODUCT_DETAIL_SQL,
    "penetration": r.PENETRATION_SQL,
    "new_user_share": r.NEW_USER_SHARE_SQL,
    "new_vs_returning_split": r.NEW_VS_RETURNING_SPLIT_SQL,
    "new_vs_returning_lift": r.NEW_VS_RETURNING_LIFT_SQL,
    "lift_by_product": r.LIFT_BY_PRODUCT_SQL,
    "lift_trend": r.LIFT_TREND_SQL,
    "dimension_values": r.DIMENSION_VALUES_SQL,
    "ingest_page_events": q.INGEST_PAGE_EVENTS_SQL,
    "event_lateness_daily": q.EVENT_LATENESS_DAILY_SQL,
    "renewal_chains": q.RENEWAL_CHAINS_SQL,
    "input_promise_check": q.INPUT_PROMISE_CHECK_SQL,
    "attribution_lag": f.ATTRIBUTION_LAG_SQL,
    "offer_outcomes": o.OFFER_OUTCOMES_SQL,
    "conversion_by_offer_age": o.CONVERSION_BY_OFFER_AGE_SQL,
    "conversion_forecast": o.CONVERSION_FORECAST_SQL,
    "unfinished_applications": o.UNFINISHED_APPLICATIONS_SQL,
    "credit_attribution_audit": o.CREDIT_ATTRIBUTION_AUDIT_SQL,
    "mart_restatement": o.MART_RESTATEMENT_SQL,
    "card_incremental_lift": o.CARD_INCREMENTAL_LIFT_SQL,
    "click_rate_by_exposure": h.CLICK_RATE_BY_EXPOSURE_SQL,
    "repeat_borrowing": h.REPEAT_BORROWING_SQL,
    "conversion_change_drivers": h.CONVERSION_CHANGE_DRIVERS_SQL,
    "input_volume_check": q.INPUT_VOLUME_CHECK_SQL,
    "cohort_filter_report": fr.COHORT_FILTER_REPORT_SQL,
    "monthly_filter_report": fr.MONTHLY_FILTER_REPORT_SQL,
    "cvr_by_segment": fr.CVR_BY_SEGMENT_SQL,
    "term_offer_coverage": fr.TERM_OFFER_COVERAGE_SQL,
}
