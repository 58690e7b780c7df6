"""Run configuration: the report window, scopes and code tables of a refresh.

Everything a run depends on besides its input tables lives in one frozen
``RunConfig``.  A refresh builds one instance and passes it to every
operator, so all scans of a run share the same ``as_of`` date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Card keys of the promotional card, mapped to the funnel product they advertise.
CARD_PRODUCTS = {
    "FIXED_TERM": "fixed",
    "SALES_SHARE": "sales_pct",
    "QUICK_CASH": "express",
    "SELLER_LINE_FUND": "line",
}

# The twelve application pages of the fixed, sales_pct and express funnels
# (a page's path is /lending/<product>/<page>).
APPLICATION_PAGES = (
    "error",
    "start",
    "start/continue",
    "onboarding",
    "onboarding/identity",
    "simulation",
    "term_selection",
    "simulation/payments_detail",
    "amount_input",
    "summary",
    "summary/accept",
    "congrats",
)

# Hub pages shared by the fixed and sales_pct funnels.
HUB_PATHS = ("/lending/hub", "/lending/hub/continue")
HUB_PRODUCTS = ("fixed", "sales_pct")

# Seller credit line application pages tracked as page events, with the stage each one means.
LINE_STAGE_PATHS = {
    "/lending/line/amount": 2,
    "/lending/line/term_selection": 3,
    "/lending/line/accept": 4,
    "/lending/line/congrats": 5,
}

# Segment labels, ordered for display.
SEGMENT_LABELS = {
    "LONGTAIL": "1.LONGTAIL",
    "SMB": "2.SMB",
    "BIG SELLERS": "3.BIG SELLERS",
}

# Stage labels by stage number; a missing stage is "never entered".
STAGE_LABELS = {
    0: "0.ERROR",
    1: "1.ADMIN",
    2: "2.ONBOARDING",
    3: "3.SIMULATOR",
    4: "4.REVIEW",
    5: "5.DONE",
}
NEVER_ENTERED = "0.NEVER ENTERED"

# Spanish month names used as labels in reports (January first).
MONTH_NAMES_ES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one refresh.

    ``start`` and ``as_of`` bound the report window (inclusive).  ``as_of``
    defaults to the date the dataset was cut; a scheduled refresh passes
    today's date once and reuses the instance for every mart.
    """

    start: dt.date = dt.date(2026, 1, 21)
    as_of: dt.date = dt.date(2026, 4, 25)
    sites: tuple[str, ...] = ("AR", "BR", "CL", "MX")
    products: tuple[str, ...] = ("fixed", "sales_pct", "express", "line")
    attribution_days: int = 5
    # Month-end rates used to value express offers start at this day.
    rate_start: dt.date = dt.date(2026, 1, 1)
    # Sites where consumer offers are part of the portfolio.
    consumer_sites: tuple[str, ...] = ("AR", "BR", "MX")
    seller_type: str = "SELLER"
    target_line: str = "ON NEW"
    business_unit: str = "ML"
    view_path: str = "/home/summary/component"
    view_component: str = "loan_card"
    line_payload_product: str = "seller_line"
    card_products: dict = field(default_factory=lambda: dict(CARD_PRODUCTS))

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return replace(self, as_of=as_of)

    @property
    def stage_products(self) -> tuple[str, ...]:
        """Products whose stages come from the navigation log."""
        return tuple(p for p in self.products if p != "line")


DEFAULT = RunConfig()
