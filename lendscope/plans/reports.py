"""Report analytics over the marts.

Every report is an aggregation of an already aggregated mart, so inputs are
small, but nothing here assumes it: there are no driver-side loops, no
collects and no cross joins.  Grids over configured members (products,
sites) are built by exploding literal arrays inside one aggregate row per
group; windows without a partition key are used only over per-month or
per-product aggregates, whose size is bounded by the report window and the
configuration, never by the data.

Measures follow the report conventions: NULL cells count as zero, counts
add distinct counts across mart rows (so the unit is a customer-offer
cell), and rates are rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SEGMENT_LABELS, RunConfig
from ..functions.columns import borrower_kind, contains_any, month_name, percent, ratio
from ..operators.relational import explode_structs
from .filter_reports import cohort_filter_report, monthly_filter_report
from .marts import offer_conversion_summary


def _z(c: str | Column) -> Column:
    """Sum of a column with NULL counted as 0, and 0 for an empty group."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def _zd(c: str | Column) -> Column:
    """As ``_z`` for amounts, as a double."""
    return _z(c).cast("double")


#: Filters of the reports, each on the mart column of that name; ``borrower`` is 'new' or 'returning'.
FILTERS = ("site", "month", "product", "segment", "entity_type", "borrower")


def slice_mart(df: DataFrame, **filters) -> DataFrame:
    """The rows of a mart that equal all filters; None or 'all' disables one.

    A filter on a column that the mart lacks leaves it whole: the portfolio only follows site and month.
    """
    for name, value in filters.items():
        if name not in FILTERS:
            raise ValueError(f"unknown filter {name!r}; known are {', '.join(FILTERS)}")
        flags = [c for c in ("first_credit_flag", "user_status") if c in df.columns] if name == "borrower" else []
        if value is None or str(value).lower() == "all" or not flags and name not in df.columns:
            continue
        df = df.where((borrower_kind(flags[0]) if flags else F.col(name)) == F.lit(value))
    return df


# --- KPIs ------------------------------------------------------------------------


def _amounts(currency: str) -> tuple[str, str]:
    """Mart amount columns for a currency: 'usd', or 'lc' (local; only meaningful per site)."""
    if currency not in ("usd", "lc"):
        raise ValueError(f"currency must be 'usd' or 'lc', not {currency!r}")
    return f"offer_{currency}", f"credit_{currency}"


def kpi_summary(
    cohort: DataFrame, dims: Sequence[str] = ("site", "month", "product"), currency: str = "usd", cvr_digits: int = 2
) -> DataFrame:
    """Counts, amounts, CVR and average ticket per group of the cohort mart.

    Amounts are USD by default; ``currency='lc'`` adds local currencies,
    which only makes sense when ``dims`` include the site.  The output
    columns keep the names ``offer_usd`` and ``credit_usd`` either way.
    """
    offer_amt, credit_amt = _amounts(currency)
    return (
        cohort.groupBy(*dims)
        .agg(
            _z("offered").cast("long").alias("offered"),
            _z("views").cast("long").alias("views"),
            _z("clicks").cast("long").alias("clicks"),
            _z("originated").cast("long").alias("originated"),
            _zd(offer_amt).alias("offer_usd"),
            _zd(credit_amt).alias("credit_usd"),
        )
        .withColumn("cvr", percent("originated", "offered", cvr_digits, default=0))
        .withColumn("ticket", ratio("credit_usd", "originated", 0, default=0))
    )


def summary_by_product_and_site(funnel: DataFrame, site: str | None = None) -> DataFrame:
    """Total, per-product and per-site block of the monthly funnel: counts, CVR and USD, by column name.

    ``site`` narrows the total and the products; all sites stay listed for comparison.
    """
    every_site, funnel = funnel, slice_mart(funnel, site=site)
    measures = [
        _z("offered").cast("long").alias("offered"),
        _z("originated").cast("long").alias("originated"),
        _zd("credit_usd").alias("credit_usd"),
    ]
    total = funnel.agg(*measures).select(F.lit("total").alias("level"), F.lit("ALL").alias("value"), "*")
    by_product = funnel.groupBy(F.col("product").alias("value")).agg(*measures).withColumn("level", F.lit("product"))
    by_site = every_site.groupBy(F.col("site").alias("value")).agg(*measures).withColumn("level", F.lit("site"))
    cols = ["level", "value", "offered", "originated", "credit_usd"]
    out = total.select(*cols).unionByName(by_product.select(*cols)).unionByName(by_site.select(*cols))
    return out.withColumn("cvr", percent("originated", "offered", 2, default=0)).select(
        "level", "value", "offered", "originated", "cvr", "credit_usd"
    )


# --- funnel steps ------------------------------------------------------------------

STEPS_SIX = ["offered", "views", "clicks", "onboarding", "review", "originated"]
STEPS_SEVEN = ["offered", "views", "clicks", "amount", "term", "review", "originated"]


def _offered_if(cond: Column) -> Column:
    return _z(F.when(cond, F.col("offered")))


def _with_all_products(df: DataFrame, measures: list[Column], keys=("site", "month")) -> DataFrame:
    """Aggregate per (keys, product) and per keys with product 'ALL', in one grouping-sets pass."""
    g = df.groupingSets([[*keys, "product"], list(keys)], *keys, "product").agg(
        *measures, F.grouping_id().alias("_gid")
    )
    return g.withColumn("product", F.when(F.col("_gid") == 0, F.col("product")).otherwise(F.lit("ALL"))).drop("_gid")


def _long_steps(wide: DataFrame, keys: Sequence[str], steps: Sequence[str]) -> DataFrame:
    return explode_structs(
        wide,
        keys,
        [{"step_no": F.lit(i + 1), "step": F.lit(s), "value": F.col(s).cast("long")} for i, s in enumerate(steps)],
    )


def funnel_steps(funnel: DataFrame, reach: DataFrame, dims: Sequence[str] = ("site", "month")) -> DataFrame:
    """Six steps per ``dims`` and product (and ALL), views and clicks taken from reach."""
    f = _with_all_products(
        funnel,
        [
            _z("offered").alias("offered"),
            _offered_if(F.col("stage") >= 2).alias("onboarding"),
            _offered_if(F.col("stage") >= 4).alias("review"),
            _z("originated").alias("originated"),
        ],
        keys=dims,
    )
    r_prod = reach.groupBy(*dims, "product").agg(_z("views").alias("views"), _z("clicks").alias("clicks"))
    # ALL: clicks add over the reach rows of the site and month; views_all repeats on each, so take it once.
    per_month = reach.groupBy("site", "month").agg(F.max("views_all").alias("views"), _z("clicks").alias("clicks"))
    r_all = per_month.groupBy(*dims).agg(_z("views").alias("views"), _z("clicks").alias("clicks")).withColumn(
        "product", F.lit("ALL")
    )
    r = r_prod.unionByName(r_all)
    wide = f.join(r, [*dims, "product"], "left").fillna(0, subset=["views", "clicks"])
    return _long_steps(wide, [*dims, "product"], STEPS_SIX)


def _cohort_wide(cohort: DataFrame, dims: Sequence[str], detailed: bool = False) -> DataFrame:
    measures = [
        _z("offered").alias("offered"),
        _z("views").alias("views"),
        _z("clicks").alias("clicks"),
    ]
    if detailed:
        term_path = contains_any("path", ["term_selection", "payments_detail"])
        measures += [
            _offered_if(F.col("stage") >= 3).alias("amount"),
            _offered_if((F.col("stage") >= 4) | ((F.col("stage") == 3) & term_path)).alias("term"),
        ]
    else:
        measures += [_offered_if(F.col("stage") >= 2).alias("onboarding")]
    measures += [_offered_if(F.col("stage") >= 4).alias("review"), _z("originated").alias("originated")]
    if detailed:
        return cohort.groupBy(*dims).agg(*measures)
    return _with_all_products(cohort, measures, keys=dims)


def cohort_funnel_steps(cohort: DataFrame, dims: Sequence[str] = ("site", "month")) -> DataFrame:
    """Six steps per ``dims`` and product (and ALL), all from the cohort mart."""
    return _long_steps(_cohort_wide(cohort, dims), [*dims, "product"], STEPS_SIX)


def detailed_funnel_steps(cohort: DataFrame, dims: Sequence[str] = ("site", "month", "product")) -> DataFrame:
    """Seven cohort steps per ``dims``: the simulator stage split into amount chosen and term chosen."""
    return _long_steps(_cohort_wide(cohort, dims, detailed=True), dims, STEPS_SEVEN)


def step_conversion(steps: DataFrame, dims: Sequence[str] = ("site", "month", "product")) -> DataFrame:
    """Each step as a percentage (1 dp) of the first step and of the previous one; NULL on a zero base."""
    w = Window.partitionBy(*dims).orderBy("step_no")
    first = F.first("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("value").over(w)
    return steps.select(
        *dims,
        "step_no",
        "value",
        percent(F.col("value"), first, 1).alias("pct_of_first"),
        percent(F.col("value"), prev, 1).alias("pct_of_prev"),
    )


def biggest_drop(steps: DataFrame, dims: Sequence[str] = ("site", "month", "product")) -> DataFrame:
    """The step with the largest positive fall from its predecessor; the earliest wins ties."""
    w = Window.partitionBy(*dims).orderBy("step_no")
    prev = F.lag("value").over(w)
    drops = steps.withColumn("_prev", prev).where(F.col("_prev") > 0).withColumn(
        "drop_pct", F.lit(100.0) - F.col("value").cast("double") / F.col("_prev").cast("double") * 100.0
    ).where(F.col("drop_pct") > 0)
    best = Window.partitionBy(*dims).orderBy(F.col("drop_pct").desc(), F.col("step_no").asc())
    return (
        drops.withColumn("_rn", F.row_number().over(best))
        .where("_rn = 1")
        .select(*dims, "step_no", "step", "drop_pct")
    )


# --- highlights and trends -----------------------------------------------------------


def _argmax_member(values: Mapping[str, Column]) -> tuple[Column, Column]:
    """(member, value) of the largest value; the earliest member of ``values`` wins ties."""
    ranked = [F.struct(v.alias("v"), F.lit(-i).alias("r"), F.lit(k).alias("k")) for i, (k, v) in enumerate(values.items())]
    best = F.array_max(F.array(*ranked))
    return best["k"], best["v"]


def leaders(cohort: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row: configured site with the best CVR, product with most originations, and total USD."""
    aggs = []
    for s in cfg.sites:
        aggs += [
            _z(F.when(F.col("site") == s, F.col("offered"))).alias(f"off_{s}"),
            _z(F.when(F.col("site") == s, F.col("originated"))).alias(f"org_{s}"),
        ]
    for p in cfg.products:
        aggs.append(_z(F.when(F.col("product") == p, F.col("originated"))).alias(f"prod_{p}"))
    aggs.append(_zd("credit_usd").alias("total_credit_usd"))
    one = cohort.agg(*aggs)
    site, cvr = _argmax_member({s: percent(f"org_{s}", f"off_{s}", 2, default=0) for s in cfg.sites})
    prod, orig = _argmax_member({p: F.col(f"prod_{p}") for p in cfg.products})
    return one.select(
        site.alias("best_site"),
        cvr.alias("best_cvr"),
        prod.alias("top_product"),
        orig.cast("long").alias("top_originated"),
        "total_credit_usd",
    )


def monthly_trend(cohort: DataFrame, cfg: RunConfig) -> DataFrame:
    """Originations (count and USD) per month present and each configured product, zero-filled."""
    aggs = []
    for p in cfg.products:
        aggs += [
            _z(F.when(F.col("product") == p, F.col("originated"))).alias(f"n_{p}"),
            _zd(F.when(F.col("product") == p, F.col("credit_usd"))).alias(f"u_{p}"),
        ]
    wide = cohort.groupBy("month").agg(*aggs)
    return explode_structs(
        wide,
        ["month"],
        [
            {"product": F.lit(p), "originated": F.col(f"n_{p}").cast("long"), "credit_usd": F.col(f"u_{p}")}
            for p in cfg.products
        ],
    )


def monthly_summary(cohort: DataFrame, currency: str = "usd") -> DataFrame:
    """Per month: offered, originated, CVR (1 dp), originated amount and ticket, keyed by date."""
    _, credit_amt = _amounts(currency)
    return (
        cohort.groupBy("month")
        .agg(
            _z("offered").cast("long").alias("offered"),
            _z("originated").cast("long").alias("originated"),
            _zd(credit_amt).alias("credit_usd"),
        )
        .withColumn("cvr", percent("originated", "offered", 1, default=0))
        .withColumn("ticket", ratio("credit_usd", "originated", 0, default=0))
        .select("month", "offered", "originated", "cvr", "credit_usd", "ticket")
    )


def cvr_by_segment(cohort: DataFrame) -> DataFrame:
    """The monthly summary of each segment; every month lists all segments, rows without one are left out."""
    labels = F.array(*[F.lit(v) for v in SEGMENT_LABELS.values()])
    grid = cohort.select("month").distinct().select("month", F.explode(labels).alias("segment"))
    found = cohort.groupBy("month", "segment").agg(
        _z("offered").alias("offered"), _z("originated").alias("originated"), _zd("credit_usd").alias("credit_usd")
    )
    filled = grid.join(found, ["month", "segment"], "left").na.fill(0, ["offered", "originated", "credit_usd"])
    return filled.select(
        "segment", "month", "offered", "originated",
        percent("originated", "offered", 1, default=0).alias("cvr"),
        "credit_usd",
        ratio("credit_usd", "originated", 0, default=0).alias("ticket"),
    )


def monthly_breakdown(cohort: DataFrame, cfg: RunConfig, measures: Sequence[str] = ("offered", "originated")) -> DataFrame:
    """Month x product and month x segment matrices of offers and originations, in long form.

    ``measures`` may also name amounts of the mart, such as ``credit_usd``; these come rounded to units.

    Products are the configured four; segments are the labels present
    anywhere in the mart (NULL segments left out), zero-filled per month.
    """
    members = {"product": list(cfg.products), "segment": list(SEGMENT_LABELS.values())}
    aggs = []
    for dim, values in members.items():
        for i, v in enumerate(values):
            hit = F.col(dim) == v
            aggs += [_z(F.when(hit, F.col(m))).alias(f"{dim}_{i}_{m}") for m in measures]
            aggs.append(F.max(hit).alias(f"{dim}_{i}_seen"))
    wide = cohort.groupBy("month").agg(*aggs)
    # Whether a segment occurs in any month: a window over the per-month rows (one row per month).
    everywhere = Window.partitionBy()
    for i, _ in enumerate(members["segment"]):
        wide = wide.withColumn(f"segment_{i}_any", F.coalesce(F.max(f"segment_{i}_seen").over(everywhere), F.lit(False)))
    structs = []
    for measure in measures:
        for dim, values in members.items():
            for i, v in enumerate(values):
                keep = F.lit(True) if dim == "product" else F.col(f"segment_{i}_any")
                structs.append(
                    {
                        "measure": F.lit(measure),
                        "dimension": F.lit(dim),
                        "member": F.lit(v),
                        "value": F.col(f"{dim}_{i}_{measure}").cast("long"),
                        "_keep": keep,
                    }
                )
    return explode_structs(wide, ["month"], structs).where("_keep").select(
        "measure", "dimension", "month", "member", "value"
    )


def site_comparison(cohort: DataFrame, cfg: RunConfig) -> DataFrame:
    """Offered against originated for every configured site, zero when the mart has none."""
    aggs = []
    for s in cfg.sites:
        aggs += [
            _z(F.when(F.col("site") == s, F.col("offered"))).alias(f"off_{s}"),
            _z(F.when(F.col("site") == s, F.col("originated"))).alias(f"org_{s}"),
        ]
    one = cohort.agg(*aggs)
    return explode_structs(
        one,
        [],
        [
            {"site": F.lit(s), "offered": F.col(f"off_{s}").cast("long"), "originated": F.col(f"org_{s}").cast("long")}
            for s in cfg.sites
        ],
    )


def product_mix(cohort: DataFrame) -> DataFrame:
    """Each product's share (1 dp) of originated count and USD; NULL share on a zero total."""
    per = cohort.groupBy("product").agg(
        _z("originated").cast("long").alias("originated"), _zd("credit_usd").alias("credit_usd")
    )
    everywhere = Window.partitionBy()
    return per.select(
        "product",
        "originated",
        "credit_usd",
        percent("originated", F.sum("originated").over(everywhere), 1).alias("count_share"),
        percent("credit_usd", F.sum("credit_usd").over(everywhere), 1).alias("usd_share"),
    )


def site_product_detail(funnel: DataFrame, reach: DataFrame, currency: str = "usd") -> DataFrame:
    """Per site and product over all months (and ALL per site): counts, views, clicks, CVR, amount and ticket."""
    _, credit_amt = _amounts(currency)
    f = _with_all_products(
        funnel,
        [
            _z("offered").alias("offered"),
            _z("originated").alias("originated"),
            _zd(credit_amt).alias("credit_usd"),
        ],
        keys=("site",),
    )
    r_prod = reach.groupBy("site", "product").agg(_z("views").alias("views"), _z("clicks").alias("clicks"))
    per_month = reach.groupBy("site", "month").agg(F.max("views_all").alias("views_all"), _z("clicks").alias("clicks"))
    r_all = per_month.groupBy("site").agg(_z("views_all").alias("views"), _z("clicks").alias("clicks")).withColumn(
        "product", F.lit("ALL")
    )
    out = f.join(r_prod.unionByName(r_all), ["site", "product"], "left").fillna(0, subset=["views", "clicks"])
    return (
        out.where((F.col("offered") != 0) | (F.col("originated") != 0))
        .withColumn("cvr", percent("originated", "offered", 2, default=0))
        .withColumn("ticket", ratio("credit_usd", "originated", 0, default=0))
        .select(
            "site",
            "product",
            F.col("offered").cast("long").alias("offered"),
            F.col("views").cast("long").alias("views"),
            F.col("clicks").cast("long").alias("clicks"),
            F.col("originated").cast("long").alias("originated"),
            "cvr",
            "credit_usd",
            "ticket",
        )
    )


def penetration(cohort: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Cohort offers, originations and USD as a share (1 dp) of the portfolio per site and month."""
    c = cohort.groupBy("site", "month").agg(
        _z("offered").alias("c_offered"), _z("originated").alias("c_originated"), _zd("credit_usd").alias("c_usd")
    )
    j = portfolio.join(c, ["site", "month"], "left").fillna(0, subset=["c_offered", "c_originated", "c_usd"])
    return j.select(
        "site",
        "month",
        percent("c_offered", "offered", 1).alias("offer_share"),
        percent("c_originated", "originated", 1).alias("orig_share"),
        percent("c_usd", "credit_usd", 1).alias("usd_share"),
    )


# --- new versus returning borrowers ---------------------------------------------------


def new_user_share(cohort: DataFrame, dims: Sequence[str] = ("site", "month")) -> DataFrame:
    """First-time borrowers' share (1 dp) of originated count and USD per ``dims``."""
    is_new = borrower_kind("first_credit_flag") == "new"
    return (
        cohort.groupBy(*dims)
        .agg(
            _z(F.when(is_new, F.col("originated"))).cast("long").alias("new_originated"),
            _zd(F.when(is_new, F.col("credit_usd"))).alias("new_usd"),
            _z("originated").alias("_all_orig"),
            _zd("credit_usd").alias("_all_usd"),
        )
        .select(
            *dims,
            "new_originated",
            "new_usd",
            percent("new_originated", "_all_orig", 1).alias("new_count_share"),
            percent("new_usd", "_all_usd", 1).alias("new_usd_share"),
        )
    )


def new_vs_returning_split(funnel: DataFrame, dims: Sequence[str] = ("site", "month")) -> DataFrame:
    """Originations of new and returning borrowers, each as a share (1 dp) of the two, per ``dims``."""
    kind = borrower_kind("user_status")
    g = funnel.groupBy(*dims).agg(
        _z(F.when(kind == "new", F.col("originated"))).cast("long").alias("new_originated"),
        _z(F.when(kind == "returning", F.col("originated"))).cast("long").alias("returning_originated"),
    )
    both = F.col("new_originated") + F.col("returning_originated")
    return g.select(
        *dims,
        "new_originated",
        "returning_originated",
        percent("new_originated", both, 1).alias("new_share"),
        percent("returning_originated", both, 1).alias("returning_share"),
    )


def _lift(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    kind = borrower_kind("first_credit_flag")
    aggs = [
        _z("offered").cast("long").alias("offered"),
        _z(F.when(kind == "new", F.col("originated"))).cast("long").alias("new_orig"),
        _z(F.when(kind == "returning", F.col("originated"))).cast("long").alias("ret_orig"),
        _zd(F.when(kind == "new", F.col("credit_usd"))).alias("new_usd"),
        _zd(F.when(kind == "returning", F.col("credit_usd"))).alias("ret_usd"),
    ]
    g = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return _lift_ratios(g)


def _lift_ratios(g: DataFrame) -> DataFrame:
    new_cvr = ratio(F.col("new_orig") * 100, "offered", default=0)
    ret_cvr = ratio(F.col("ret_orig") * 100, "offered", default=0)
    g = g.withColumn("new_cvr", new_cvr).withColumn("ret_cvr", ret_cvr)
    lift = F.try_divide(F.col("new_cvr"), F.when(F.col("ret_cvr") != 0, F.col("ret_cvr")))
    return (
        g.withColumn("lift", lift)
        .withColumn("uplift", (F.col("lift") - 1) * 100)
        .withColumn("new_ticket", ratio("new_usd", "new_orig", default=0))
        .withColumn("ret_ticket", ratio("ret_usd", "ret_orig", default=0))
        .withColumn("new_mix", ratio(F.col("new_orig") * 100, F.col("new_orig") + F.col("ret_orig"), default=None))
    )


_LIFT_COLS = [
    "offered", "new_orig", "ret_orig", "new_usd", "ret_usd", "new_cvr", "ret_cvr", "lift", "uplift",
    "new_ticket", "ret_ticket", "new_mix",
]


def new_vs_returning_lift(cohort: DataFrame, dims: Sequence[str] = ("site",)) -> DataFrame:
    """New versus returning CVR over all offered sellers per ``dims``, with lift, uplift, tickets and mix."""
    return _lift(cohort, dims).select(*dims, *_LIFT_COLS)


def lift_by_product(cohort: DataFrame) -> DataFrame:
    """The lift measures per product, plus an 'ALL' row over the whole mart."""
    per = _lift(cohort, ["product"]).select("product", *_LIFT_COLS)
    total = _lift(cohort, []).select(F.lit("ALL").alias("product"), *_LIFT_COLS)
    return per.unionByName(total)


def lift_trend(cohort: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """New and returning CVR (2 dp) over all offered, per month; those of ``months`` are listed even without rows."""
    kind = borrower_kind("first_credit_flag")
    g = cohort.groupBy("month").agg(
        _z("offered").cast("long").alias("offered"),
        _z(F.when(kind == "new", F.col("originated"))).alias("_new"),
        _z(F.when(kind == "returning", F.col("originated"))).alias("_ret"),
    )
    if months is not None:
        g = months.join(g, "month", "left").na.fill(0)
    return g.select(
        "month",
        "offered",
        percent("_new", "offered", 2, default=0).alias("new_cvr"),
        percent("_ret", "offered", 2, default=0).alias("ret_cvr"),
    )


# --- filters and display ----------------------------------------------------------------


def dimension_values(cohort: DataFrame, cfg: RunConfig) -> DataFrame:
    """Filter values present in the cohort mart, one row per dimension and value, with display order."""

    def ordered(values: Sequence[str], c: Column) -> Column:
        pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
        return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))

    month = cohort.where(F.col("month").isNotNull()).select(
        F.lit("month").alias("dimension"), F.date_format("month", "yyyy-MM-dd").alias("value"),
        F.lit(0).alias("_grp"),
    )
    site = cohort.where(F.col("site").isNotNull()).select(
        F.lit("site").alias("dimension"), F.col("site").alias("value"), ordered(cfg.sites, F.col("site")).alias("_grp")
    )
    product = cohort.where(F.col("product").isNotNull()).select(
        F.lit("product").alias("dimension"), F.col("product").alias("value"),
        ordered(cfg.products, F.col("product")).alias("_grp"),
    )
    segment = cohort.where(F.col("segment").isNotNull() & (F.trim("segment") != "")).select(
        F.lit("segment").alias("dimension"), F.col("segment").alias("value"), F.lit(0).alias("_grp")
    )
    values = month.unionByName(site).unionByName(product).unionByName(segment).distinct()
    w = Window.partitionBy("dimension").orderBy("_grp", "value")
    return values.select("dimension", "value", F.row_number().over(w).cast("int").alias("ord"))


def _grouped(c: Column, decimals: int = 0) -> Column:
    """Number with dot thousands grouping (and comma decimals), rounded half away from zero first."""
    s = F.format_number(F.round(c.cast("double"), decimals), decimals)
    return F.translate(s, ",.", ".,")


def _abbrev(c: Column) -> Column:
    """1.5M / 12.3K from a thousand on, otherwise the grouped integer; the unit fits the rounded number."""
    x = c.cast("double")
    return (
        F.when(F.round(x / 1e3, 1) >= 1e3, F.concat(F.format_number(F.round(x / 1e6, 1), 1), F.lit("M")))
        .when(F.round(x) >= 1e3, F.concat(F.format_number(F.round(x / 1e3, 1), 1), F.lit("K")))
        .otherwise(_grouped(x))
    )


def _or_dash(text: Column, c: Column) -> Column:
    return F.when(c.isNull(), F.lit("—")).otherwise(text)


def format_report(kpis: DataFrame) -> DataFrame:
    """Display text for KPI rows: abbreviated counts, dot-grouped counts, currency, percentages, dash for NULL."""
    return kpis.select(
        "site",
        F.date_format("month", "yyyy-MM-dd").alias("month"),
        F.concat_ws(" ", month_name("month"), F.year("month").cast("string")).alias("month_label"),
        "product",
        _or_dash(_abbrev(F.col("offered")), F.col("offered")).alias("offered"),
        _or_dash(_grouped(F.col("originated")), F.col("originated")).alias("originated"),
        _or_dash(F.concat(F.lit("$"), _grouped(F.col("credit_usd"))), F.col("credit_usd")).alias("credit_usd"),
        _or_dash(F.concat(F.format_number(F.col("cvr"), 2), F.lit("%")), F.col("cvr")).alias("cvr"),
        _or_dash(F.concat(F.lit("$"), _grouped(F.col("ticket"))), F.col("ticket")).alias("ticket"),
    )


# --- reports by name, from published or live marts --------------------------------------------

# Which marts each report reads, and how it is computed from them.
REPORTS = {
    "offer_conversion_summary": (("funnel_monthly",), lambda m, cfg: offer_conversion_summary(m["funnel_monthly"])),
    "kpi_summary": (("funnel_cohort",), lambda m, cfg: kpi_summary(m["funnel_cohort"])),
    "summary_by_product_and_site": (("funnel_monthly",), lambda m, cfg: summary_by_product_and_site(m["funnel_monthly"])),
    "funnel_steps": (("funnel_monthly", "reach_monthly"), lambda m, cfg: funnel_steps(m["funnel_monthly"], m["reach_monthly"])),
    "cohort_funnel_steps": (("funnel_cohort",), lambda m, cfg: cohort_funnel_steps(m["funnel_cohort"])),
    "detailed_funnel_steps": (("funnel_cohort",), lambda m, cfg: detailed_funnel_steps(m["funnel_cohort"])),
    "step_conversion": (("funnel_cohort",), lambda m, cfg: step_conversion(cohort_funnel_steps(m["funnel_cohort"]))),
    "biggest_drop": (("funnel_cohort",), lambda m, cfg: biggest_drop(cohort_funnel_steps(m["funnel_cohort"]))),
    "leaders": (("funnel_cohort",), lambda m, cfg: leaders(m["funnel_cohort"], cfg)),
    "monthly_trend": (("funnel_cohort",), lambda m, cfg: monthly_trend(m["funnel_cohort"], cfg)),
    "monthly_summary": (("funnel_cohort",), lambda m, cfg: monthly_summary(m["funnel_cohort"])),
    "cvr_by_segment": (("funnel_cohort",), lambda m, cfg: cvr_by_segment(m["funnel_cohort"])),
    "cohort_filter_report": (
        ("funnel_cohort", "portfolio_monthly"),
        lambda m, cfg: cohort_filter_report(m["funnel_cohort"], m["portfolio_monthly"]),
    ),
    "monthly_filter_report": (
        ("funnel_monthly", "reach_monthly"),
        lambda m, cfg: monthly_filter_report(m["funnel_monthly"], m["reach_monthly"]),
    ),
    "monthly_breakdown": (("funnel_cohort",), lambda m, cfg: monthly_breakdown(m["funnel_cohort"], cfg)),
    "site_comparison": (("funnel_cohort",), lambda m, cfg: site_comparison(m["funnel_cohort"], cfg)),
    "product_mix": (("funnel_cohort",), lambda m, cfg: product_mix(m["funnel_cohort"])),
    "site_product_detail": (
        ("funnel_monthly", "reach_monthly"),
        lambda m, cfg: site_product_detail(m["funnel_monthly"], m["reach_monthly"]),
    ),
    "penetration": (
        ("funnel_cohort", "portfolio_monthly"),
        lambda m, cfg: penetration(m["funnel_cohort"], m["portfolio_monthly"]),
    ),
    "new_user_share": (("funnel_cohort",), lambda m, cfg: new_user_share(m["funnel_cohort"])),
    "new_vs_returning_split": (("funnel_monthly",), lambda m, cfg: new_vs_returning_split(m["funnel_monthly"])),
    "new_vs_returning_lift": (("funnel_cohort",), lambda m, cfg: new_vs_returning_lift(m["funnel_cohort"])),
    "lift_by_product": (("funnel_cohort",), lambda m, cfg: lift_by_product(m["funnel_cohort"])),
    "lift_trend": (("funnel_cohort",), lambda m, cfg: lift_trend(m["funnel_cohort"])),
    "dimension_values": (("funnel_cohort",), lambda m, cfg: dimension_values(m["funnel_cohort"], cfg)),
    "format_report": (("funnel_cohort",), lambda m, cfg: format_report(kpi_summary(m["funnel_cohort"]))),
}


#: Filters that a report leaves aside: reports by month always show all months.
UNFILTERED = {name: ("month",) for name in ("monthly_trend", "monthly_summary", "monthly_breakdown", "cvr_by_segment", "lift_trend")}
UNFILTERED["dimension_values"] = FILTERS


def report(name: str, marts: Mapping[str, DataFrame], cfg: RunConfig, **filters) -> DataFrame:
    """Compute one report by name from mart DataFrames (live plans or published tables).

    ``filters`` (see ``FILTERS``) narrow the marts first, apart from those in ``UNFILTERED``.
    """
    needs, build = REPORTS[name]
    missing = [m for m in needs if m not in marts]
    if missing:
        raise KeyError(f"{name} needs marts {missing}")
    used = {k: v for k, v in filters.items() if k not in UNFILTERED.get(name, ())}
    if name == "summary_by_product_and_site":
        site = used.pop("site", None)
        return summary_by_product_and_site(slice_mart(marts["funnel_monthly"], **used), site)
    if name == "lift_trend":
        return lift_trend(slice_mart(marts["funnel_cohort"], **used), marts["funnel_cohort"].select("month").distinct())
    return build({m: slice_mart(marts[m], **used) for m in needs}, cfg)
