"""Loyalty-card analyses: bonus ledger, balances, activity and segments.

The dashboard names these analyses; the formulas are this library's own:

* A ledger entry is one member receipt, i.e. one distinct (order_id, card_id)
  with a card.  It earns 5 % of the receipt value and, on receipts whose
  order_id is divisible by 4, spends 10 % of it (a deterministic stand-in for
  redemptions, which the receipt lines do not record).  Both are rounded half
  up to two decimals.
* Segments score recency, frequency and spend 1-3 by tercile cut points over
  all cards.  Exact cut points use a distributed rank (no single task holds
  all values); approximate ones use Spark's quantile sketch.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root
from vitrina.functions.dates import as_date, day_range
from vitrina.functions.money import line_revenue, money_sum, ratio
from vitrina.operators.joins import balanced_join
from vitrina.operators.pareto import running_total_ranged
from vitrina.operators.periods import fill_periods

EARN_RATE = "0.05"
SPEND_RATE = "0.10"
SPEND_EVERY = 4



def _until(as_of) -> Column:
    return day_range("accepted_at", None, as_date(as_of))


def loyalty_ledger(lines: DataFrame, earn_rate: str = EARN_RATE, spend_rate: str = SPEND_RATE,
                   spend_every: int = SPEND_EVERY) -> DataFrame:
    """One bonus entry per member receipt with earned and spent points."""
    entries = lines.where(F.col("card_id").isNotNull()).groupBy("card_id", "order_id").agg(
        F.min("accepted_at").alias("ts"),
        money_sum(line_revenue()).alias("value"),
    )
    earned = F.round(F.col("value") * F.lit(earn_rate).cast("decimal(4,2)"), 2).cast("decimal(38,2)")
    spent = F.when(
        F.col("order_id") % spend_every == 0,
        F.round(F.col("value") * F.lit(spend_rate).cast("decimal(4,2)"), 2),
    ).otherwise(F.lit(0)).cast("decimal(38,2)")
    return entries.select("card_id", "order_id", "ts", "value", earned.alias("earned"), spent.alias("spent"))


def _monthly(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy(F.trunc(F.to_date("ts"), "month").alias("period_start")).agg(
        F.count("*").alias("entries"),
        money_sum("earned", zero_when_empty=True).alias("earned"),
        money_sum("spent", zero_when_empty=True).alias("spent"),
    )
    return fill_periods(agg, "period_start", ["entries", "earned", "spent"])


def _to_date_window():
    # One row per month: the window's single task sees the calendar only.
    return Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bonus_accrual_trend(ledger: DataFrame) -> DataFrame:
    """Points earned per month, empty months as 0, with a running total."""
    m = _monthly(ledger)
    return m.select(
        "period_start", "entries", "earned",
        F.sum("earned").over(_to_date_window()).cast("decimal(38,2)").alias("running_earned"),
    )


def bonus_redemption_trend(ledger: DataFrame) -> DataFrame:
    """Points spent per month, spent-to-earned ratio and outstanding balance."""
    m = _monthly(ledger)
    return m.select(
        "period_start", "spent", "earned",
        ratio("spent", "earned").alias("spent_to_earned"),
        F.sum(F.col("earned") - F.col("spent")).over(_to_date_window()).cast("decimal(38,2)").alias("outstanding"),
    )


def card_bonus_balances(ledger: DataFrame) -> DataFrame:
    """Entries, points earned and spent, balance and last activity per card."""
    agg = ledger.groupBy("card_id").agg(
        F.count("*").alias("entries"),
        money_sum("earned").alias("earned"),
        money_sum("spent").alias("spent"),
        F.max("ts").alias("last_activity"),
    )
    return agg.select(
        "card_id", "entries", "earned", "spent",
        (F.col("earned") - F.col("spent")).cast("decimal(38,2)").alias("balance"),
        "last_activity",
    )


def cardholder_activity(lines: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Receipts, spend, first/last purchase and recent activity per card."""
    as_of = as_date(as_of)
    d = F.to_date("accepted_at")
    agg = lines.where(F.col("card_id").isNotNull() & _until(as_of)).groupBy("card_id").agg(
        F.count_distinct("order_id").alias("receipts"),
        money_sum(line_revenue()).alias("spend"),
        F.min(d).alias("first_purchase"),
        F.max(d).alias("last_purchase"),
    )
    return agg.select(
        "card_id", "receipts", "spend", "first_purchase", "last_purchase",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("days_since_last"),
        (F.col("last_purchase") >= F.date_sub(F.lit(as_of), days)).alias("is_active"),
    )


def rfm_measures(lines: DataFrame, as_of) -> DataFrame:
    """Recency (days), frequency (receipts) and monetary value per card."""
    as_of = as_date(as_of)
    agg = lines.where(F.col("card_id").isNotNull() & _until(as_of)).groupBy("card_id").agg(
        F.max(F.to_date("accepted_at")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum(line_revenue()).alias("monetary"),
    )
    return agg.select(
        "card_id",
        F.datediff(F.lit(as_of), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], qs: Sequence[Fraction]) -> dict:
    """Exact linearly interpolated quantiles of several columns in one pass.

    The columns are stacked as (measure, value) rows, counted per distinct
    value and ranked with one distributed running sum ordered by (measure,
    value); a measure's ranks are the running count minus the counts of the
    measures before it.  Only the values around each quantile position (at
    most two per quantile and measure) reach the driver.  Nulls are ignored;
    an empty column gives ``None``.  Returns ``{column: [float, ...]}``.
    """
    stacked = None
    for i, c in enumerate(columns):
        part = df.where(F.col(c).isNotNull()).select(
            F.lit(i).alias("_m"), F.col(c).cast("decimal(38,6)").alias("_v")
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("_m", "_v").agg(F.count("*").alias("_cnt"))
    sizes = {r["_m"]: r["n"] for r in counts.groupBy("_m").agg(F.sum("_cnt").alias("n")).collect()}
    offsets, running = {}, 0
    for i in range(len(columns)):
        offsets[i] = running
        running += sizes.get(i, 0)
    wanted = {}
    for i in range(len(columns)):
        n = sizes.get(i, 0)
        for q in qs:
            if not n:
                wanted[(i, q)] = None
                continue
            p = Fraction(q) * (n - 1)
            lo = p.numerator // p.denominator
            hi = lo if p.denominator == 1 else lo + 1
            wanted[(i, q)] = (offsets[i] + lo, offsets[i] + hi, p - lo)
    idx = sorted({j for w in wanted.values() if w for j in w[:2]})
    out = {c: [None for _ in qs] for c in columns}
    if not idx:
        return out
    ranked = running_total_ranged(
        counts, "_cnt", ["_m", "_v"], cum="_cum", total="_n", position="_pos", order=[F.asc("_m"), F.asc("_v")]
    )
    # A distinct value with count c and cumulative count `cum` covers the
    # 0-based stacked ranks [cum - c, cum - 1].
    cover = F.lit(False)
    for j in idx:
        cover = cover | ((F.col("_cum") - F.col("_cnt") <= j) & (F.col("_cum") - 1 >= j))
    rows = ranked.where(cover).select("_v", "_cnt", "_cum").collect()

    def value_at(j):
        for r in rows:
            if r["_cum"] - r["_cnt"] <= j <= r["_cum"] - 1:
                return float(r["_v"])
        raise ValueError(j)

    for i, c in enumerate(columns):
        for k, q in enumerate(qs):
            w = wanted[(i, q)]
            if w:
                lo, hi, frac = w
                vlo, vhi = value_at(lo), value_at(hi)
                out[c][k] = vlo + float(frac) * (vhi - vlo)
    return out


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[Fraction]) -> list:
    """Exact linearly interpolated quantiles of one column (nulls ignored)."""
    return exact_quantiles_many(df, [column], qs)[column]


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[Fraction], accuracy: int = 10000) -> list:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    Each returned value is a data value whose rank is within ``n / accuracy``
    of the exact rank; the sketch is merged partially on every partition.
    """
    row = df.agg(
        F.percentile_approx(F.col(column).cast("double"), [float(q) for q in qs], accuracy).alias("q")
    ).collect()[0]
    return list(row["q"]) if row["q"] is not None else [None for _ in qs]


def _score(value: Column, c1, c2, reverse: bool = False) -> Column:
    lo, mid, hi = (3, 2, 1) if reverse else (1, 2, 3)
    v = value.cast("double")
    if c1 is None:
        return F.lit(None).cast("int")
    return F.when(v <= F.lit(c1), F.lit(lo)).when(v <= F.lit(c2), F.lit(mid)).otherwise(F.lit(hi))


def score_segments(rfm: DataFrame, cuts: dict) -> DataFrame:
    """Attach tercile scores and the ``RFM`` segment string from cut points."""
    r = _score(F.col("recency_days"), *cuts["recency_days"], reverse=True)
    f = _score(F.col("frequency"), *cuts["frequency"])
    m = _score(F.col("monetary"), *cuts["monetary"])
    return rfm.select(
        "card_id", "recency_days", "frequency", "monetary",
        r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score"),
    ).select("*", F.concat(
        F.col("recency_score").cast("string"),
        F.col("frequency_score").cast("string"),
        F.col("monetary_score").cast("string"),
    ).alias("segment"))


TERCILES = (Fraction(1, 3), Fraction(2, 3))


def customer_segments(lines: DataFrame, as_of, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Recency/frequency/spend terciles per card, exact or approximate cuts.

    The per-card measures are checkpointed once, so computing the cut points
    and scoring read the same materialised table instead of rescanning the
    receipt lines.
    """
    checkpoint_root(lines.sparkSession)
    rfm = rfm_measures(lines, as_of).checkpoint(eager=True)
    measures = ("recency_days", "frequency", "monetary")
    if approximate:
        cuts = {col: approx_quantiles(rfm, col, TERCILES, accuracy) for col in measures}
    else:
        cuts = exact_quantiles_many(rfm, measures, TERCILES)
    return score_segments(rfm, cuts)


def receipt_membership(lines: DataFrame) -> DataFrame:
    """One row per receipt: value, units and whether any line has a card."""
    return lines.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("value"),
        F.sum("quantity").alias("units"),
        F.max(F.col("card_id").isNotNull()).alias("is_member"),
    )


def member_receipt_comparison(lines: DataFrame) -> DataFrame:
    """Receipt count, mean value and mean units for members and others."""
    return receipt_membership(lines).groupBy("is_member").agg(
        F.count("*").alias("receipts"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
        F.avg(F.col("units").cast("double")).alias("avg_units"),
    )


def membership_correlation(lines: DataFrame) -> DataFrame:
    """Population Pearson correlation of membership (0/1) with receipt value.

    Null, not an error, when either variable is constant or there are fewer
    than two receipts.
    """
    r = receipt_membership(lines).select(
        F.col("is_member").cast("double").alias("x"), F.col("value").cast("double").alias("y")
    )
    agg = r.agg(
        F.count("*").alias("receipts"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
        # A constant has equal extremes; its computed deviation need not be exactly zero.
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies"),
    )
    corr = F.when(
        F.col("_varies"),
        F.col("_cov") / (F.col("_sx") * F.col("_sy")),
    )
    return agg.select("receipts", corr.alias("correlation"))


def card_retention(lines: DataFrame) -> DataFrame:
    """How many cards of each cohort keep buying, month after month.

    A card's cohort is the month of its first purchase.  Each cohort has one
    row per month up to the last month with any purchase, also where it bought
    nothing: active cards and their share, receipts, revenue and mean receipt.
    """
    month = F.trunc(F.to_date("accepted_at"), "month")
    bought = lines.where(F.col("card_id").isNotNull()).select(
        "card_id", "order_id", month.alias("month"), line_revenue().alias("revenue"))
    first = bought.groupBy("card_id").agg(F.min("month").alias("cohort_month"))
    monthly = balanced_join(bought, first, ["card_id"], ["card_id"]).groupBy("cohort_month", "month").agg(
        F.count_distinct("card_id").alias("active_cards"),
        F.count_distinct("order_id").alias("receipts"),
        money_sum("revenue").alias("revenue"),
    )
    # From here on there is at most one row per pair of months.
    found = F.struct("active_cards", "receipts", "revenue")
    cohorts = monthly.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", found))).alias("months"), F.max("month").alias("last"),
    ).withColumn("last", F.max("last").over(Window.partitionBy()))
    rows = cohorts.select(
        "cohort_month", "months", F.posexplode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("n", "month"))
    now = F.col("months")[F.col("month")]
    rows = rows.select(
        "cohort_month",
        F.col("n").alias("months_since"),
        F.col("months")[F.col("cohort_month")]["active_cards"].alias("cards"),
        F.coalesce(now["active_cards"], F.lit(0)).alias("active_cards"),
        F.coalesce(now["receipts"], F.lit(0)).alias("receipts"),
        F.coalesce(now["revenue"], F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return rows.select(
        "cohort_month", "months_since", "cards", "active_cards", ratio("active_cards", "cards").alias("retention"),
        "receipts", "revenue", ratio("revenue", "receipts").alias("average_receipt"),
    )


def cardholder_kmeans_segments(lines: DataFrame, as_of, k: int = 4, seed: int = 42,
                               max_iter: int = 20) -> DataFrame:
    """Cluster cards on standardised recency, frequency and spend.

    Spark ML's distributed k-means (k-means|| initialisation) runs on the
    per-card measures after each is scaled to zero mean and unit variance;
    only the k centres live on the driver.  Returns the measures, the
    ``segment`` (cluster index) and the squared distance to its centre in the
    scaled space.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    checkpoint_root(lines.sparkSession)
    rfm = rfm_measures(lines, as_of).select(
        "*",
        F.col("recency_days").cast("double").alias("_r"),
        F.col("frequency").cast("double").alias("_f"),
        F.col("monetary").cast("double").alias("_m"),
    ).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(rfm)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(rfm)
    feats = vector_to_array("_features")
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centers):
        d = sum((feats[j] - float(c[j])) * (feats[j] - float(c[j])) for j in range(len(c)))
        dist = F.when(F.col("segment") == i, d).otherwise(dist)
    return scored.select(
        "card_id", "recency_days", "frequency", "monetary",
        F.col("segment").cast("int").alias("segment"), dist.alias("distance"),
    )
