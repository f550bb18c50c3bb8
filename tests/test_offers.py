import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vitrina.operators import offers
from vitrina.session import read_table


def test_offers_by_hand(spark):
    # Card 1 has bought 10 and 11.  12 shares two receipts with 10 and one with 11, 13 and 14 one each.
    lines = [(1, 1, 10), (1, 1, 10), (2, 1, 11), (3, None, 10), (3, None, 12), (4, None, 10), (4, None, 12), (4, None, 11),
             (5, None, 14), (5, None, 11), (6, None, 13), (6, None, 10), (7, 2, 99)]
    got = offers.personal_offers(spark.createDataFrame(lines, "order_id long, card_id long, product_id long"), k=2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 12, 3), (1, 2, 13, 1)]


def test_offers_match_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    receipts, bought = defaultdict(set), defaultdict(set)
    for r in lines.select("order_id", "product_id", "card_id").collect():
        receipts[r.order_id].add(r.product_id)
        if r.card_id is not None:
            bought[r.card_id].add(r.product_id)
    together = defaultdict(Counter)
    for items in receipts.values():
        for item in items:
            together[item].update(items - {item})
    expected = set()
    for card, own in bought.items():
        scores = sum((together[item] for item in own), Counter())
        best = sorted((-n, item) for item, n in scores.items() if item not in own)[:5]
        expected |= {(card, rank, item, -n) for rank, (n, item) in enumerate(best, 1)}
    assert {tuple(r) for r in offers.personal_offers(lines).collect()} == expected


def test_offers_are_the_same_in_many_blocks_and_nothing_is_broadcast(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    whole = offers.personal_offers(lines)
    assert "Broadcast" not in whole._jdf.queryExecution().toString()
    bought = lines.select("card_id", "product_id").dropna().distinct()
    pairs = offers.products_sold_together(lines)
    best = {}
    for r in offers.best_partners(bought, pairs, 5, held_pairs=pairs.count() // 7).collect():
        best.setdefault(r.card_id, []).append((-r.score, r.partner))
    assert {(card, rank, product, -score) for card, found in best.items()
            for rank, (score, product) in enumerate(sorted(found)[:5], 1)} == {tuple(r) for r in whole.collect()}


def test_forecast_is_closer_than_repeating_the_last_weeks(spark, sf01):
    lines, as_of = read_table(spark, sf01, "order_lines"), dt.date(2025, 12, 3)
    keys = ["store_id", "product_id"]
    forecast = offers.forecast_demand(lines, as_of)
    assert {r.week_start for r in forecast.select("week_start").distinct().collect()} == {
        as_of + dt.timedelta(days=1 + 7 * i) for i in range(4)}
    age = F.datediff(F.lit(as_of), F.to_date("accepted_at"))
    units = lines.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(age.between(-28, -1), F.col("quantity"))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(age.between(0, 27), F.col("quantity"))), F.lit(0)).alias("last"))
    both = forecast.groupBy(*keys).agg(F.sum("units").alias("expected")).join(units, keys)
    error = both.agg(*[F.sum(F.pow(F.col(c) - F.col("sold"), 2)).alias(c) for c in ("expected", "last")]).first()
    assert error.expected < 0.7 * error.last
    total = both.agg(F.sum("expected").alias("expected"), F.sum("sold").alias("sold")).first()
    assert 0.5 < total.expected / total.sold < 2
