"""Personal offers from what sells together, and the demand to order for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.dates import as_date, day_range
from vitrina.session import checkpoint_root

HELD_PAIRS = 1 << 22  # pairs of products that a task has at hand at once


def products_sold_together(lines: DataFrame) -> DataFrame:
    """One row per ``product_id`` and ``partner``, a product on a receipt with
    it, itself included, with the number of such ``receipts``.

    A receipt gives a row for each pair of its products before they are
    counted map-side.  That depends on how much people buy at a time, not on
    how many receipts there are.
    """
    receipts = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).groupBy("order_id").agg(
        F.collect_set("product_id").alias("items"))
    pairs = receipts.select(F.explode("items").alias("product_id"), "items").select(
        "product_id", F.explode("items").alias("partner"))
    return pairs.groupBy("product_id", "partner").agg(F.count("*").alias("receipts"))


class Partners:
    """Pairs of products, from which the scores for whole sets of products are added up.

    ``partners`` and ``receipts`` have ``sizes`` entries for each of the ``products``.
    """

    def __init__(self, products: np.ndarray, sizes: np.ndarray, partners: np.ndarray, receipts: np.ndarray):
        order = np.argsort(products)
        self.products, self.sizes, self.starts = products[order], sizes[order], (np.cumsum(sizes) - sizes)[order]
        self.partners, self.places = np.unique(partners, return_inverse=True)
        self.receipts = receipts.astype(float)

    def best(self, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` partners outside ``own`` with the highest scores, and these scores."""
        rows = places_in(self.products, own)
        sizes = self.sizes[rows]
        pairs = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes)
        scores = np.bincount(self.places[pairs], self.receipts[pairs], len(self.partners))
        scores[places_in(self.partners, own)] = 0
        found = np.flatnonzero(scores)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((found, -scores[found]))][:k]
        return self.partners[found], scores[found].astype(np.int64)


def places_in(ids: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the sorted ``ids`` have those of ``own`` that are among them."""
    places = np.searchsorted(ids, own)
    places, own = places[places < len(ids)], own[places < len(ids)]
    return places[ids[places] == own]


def best_partners(bought: DataFrame, pairs: DataFrame, k: int, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """``card_id``, ``partner`` and ``score``: among them are the ``k`` best offers for each card.

    Partners are dealt into blocks of about ``held_pairs`` pairs and cards into
    as many groups as give every core work.  A task adds up the scores of one
    group of cards in one block, so it holds the pairs of that block and
    passes on ``k`` rows for each card.
    """
    spark = bought.sparkSession
    checkpoint_root(spark)
    pairs = pairs.checkpoint()
    blocks = -(-pairs.count() // held_pairs) or 1
    groups = -(-2 * spark.sparkContext.defaultParallelism // blocks)

    def dealt(rows: DataFrame, card, product, ids: str, receipts) -> DataFrame:
        part = (F.col("group") * blocks + F.col("block")).cast("int").alias("part")
        return rows.select(part, card.cast("long").alias("card_id"), product.cast("long").alias("product_id"),
                           F.col(ids).cast("array<long>").alias("ids"), receipts.cast("array<long>").alias("receipts"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    nothing = F.lit(None)
    products = pairs.groupBy(F.pmod(F.xxhash64("partner"), F.lit(blocks)).alias("block"), "product_id").agg(
        F.collect_list(F.struct("partner", "receipts")).alias("with")).select("*", every(groups).alias("group"))
    cards = bought.groupBy("card_id").agg(F.collect_list("product_id").alias("own")).select(
        "*", F.pmod(F.xxhash64("card_id"), F.lit(groups)).alias("group"), every(blocks).alias("block"))
    parts = dealt(products, nothing, F.col("product_id"), "with.partner", F.col("with.receipts")).union(
        dealt(cards, F.col("card_id"), nothing, "own", nothing))

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, partners = [], None
        for table in tables:
            # The products come first, then the cards.
            n = table.column("card_id").null_count
            if n:
                products, ids, receipts = (table.column(c).slice(0, n) for c in ("product_id", "ids", "receipts"))
                held.append([c.to_numpy() for c in (products, ids.value_lengths(), ids.flatten(), receipts.flatten())])
            if n == table.num_rows or not (partners or held):
                continue
            if not partners:
                partners, held = Partners(*map(np.concatenate, zip(*held))), []
            cards, own = table.column("card_id").slice(n), table.column("ids").slice(n)
            found = [partners.best(products.values.to_numpy(), k) for products in own]
            yield pa.record_batch({
                "card_id": pa.array(np.repeat(cards.to_numpy(), [len(best) for best, _ in found])),
                "partner": pa.array(np.concatenate([best for best, _ in found])),
                "score": pa.array(np.concatenate([scores for _, scores in found]))})

    return parts.repartitionById(groups * blocks, "part").sortWithinPartitions(F.asc_nulls_first("card_id")).mapInArrow(
        score, "card_id long, partner long, score long")


def personal_offers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products per card that it never bought and that sell most
    often together with what it did buy.

    The score adds up, over the card's products, the receipts that hold both
    products.  Equal scores are ordered by the smaller ``product_id``.  Ids of
    cards and products are whole numbers.
    """
    bought = lines.select("card_id", "product_id").dropna().distinct()
    scores = best_partners(bought, products_sold_together(lines), k)
    best = Window.partitionBy("card_id").orderBy(F.desc("score"), "partner")
    return scores.withColumn("offer_rank", F.row_number().over(best)).where(
        F.col("offer_rank") <= k).select("card_id", "offer_rank", F.col("partner").alias("product_id"), "score")


def forecast_demand(lines: DataFrame, as_of, weeks: int = 4, decay: float = 0.97, prior_weeks: float = 13.0) -> DataFrame:
    """Expected ``units`` of each product in each store that has sold it, for
    each of the ``weeks`` after ``as_of``.

    Most products sell a few units a year in one store, too few to go by.  A
    store's own weekly sales are therefore averaged with what it should sell
    by its size, its share of the product's sales in all stores, which counts
    as much as ``prior_weeks`` weeks of its own.  Each week back counts
    ``decay`` times as much as the week after it.
    """
    as_of = as_date(as_of)
    age = F.floor(F.datediff(F.lit(as_of), F.to_date("accepted_at")) / 7)
    sold = lines.where(day_range("accepted_at", None, as_of)).groupBy("store_id", "product_id").agg(
        F.sum(F.col("quantity") * F.pow(F.lit(decay), age)).alias("own"), F.max(age).alias("age"))
    # Both windows run over one row per store and product.
    store, product = Window.partitionBy("store_id"), Window.partitionBy("product_id")
    sold = sold.withColumn("store_size", F.sum("own").over(store)).select(
        "store_id", "product_id", "own", (F.col("store_size") / F.sum("store_size").over(product)).alias("share"),
        F.sum("own").over(product).alias("everywhere"), F.max("age").over(product).alias("age"))
    seen = (1 - F.pow(F.lit(decay), F.col("age") + 1)) / (1 - decay)
    units = (F.col("own") + prior_weeks * F.col("everywhere") * F.col("share") / seen) / (seen + prior_weeks)
    week = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    return sold.select("store_id", "product_id", units.alias("units"), week.alias("week")).select(
        "store_id", "product_id", F.date_add(F.lit(as_of), F.col("week") * 7 + 1).alias("week_start"), "units")
