"""Restaurant loyalty study: spend, visits, favourite dishes, membership and points.

Purchases are one row per dish bought (identical rows are separate purchases); the menu gives
prices; members gives each member's join date. Answers that compare purchase dates with a
member's join date first reduce purchases to distinct (customer, day) pairs or per-day totals,
so a very active customer reaches the join as at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.operators.metrics import score_points
from bizlytics.operators.parts import parts_for
from bizlytics.operators.ranking import most_frequent, nearest_events, split_by_anchor, top_k
from bizlytics.operators.sequences import frequent_sequences
from bizlytics.sources.catalog import store_tables, table_counts
from bizlytics.sources.tables import read_tables

TABLES = ("purchases", "menu", "members")
NAMESPACE = "loyalty"


class Loyalty:
    def __init__(self, purchases: DataFrame, menu: DataFrame, members: DataFrame):
        self.purchases = purchases
        self.menu = menu
        self.members = members

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Loyalty":
        return cls(**read_tables(spark, data_dir, TABLES))

    # -- building blocks ------------------------------------------------------------------
    def priced(self) -> DataFrame:
        """Purchases with a known product, with its name and price (null and unknown ids dropped)."""
        return self.purchases.join(self.menu, "product_id")

    def _day_totals(self) -> DataFrame:
        """Priced purchases reduced to (customer, day, product): rows and amount."""
        return (self.priced().groupBy("customer_id", "order_date", "product_id")
                    .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("amount")))

    # -- answers --------------------------------------------------------------------------
    def total_spend(self) -> DataFrame:
        return (self.priced().groupBy("customer_id")
                    .agg(F.sum("price").cast("bigint").alias("total_price")))

    def visit_days(self) -> DataFrame:
        return (self.purchases.groupBy("customer_id")
                    .agg(F.count_distinct("order_date").alias("visit_days")))

    def first_item(self) -> DataFrame:
        # min over (day, product is null, product): the first day, then its lowest non-null id
        first = F.min(F.struct(F.col("order_date").alias("d"), F.col("product_id").isNull().alias("n"),
                               F.col("product_id").alias("p")))
        return (self.purchases.groupBy("customer_id").agg(first.alias("_f"))
                    .select("customer_id", F.col("_f.p").alias("product_id")))

    def top_id_purchases(self) -> DataFrame:
        """Purchases per customer of the highest product id sold, whatever its sales.

        This is what the study's statement computes for its 'most purchased item' question.
        Null ids are ignored: sorted descending with nulls first, as some databases do, a single
        null id would make the statement select nothing. Ids missing from the menu count.
        """
        top = self.purchases.select(F.max("product_id")).scalar()
        return (self.purchases.filter(F.col("product_id") == top)
                    .groupBy("customer_id").agg(F.count("product_id").alias("purchases")))

    def top_item_purchases(self) -> DataFrame:
        """Purchases per customer of the most bought menu item (ties to the lowest id)."""
        counts = self.purchases.join(self.menu.select("product_id"), "product_id").groupBy("product_id").count()
        top = top_k(counts, [F.col("count").desc(), F.col("product_id").asc()], 1).select("product_id").scalar()
        return (self.purchases.filter(F.col("product_id") == top)
                    .groupBy("customer_id", "product_id")
                    .agg(F.count(F.lit(1)).alias("purchases")))

    def favourite_id(self) -> DataFrame:
        return most_frequent(self.purchases.filter(F.col("product_id").isNotNull()),
                             ["customer_id"], "product_id", "cnt")

    def favourite_name(self) -> DataFrame:
        return most_frequent(self.priced(), ["customer_id"], "product_name", "cnt")

    def _around_join(self, direction: str) -> DataFrame:
        events = self.purchases.select("customer_id", "order_date", "product_id")
        hits = nearest_events(events, self.members, "customer_id", "order_date", "join_date",
                              direction=direction, inclusive=False)
        return hits.join(self.menu, "product_id")

    def first_after_join(self) -> DataFrame:
        return self._around_join("forward").select("customer_id", "product_id", "product_name")

    def last_before_join(self) -> DataFrame:
        return self._around_join("backward").select("customer_id", "product_id", "product_name")

    def last_before_join_dated(self) -> DataFrame:
        return self._around_join("backward").select("customer_id", "product_id", "product_name",
                                                    "order_date", "join_date")

    def pre_join_totals(self) -> DataFrame:
        days = (self.priced().groupBy("customer_id", "order_date")
                    .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("amount")))
        s = split_by_anchor(days, self.members, "customer_id", "order_date", "join_date",
                            {"items": F.col("items"), "amount": F.col("amount")}, unanchored="drop")
        return (s.filter(F.col("items_before") > 0)
                 .select("customer_id", F.col("items_before").cast("bigint").alias("total_items"),
                         F.col("amount_before").cast("bigint").alias("amount_spent")))

    def points(self, doubled_product: int = 1, rate: int = 10) -> DataFrame:
        return score_points(self.priced(), ["customer_id"], "price", [(F.col("product_id") == doubled_product, 2 * rate)], rate, "total_points")

    def member_points(self, doubled_product: int = 3, rate: int = 10) -> DataFrame:
        """Points before and after joining, with the doubled product and no end date as given."""
        mult = F.when(F.col("product_id") == doubled_product, 2 * rate).otherwise(rate)
        s = split_by_anchor(self._day_totals(), self.members, "customer_id", "order_date", "join_date",
                            {"items": F.col("items"), "ruled": F.col("amount") * mult,
                             "doubled": F.col("amount") * 2 * rate}, unanchored="before")
        return (s.filter(F.col("items_before") > 0)
                 .select("customer_id",
                         F.col("ruled_before").cast("bigint").alias("before_member_points"),
                         F.coalesce(F.col("doubled_after"), F.lit(0)).cast("bigint").alias("after_member_points"))
                   .withColumn("total_points", (F.col("before_member_points") + F.col("after_member_points")).cast("bigint")))

    def member_points_fixed(self, cutoff: dt.date = dt.date(2021, 1, 31), promo_days: int = 7,
                            doubled_product: int = 1, rate: int = 10) -> DataFrame:
        """Members' points up to ``cutoff``: double on everything in the first week of membership."""
        d = (self._day_totals().filter(F.col("order_date") <= F.lit(cutoff))
                 .join(self.members, "customer_id"))
        in_promo = ((F.col("order_date") >= F.col("join_date"))
                    & (F.col("order_date") <= F.date_add(F.col("join_date"), promo_days - 1)))
        mult = (F.when(in_promo, 2 * rate).when(F.col("product_id") == doubled_product, 2 * rate)
                 .otherwise(rate))
        return (d.groupBy("customer_id")
                 .agg(F.sum(F.col("amount") * mult).cast("bigint").alias("total_points")))

    def dish_pairs(self) -> DataFrame:
        """Dishes bought on the same visit (customer and day): how often, and how much more than by chance.

        Visits with the same dishes are counted first, so pairs are formed once per different basket,
        which holds a dish at most once and is never larger than the menu. A dish paired with itself
        gives its own number of visits.
        """
        baskets = (self.priced().filter(F.col("product_name").isNotNull()).groupBy("customer_id", "order_date")
                       .agg(F.sort_array(F.collect_set("product_name")).alias("_dishes"))
                       .groupBy("_dishes").agg(F.count(F.lit(1)).alias("_n")))
        total = baskets.select(F.sum("_n")).scalar()
        firsts = baskets.select("_n", "_dishes", F.posexplode("_dishes").alias("_at", "dish_a"))
        both = (firsts.select("dish_a", "_n", F.explode(F.slice("_dishes", F.col("_at") + 1, F.size("_dishes"))).alias("dish_b"))
                      .groupBy("dish_a", "dish_b").agg(F.sum("_n").alias("visits")))
        own = both.filter(F.col("dish_a") == F.col("dish_b"))
        pairs = (both.filter(F.col("dish_a") != F.col("dish_b"))
                     .join(own.select("dish_a", F.col("visits").alias("_a")), "dish_a")
                     .join(own.select("dish_b", F.col("visits").alias("_b")), "dish_b"))
        visits = F.col("visits").cast("double")
        return pairs.select("dish_a", "dish_b", "visits", (visits / total).alias("support"),
                            (visits * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))

    def dish_sequences(self, min_support: float = 0.4) -> DataFrame:
        """Dishes that at least ``min_support`` of all customers buy in the same order, each on a later day."""
        named = self.priced().filter(F.col("product_name").isNotNull())
        found = frequent_sequences(named, "customer_id", "product_name", "order_date", min_support)
        return found.select(F.col("items").alias("dishes"), F.col("followers").alias("customers"), "support")

    def recommendations(self, places: int = 5) -> DataFrame:
        """For each customer, the ``places`` dishes they never bought that go best with those they did.

        A dish counts for each bought one by the share of that one's buyers who also bought it, so common dishes lead unless
        tastes differ. Dishes with equal sums follow by number of buyers, then by name.
        """
        # A customer's purchases stay in one part, so what each dish speaks for is added up where it is made.
        purchases = self.purchases.repartition(parts_for(self.purchases), "customer_id")
        named = purchases.join(F.broadcast(self.menu.filter(F.col("product_name").isNotNull())), "product_id")
        bought = named.select("customer_id", F.col("product_name").alias("bought")).distinct()
        # Customers with the same dishes are counted first; a basket is never larger than the menu.
        baskets = (bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("bought")).alias("_dishes"))
                         .groupBy("_dishes").agg(F.count(F.lit(1)).alias("_n")))
        both = (baskets.select("_n", "_dishes", F.explode("_dishes").alias("bought")).select("_n", "bought", F.explode("_dishes").alias("dish"))
                       .groupBy("bought", "dish").agg(F.sum("_n").alias("_n")))
        buyers = both.filter("bought = dish").select("bought", F.col("_n").alias("_buyers"))
        menu = self.menu.filter(F.col("product_name").isNotNull()).agg(F.collect_set("product_name")).scalar()
        shares = (buyers.select("bought", "_buyers", F.explode(menu).alias("dish")).join(both, ["bought", "dish"], "left")
                        .join(buyers.select(F.col("bought").alias("dish"), F.col("_buyers").alias("_own")), "dish", "left")
                        .groupBy("bought").agg(F.collect_list(F.struct(
                            "dish", (F.coalesce("_n", F.lit(0)) / F.col("_buyers")).alias("share"), F.coalesce("_own", F.lit(0)).alias("own"))).alias("_shares")))
        scores = (bought.join(F.broadcast(shares), "bought").select("customer_id", "bought", F.inline("_shares"))
                        .groupBy("customer_id", "dish").agg(F.sum("share").alias("_score"), F.max("own").alias("_own"), F.max(F.col("bought") == F.col("dish")).alias("_known"))
                        .filter(~F.col("_known")))
        # Sums of the same shares in another order differ in their last digits.
        best = Window.partitionBy("customer_id").orderBy(F.round("_score", 9).desc(), F.desc("_own"), "dish")
        return (scores.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= places)
                      .select("customer_id", "place", F.col("dish").alias("product_name")))

    def answers(self) -> dict[str, DataFrame]:
        return {
            "loyalty_total_spend": self.total_spend(),
            "loyalty_visit_days": self.visit_days(),
            "loyalty_first_item": self.first_item(),
            "loyalty_top_item_purchases": self.top_id_purchases(),
            "loyalty_top_item_purchases_fixed": self.top_item_purchases(),
            "loyalty_favourite_id": self.favourite_id(),
            "loyalty_favourite_name": self.favourite_name(),
            "loyalty_first_after_join": self.first_after_join(),
            "loyalty_last_before_join": self.last_before_join(),
            "loyalty_last_before_join_dated": self.last_before_join_dated(),
            "loyalty_pre_join_totals": self.pre_join_totals(),
            "loyalty_points": self.points(),
            "loyalty_member_points": self.member_points(),
            "loyalty_member_points_fixed": self.member_points_fixed(),
            "loyalty_dish_pairs": self.dish_pairs(),
            "loyalty_recommendations": self.recommendations(),
        }


# -- entry points: (spark, data_dir) -> DataFrame ----------------------------------------------
def load(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store the three loyalty tables, as read, in ``namespace``; one row count per table."""
    stored = store_tables(read_tables(spark, data_dir, TABLES), namespace)
    return table_counts(stored)


def from_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> Loyalty:
    return Loyalty(*(spark.table(f"`{namespace}`.`{t}`") for t in TABLES))


def total_spend(spark, data_dir):
    return Loyalty.read(spark, data_dir).total_spend()


def visit_days(spark, data_dir):
    return Loyalty.read(spark, data_dir).visit_days()


def first_item(spark, data_dir):
    return Loyalty.read(spark, data_dir).first_item()


def top_id_purchases(spark, data_dir):
    return Loyalty.read(spark, data_dir).top_id_purchases()


def top_item_purchases(spark, data_dir):
    return Loyalty.read(spark, data_dir).top_item_purchases()


def favourite_id(spark, data_dir):
    return Loyalty.read(spark, data_dir).favourite_id()


def favourite_name(spark, data_dir):
    return Loyalty.read(spark, data_dir).favourite_name()


def first_after_join(spark, data_dir):
    return Loyalty.read(spark, data_dir).first_after_join()


def last_before_join(spark, data_dir):
    return Loyalty.read(spark, data_dir).last_before_join()


def last_before_join_dated(spark, data_dir):
    return Loyalty.read(spark, data_dir).last_before_join_dated()


def pre_join_totals(spark, data_dir):
    return Loyalty.read(spark, data_dir).pre_join_totals()


def points(spark, data_dir):
    return Loyalty.read(spark, data_dir).points()


def member_points(spark, data_dir):
    return Loyalty.read(spark, data_dir).member_points()


def member_points_fixed(spark, data_dir):
    return Loyalty.read(spark, data_dir).member_points_fixed()


def dish_pairs(spark, data_dir):
    return Loyalty.read(spark, data_dir).dish_pairs()


def dish_sequences(spark, data_dir):
    return Loyalty.read(spark, data_dir).dish_sequences()


def recommendations(spark, data_dir):
    return Loyalty.read(spark, data_dir).recommendations()
