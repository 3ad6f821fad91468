"""Pizza delivery study: raw till and dispatch text, couriers, recipes and ingredients.

``customer_orders`` has one row per pizza (a *line*; identical lines are separate pizzas) with
raw exclusion and extra lists; ``runner_orders`` has one dispatch row per order with measures
written as text. Text is cleaned with built-in expressions only (``bizlytics.functions.text``).

Joins between lines and dispatch rows first reduce lines to one row per order (with a line
count), so the join moves orders, not pizzas. Per-line ingredient answers are computed once per
distinct (pizza, exclusions, extras) spec and joined back to the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.dates import anchored_period, seconds_between, weekday_name_padded
from bizlytics.functions.numbers import percent_truncated
from bizlytics.functions.text import (DISTANCE_UNITS, DURATION_UNITS, blank_to_null, id_list,
                                      is_present, parse_measure, parse_timestamp, raw_tokens)
from bizlytics.operators.intervals import peak_load
from bizlytics.operators.lists import (decode_list, explode_list, group_item_quantities, join_specs, recipe_items,
                                       render_quantities, spec_bill)
from bizlytics.operators.metrics import rate
from bizlytics.operators.parts import parts_for
from bizlytics.operators.ranking import keep_global_max, top_k
from bizlytics.sources.catalog import store_table, store_tables, table_counts
from bizlytics.sources.tables import read_table, read_tables

TABLES = ("customer_orders", "runner_orders", "runners", "pizza_recipes", "pizza_toppings")
NAMESPACE = "delivery"
SIGNUP_ORIGIN = dt.date(2021, 1, 1)
GROUP = ["order_id", "customer_id", "pizza_id"]

# Delivery times are forecast for orders from this time on, learned from those before.
FORECAST_FROM = dt.datetime(2022, 10, 1)

# Rules that raw order lines (the first three) and dispatch rows must keep.
QUALITY_RULES = ("not dispatched", "unknown pizza", "unknown topping", "no order", "unknown runner",
                 "unreadable measure", "early pickup", "unregistered runner")


class Delivery:
    def __init__(self, customer_orders: DataFrame, runner_orders: DataFrame, runners: DataFrame,
                 pizza_recipes: DataFrame, pizza_toppings: DataFrame):
        self.customer_orders = customer_orders
        self._dispatch = None
        self._lines = None
        self._parts = None
        self.runner_orders = runner_orders
        self.runners = runners
        self.pizza_recipes = pizza_recipes
        self.pizza_toppings = pizza_toppings

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Delivery":
        return cls(**read_tables(spark, data_dir, TABLES))

    # -- cleaning ------------------------------------------------------------------------
    def use_cleaned(self, dispatch: DataFrame, lines: DataFrame) -> "Delivery":
        """Answer from already cleaned dispatch rows and order lines (as ``dispatch()`` and
        ``lines()`` produce them, for instance stored tables), so the raw text is parsed once."""
        self._dispatch, self._lines = dispatch, lines
        return self

    def dispatch(self) -> DataFrame:
        """Typed dispatch rows: real nulls, parsed pickup time, km, minutes, delivered flag."""
        if self._dispatch is not None:
            return self._dispatch
        return self.runner_orders.select("order_id", "runner_id", *self._typed_columns())

    @staticmethod
    def _typed_columns() -> list[Column]:
        cancellation = blank_to_null("cancellation", trim=True)
        return [parse_timestamp(blank_to_null("pickup_time", trim=True)).alias("pickup_time"),
                parse_measure("distance", DISTANCE_UNITS).alias("distance_km"),
                parse_measure("duration", DURATION_UNITS).alias("duration_min"),
                cancellation.alias("cancellation"),
                (~F.coalesce(cancellation.contains("Cancellation"), F.lit(False))).alias("delivered")]

    def lines(self) -> DataFrame:
        """Order lines with exclusions and extras as arrays of topping ids (never null)."""
        if self._lines is not None:
            return self._lines
        return self.customer_orders.select(
            "order_id", "customer_id", "pizza_id",
            id_list("exclusions").alias("exclusions"), id_list("extras").alias("extras"),
            "order_time")

    def delivered_orders(self) -> DataFrame:
        return self.dispatch().filter("delivered").select("order_id")

    def _by_order(self, df: DataFrame) -> DataFrame:
        """Rows dealt out by order, so that what each line is worked out into is added up where it is made."""
        if self._parts is None:
            self._parts = parts_for(self.customer_orders)
        return df.repartition(self._parts, "order_id")

    def _delivered_lines(self) -> DataFrame:
        return self._by_order(self.lines()).join(self._by_order(self.delivered_orders()), "order_id", "left_semi")

    def toppings(self) -> DataFrame:
        return self.pizza_toppings.select(F.col("topping_id").alias("item_id"), "topping_name")

    def recipe_items(self) -> DataFrame:
        return recipe_items(self.pizza_recipes, "pizza_id", "toppings")

    @staticmethod
    def _unchanged() -> Column:
        """The spec has neither exclusions nor extras, as nearly half of all lines."""
        return (F.size("_ex") == 0) & (F.size("_xt") == 0)

    def _orders(self, *keys: str) -> DataFrame:
        """Lines reduced to one row per order (and ``keys``): pizzas, first order time."""
        return (self.customer_orders.groupBy("order_id", *keys)
                    .agg(F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time")))

    # -- volumes ---------------------------------------------------------------------------
    def item_count(self) -> DataFrame:
        return self.customer_orders.agg(F.count(F.lit(1)).alias("number_of_pizzas"))

    def unique_customers(self) -> DataFrame:
        return self.customer_orders.agg(F.count_distinct("customer_id").alias("number_of_customers"))

    def unique_orders(self) -> DataFrame:
        return self.customer_orders.agg(F.count_distinct("order_id").alias("number_of_orders"))

    def by_runner(self) -> DataFrame:
        return (self.dispatch().filter("delivered").groupBy("runner_id")
                    .agg(F.count(F.lit(1)).alias("successful_deliveries")))

    def by_item(self) -> DataFrame:
        per_order = self.customer_orders.groupBy("order_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
        return (per_order.join(self.delivered_orders(), "order_id", "left_semi")
                    .groupBy("pizza_id").agg(F.sum("n").cast("bigint").alias("delivered")))

    def customer_items(self) -> DataFrame:
        per = self.customer_orders.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
        return (per.join(self.pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id")
                   .groupBy("customer_id", "pizza_name").agg(F.sum("n").cast("bigint").alias("ordered")))

    def largest_order(self) -> DataFrame:
        per = (self.customer_orders.groupBy("order_id")
                   .agg(F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("pizza_count"))
                   .join(self.delivered_orders(), "order_id", "left_semi"))
        return top_k(per, [F.col("pizza_count").desc(), F.col("order_id").asc()], 1) \
            .select("order_id", "customer_id", "pizza_count")

    def changes(self) -> DataFrame:
        changed = is_present("exclusions") | is_present("extras")
        per = (self.customer_orders.groupBy("order_id", "customer_id")
                   .agg(F.count_if(changed).alias("c"), F.count_if(~changed).alias("u")))
        return (per.join(self.delivered_orders(), "order_id", "left_semi")
                   .groupBy("customer_id")
                   .agg(F.sum("c").cast("bigint").alias("changes"), F.sum("u").cast("bigint").alias("no_changes")))

    def both_changes(self) -> DataFrame:
        both = is_present("exclusions") & is_present("extras")
        per = self.customer_orders.groupBy("order_id", "pizza_id").agg(F.count_if(both).alias("b"))
        return (per.join(self.delivered_orders(), "order_id", "left_semi")
                   .groupBy("pizza_id").agg(F.sum("b").cast("bigint").alias("changes")))

    def hourly_volume(self) -> DataFrame:
        return (self.customer_orders.groupBy(F.hour("order_time").alias("hours"))
                    .agg(F.count(F.lit(1)).alias("pizzas")))

    def weekday_volume(self) -> DataFrame:
        return (self.customer_orders.groupBy(weekday_name_padded("order_time").alias("day_of_week"))
                    .agg(F.count_distinct("order_id").alias("total_orders")))

    def runner_signups(self, origin: dt.date = SIGNUP_ORIGIN, days: int = 7) -> DataFrame:
        return (self.runners.groupBy(anchored_period("registration_date", origin, days).alias("week"))
                    .agg(F.count(F.lit(1)).alias("runners")))

    # -- courier times and distances -------------------------------------------------------
    def _picked_up(self) -> DataFrame:
        return self.dispatch().filter(F.col("pickup_time").isNotNull()).select("order_id", "runner_id", "pickup_time")

    def pickup_time_by_line(self) -> DataFrame:
        """Mean seconds from order to pickup per runner, each pizza weighing once."""
        per = self.customer_orders.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("n"))
        wait = seconds_between("order_time", "pickup_time")
        return (per.join(self._picked_up(), "order_id")
                   .groupBy("runner_id")
                   .agg((F.sum(wait * F.col("n")).cast("double") / F.sum("n")).alias("avg_pickup_time")))

    def pickup_time(self) -> DataFrame:
        """Mean seconds from order to pickup per runner, each order counted once."""
        wait = seconds_between("order_time", "pickup_time")
        return (self._orders().join(self._picked_up(), "order_id")
                    .groupBy("runner_id").agg(F.avg(wait).cast("double").alias("avg_pickup_time")))

    def prep_time_by_size(self) -> DataFrame:
        """Mean wait per order size and the order-level correlation of size and wait.

        The correlation is assembled from exact per-size sums (integers), so the order-level
        rows are aggregated once and never gathered; the final window spans one row per size.
        """
        o = (self._orders().join(self._picked_up(), "order_id")
                 .select(F.col("pizzas").alias("x"), seconds_between("order_time", "pickup_time").alias("y")))
        dec = "decimal(38,0)"
        per = o.groupBy(F.col("x").alias("pizza_count")).agg(
            F.count(F.lit(1)).alias("orders"), F.avg("y").cast("double").alias("avg_prep_seconds"),
            F.sum(F.col("y").cast(dec)).alias("_sy"), F.sum((F.col("y") * F.col("y")).cast(dec)).alias("_syy"))
        every = Window.partitionBy()
        x = F.col("pizza_count").cast(dec)
        n = F.sum(F.col("orders").cast(dec)).over(every)
        sx = F.sum(x * F.col("orders")).over(every)
        sxx = F.sum(x * x * F.col("orders")).over(every)
        sy = F.sum("_sy").over(every)
        syy = F.sum("_syy").over(every)
        sxy = F.sum(x * F.col("_sy")).over(every)
        cov = (n * sxy - sx * sy).cast("double")
        vx = (n * sxx - sx * sx).cast("double")
        vy = (n * syy - sy * sy).cast("double")
        corr = F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
        return per.select("pizza_count", "orders", "avg_prep_seconds", corr.alias("prep_size_corr"))

    def customer_distance_by_line(self) -> DataFrame:
        per = self.customer_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
        d = self.dispatch().filter(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
        return (per.join(d, "order_id").groupBy("customer_id")
                   .agg((F.sum(F.col("distance_km") * F.col("n")).cast("double") / F.sum("n")).alias("avg_distance")))

    def customer_distance(self) -> DataFrame:
        per = self.customer_orders.select("order_id", "customer_id").distinct()
        d = self.dispatch().filter(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
        return (per.join(d, "order_id").groupBy("customer_id")
                   .agg((F.sum("distance_km").cast("double") / F.count("distance_km")).alias("avg_distance")))

    def distance_range(self) -> DataFrame:
        d = self.dispatch()
        return d.agg(F.max("distance_km").cast("double").alias("max_distance"),
                     F.min("distance_km").cast("double").alias("min_distance"))

    def duration_range(self) -> DataFrame:
        d = self.dispatch()
        return d.agg((F.max("duration_min") - F.min("duration_min")).cast("double").alias("duration_range"))

    def _speeds(self) -> DataFrame:
        d = self.dispatch().filter(F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
        km = F.col("distance_km").cast("double")
        mins = F.col("duration_min").cast("double")
        return d.select("runner_id", "order_id", km.alias("distance_km"), mins.alias("duration_min"),
                        (F.lit(60.0) * km / mins).alias("speed_kmh"))

    def speed(self) -> DataFrame:
        return self._speeds().groupBy("runner_id").agg(F.avg("speed_kmh").alias("avg_speed"))

    def speed_per_order(self) -> DataFrame:
        return self._speeds()

    def success_rate(self) -> DataFrame:
        per = rate(self.dispatch(), ["runner_id"], F.col("delivered"), total_name="assigned", hit_name="delivered")
        return per.withColumn("delivery_percentage", percent_truncated("delivered", "assigned"))

    # -- recipes and toppings --------------------------------------------------------------
    def recipes(self) -> DataFrame:
        names = decode_list(self.pizza_recipes, ["pizza_id"], id_list("toppings"), self.pizza_toppings,
                            "topping_id", "topping_name", sep=", ", order="id", out="toppings")
        return self.pizza_recipes.select("pizza_id").join(names, "pizza_id", "left")

    def _top_raw(self, col: str) -> DataFrame:
        tokens = explode_list(self.customer_orders, [], raw_tokens(col), "token")
        counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("times"))
        return top_k(counts, [F.col("times").desc(), F.col("token").asc()], 1)

    def top_extra_token(self) -> DataFrame:
        return self._top_raw("extras").select(F.col("token").alias("extra_id"))

    def top_exclusion_token(self) -> DataFrame:
        return self._top_raw("exclusions").select(F.col("token").alias("exclusion_id"), "times")

    def _top_ids(self, col: str) -> DataFrame:
        ids = explode_list(self.customer_orders, [], id_list(col), "topping_id")
        counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("times"))
        return (keep_global_max(counts, "times").join(self.pizza_toppings, "topping_id", "left")
                .select("topping_id", "topping_name", "times"))

    def top_extra(self) -> DataFrame:
        return self._top_ids("extras")

    def top_exclusion(self) -> DataFrame:
        return self._top_ids("exclusions")

    def item_labels(self) -> DataFrame:
        """'Name - Exclude a, b - Extra c' for every line, names of distinct known ids by id."""
        keys = ["pizza_id", "_ex", "_xt"]
        lines = self.lines().select("order_id", "customer_id", "pizza_id",
                                    F.sort_array(F.array_distinct("exclusions")).alias("_ex"),
                                    F.sort_array(F.array_distinct("extras")).alias("_xt"))
        specs = lines.select(*keys).distinct()
        ex = decode_list(specs, keys, "_ex", self.pizza_toppings, "topping_id", "topping_name", ", ", "id", "_exn")
        xt = decode_list(specs, keys, "_xt", self.pizza_toppings, "topping_id", "topping_name", ", ", "id", "_xtn")
        labelled = (specs.join(self.pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id", "left")
                         .join(ex, keys, "left").join(xt, keys, "left"))
        label = F.when(F.col("pizza_name").isNotNull(), F.concat(
            F.col("pizza_name"),
            F.coalesce(F.concat(F.lit(" - Exclude "), F.col("_exn")), F.lit("")),
            F.coalesce(F.concat(F.lit(" - Extra "), F.col("_xtn")), F.lit(""))))
        spec_labels = labelled.select(*keys, label.alias("label"))
        return join_specs(lines, spec_labels, keys, self._unchanged(), F.col("order_id")).select("order_id", "customer_id", "pizza_id", "label")

    # -- ingredients -----------------------------------------------------------------------
    def _group_ingredients(self, lines: DataFrame) -> DataFrame:
        """Per (order, customer, pizza) group: topping names and quantities, where a topping
        excluded on any line of the group is removed from all of its lines. A name that several
        toppings share has a row for each."""
        recipes = self.pizza_recipes.select("pizza_id", id_list("toppings").alias("_recipe"))
        base = F.coalesce("_recipe", F.array().cast("array<bigint>"))
        bill = group_item_quantities(lines.join(recipes, "pizza_id", "left"), GROUP, base, F.col("exclusions"), F.col("extras"))
        return bill.join(self.toppings(), "item_id").select(*GROUP, "topping_name", "qty")

    def ingredient_list_by_group(self) -> DataFrame:
        g = (self._group_ingredients(self._by_order(self.lines()))
                 .groupBy(*GROUP, "topping_name").agg(F.sum("qty").alias("qty")))
        return (render_quantities(g, GROUP, "topping_name", "qty", sep=",", style="always", out="ingredients")
                .select("customer_id", "order_id", "pizza_id", "ingredients"))

    def ingredient_usage_by_order(self) -> DataFrame:
        g = self._group_ingredients(self._delivered_lines())
        return (g.groupBy("order_id", "topping_name")
                 .agg(F.sum("qty").cast("bigint").alias("quantity")))

    @staticmethod
    def _spec_columns():
        return [F.sort_array(F.array_distinct("exclusions")).alias("_ex"), F.sort_array("extras").alias("_xt")]

    def _spec_bill(self, specs: DataFrame) -> DataFrame:
        keys = ["pizza_id", "_ex", "_xt"]
        return (spec_bill(specs, keys, "pizza_id", self.recipe_items(), "_ex", "_xt")
                .join(self.toppings(), "item_id"))

    def ingredient_list(self) -> DataFrame:
        """Per line: 'Pizza: 2xA, B, ...' after that line's own exclusions and extras."""
        keys = ["pizza_id", "_ex", "_xt"]
        lines = self.lines().select("order_id", "customer_id", "pizza_id", *self._spec_columns())
        specs = lines.select(*keys).distinct()
        items = render_quantities(self._spec_bill(specs), keys, "topping_name", "qty", sep=", ",
                                  style="plural", tie="item_id", out="_items")
        text = F.concat(F.col("pizza_name"), F.lit(": "), F.coalesce(F.col("_items"), F.lit("")))
        spec_text = (specs.join(self.pizza_recipes.select("pizza_id", "pizza_name"), "pizza_id", "left")
                          .join(items, keys, "left").select(*keys, text.alias("ingredients")))
        return join_specs(lines, spec_text, keys, self._unchanged(), F.col("order_id")).select("order_id", "customer_id", "pizza_id", "ingredients")

    def ingredient_usage(self) -> DataFrame:
        """Total quantity of each topping over delivered lines, each line with its own changes."""
        # the answer is a total, so lines are first counted per distinct spec (a partial
        # aggregation), each spec's bill is computed once, and nothing is joined back to lines
        keys = ["pizza_id", "_ex", "_xt"]
        specs = (self.lines().join(self.delivered_orders(), "order_id", "left_semi")
                     .select("pizza_id", *self._spec_columns())
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines")))
        bill = self._spec_bill(specs.select(*keys)).join(specs, keys)
        return (bill.groupBy(F.col("item_id").alias("topping_id"), "topping_name")
                    .agg(F.sum(F.col("qty") * F.col("_lines")).cast("bigint").alias("quantity"))
                    .filter(F.col("quantity") > 0))

    # -- revenue, ratings and data quality --------------------------------------------------
    def order_revenue(self, pizza_prices: DataFrame) -> DataFrame:
        """Per delivered order: pizzas, known extra toppings and their price together.

        Each line gives one row for its pizza (no topping) and one per extra; these are counted per order,
        pizza and topping before prices are joined.
        """
        parts = F.concat(F.array(F.lit(None).cast("bigint")), F.col("extras"))
        counts = (self._delivered_lines()
                      .select("order_id", "pizza_id", F.explode(parts).alias("item_id"))
                      .groupBy("order_id", "pizza_id", "item_id").agg(F.count(F.lit(1)).alias("_n")))
        known = self.pizza_toppings.select(F.col("topping_id").alias("item_id"), F.lit(True).alias("_known"))
        pizza = F.when(F.col("item_id").isNull(), F.col("_n"))
        extra = F.when(F.col("_known"), F.col("_n"))
        amount = F.coalesce(pizza * F.col("price"), extra * F.col("extra_charge"), F.lit(0))
        return (counts.join(known, "item_id", "left").join(pizza_prices, "pizza_id", "left")
                      .groupBy("order_id")
                      .agg(F.sum(pizza).alias("pizzas"), F.coalesce(F.sum(extra), F.lit(0)).alias("extras"),
                           F.sum(amount).cast("decimal(18,2)").alias("revenue")))

    def runner_ratings(self, ratings: DataFrame) -> DataFrame:
        """Per registered runner: deliveries, how many were rated and the mean rating."""
        per = (self.dispatch().filter("delivered").select("order_id", "runner_id").join(ratings, "order_id", "left")
                   .groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered"), F.count("rating").alias("rated"),
                                             F.avg("rating").alias("avg_rating")))
        return self.runners.select("runner_id").join(per, "runner_id", "left").na.fill(0, ["delivered", "rated"])

    def runner_load(self) -> DataFrame:
        """Per runner, and with a null runner_id for the whole fleet: deliveries, the most under way at once, and since when."""
        minutes = F.col("duration_min")
        seconds = F.make_dt_interval(secs=(minutes * 60).cast("decimal(18,6)"))
        trips = (self.dispatch().filter(F.col("delivered") & F.col("pickup_time").isNotNull() & (minutes > 0))
                     .select("runner_id", "pickup_time", (F.col("pickup_time") + seconds).alias("_back")))
        return peak_load(trips, "runner_id", "pickup_time", "_back").withColumnRenamed("intervals", "deliveries")

    def time_forecast(self, cutoff: dt.datetime = FORECAST_FROM) -> DataFrame:
        """Expected and actual minutes from order to delivery of every order since ``cutoff``.

        The forecast is the straight line over distance that fits the deliveries before ``cutoff`` best, or their mean if an
        order's distance is unknown. Only orders delivered by then are learned from. Without any, it is 0.
        """
        seconds = F.make_dt_interval(secs=(F.col("duration_min") * 60).cast("decimal(18,6)"))
        arrived = F.when(F.col("delivered"), F.col("pickup_time") + seconds)
        orders = (self._orders().select("order_id", "order_time").join(self.dispatch().select("order_id", "distance_km", arrived.alias("_arrived")), "order_id", "left")
                      .withColumn("minutes", F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("_arrived")) / 60e6)
                      .withColumn("_km", F.col("distance_km").cast("double")))
        fit = (orders.filter((F.col("order_time") < F.lit(cutoff)) & (F.col("_arrived") < F.lit(cutoff)))
                     .agg(F.regr_slope("minutes", "_km").alias("slope"), F.regr_intercept("minutes", "_km").alias("start"), F.avg("minutes").alias("mean")))
        slope, start, mean = (fit.select(c).scalar() for c in ("slope", "start", "mean"))
        forecast = F.greatest(F.coalesce(start + slope * F.col("_km"), mean, F.lit(0.0)), F.lit(0.0))
        return orders.filter(F.col("order_time") >= F.lit(cutoff)).select("order_id", "minutes", forecast.alias("forecast"))

    def _unknown_topping(self, col: str) -> Column:
        """A list of exclusions or extras has a token that is no known topping id."""
        known = self.pizza_toppings.agg(F.collect_set("topping_id")).scalar()
        tokens = F.filter(F.split(F.when(is_present(col), F.col(col)), ","), lambda t: F.trim(t) != "")
        ids = id_list(col)
        return (F.size(ids) < F.size(tokens)) | (F.size(F.array_except(ids, known)) > 0)

    def rule_breaks(self) -> DataFrame:
        """Each raw row that breaks a rule, once per rule: rule, source_table, order_id, record (JSON).

        Comparisons with a missing value break no rule.
        """
        def marked(df, *keys):
            return df.select(*keys, F.lit(True).alias(f"_has_{keys[0]}"))

        def broken(df, source, rules):
            names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules.items()])
            return df.select(F.explode(F.array_compact(names)).alias("rule"), F.lit(source).alias("source_table"),
                             "order_id", F.to_json("_raw").alias("record"))

        lines = (self.customer_orders.withColumn("_raw", F.struct("*"))
                 .join(marked(self.runner_orders, "order_id"), "order_id", "left")
                 .join(marked(self.pizza_recipes, "pizza_id"), "pizza_id", "left"))
        line_breaks = broken(lines, "customer_orders", {
            "not dispatched": F.col("_has_order_id").isNull(),
            "unknown pizza": F.col("_has_pizza_id").isNull(),
            "unknown topping": self._unknown_topping("exclusions") | self._unknown_topping("extras")})
        orders = self._orders().select("order_id", F.col("order_time").alias("_ordered"), F.lit(True).alias("_has_order"))
        runners = self.runners.select("runner_id", "registration_date", F.lit(True).alias("_has_runner"))
        dispatch = (self.runner_orders.select("order_id", "runner_id", F.struct("*").alias("_raw"), *self._typed_columns())
                        .join(orders, "order_id", "left").join(runners, "runner_id", "left"))
        return line_breaks.unionByName(broken(dispatch, "runner_orders", {
            "no order": F.col("_has_order").isNull(),
            "unknown runner": F.col("_has_runner").isNull(),
            "unreadable measure": F.col("delivered") & (F.col("pickup_time").isNull() | F.col("distance_km").isNull()
                                                        | F.col("duration_min").isNull()),
            "early pickup": F.col("pickup_time") < F.col("_ordered"),
            "unregistered runner": F.col("registration_date") > F.to_date("_ordered")}))

    @staticmethod
    def count_breaks(breaks: DataFrame) -> DataFrame:
        """Rows that break each rule, 0 for rules that all rows keep."""
        rules = breaks.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, QUALITY_RULES))).alias("rule"))
        counts = breaks.groupBy("rule").agg(F.count(F.lit(1)).alias("bad_rows"))
        return rules.join(counts, "rule", "left").na.fill(0, ["bad_rows"])

    def answers(self) -> dict[str, DataFrame]:
        return {
            "delivery_item_count": self.item_count(),
            "delivery_unique_orders": self.unique_customers(),
            "delivery_unique_orders_fixed": self.unique_orders(),
            "delivery_by_runner": self.by_runner(),
            "delivery_by_item": self.by_item(),
            "delivery_customer_items": self.customer_items(),
            "delivery_largest_order": self.largest_order(),
            "delivery_changes": self.changes(),
            "delivery_both_changes": self.both_changes(),
            "delivery_hourly_volume": self.hourly_volume(),
            "delivery_weekday_volume": self.weekday_volume(),
            "delivery_runner_signups": self.runner_signups(),
            "delivery_pickup_time": self.pickup_time_by_line(),
            "delivery_pickup_time_fixed": self.pickup_time(),
            "delivery_prep_time_by_size": self.prep_time_by_size(),
            "delivery_customer_distance": self.customer_distance_by_line(),
            "delivery_customer_distance_fixed": self.customer_distance(),
            "delivery_range": self.distance_range(),
            "delivery_range_fixed": self.duration_range(),
            "delivery_speed": self.speed(),
            "delivery_speed_fixed": self.speed_per_order(),
            "delivery_success_rate": self.success_rate(),
            "delivery_recipes": self.recipes(),
            "delivery_top_extra": self.top_extra_token(),
            "delivery_top_extra_fixed": self.top_extra(),
            "delivery_top_exclusion": self.top_exclusion_token(),
            "delivery_top_exclusion_fixed": self.top_exclusion(),
            "delivery_item_labels_fixed": self.item_labels(),
            "delivery_ingredient_list": self.ingredient_list_by_group(),
            "delivery_ingredient_list_fixed": self.ingredient_list(),
            "delivery_ingredient_usage": self.ingredient_usage_by_order(),
            "delivery_ingredient_usage_fixed": self.ingredient_usage(),
            "delivery_runner_load": self.runner_load(),
            "delivery_time_forecast": self.time_forecast(),
            "delivery_quality_audit": self.count_breaks(self.rule_breaks()),
        }


# -- entry points: (spark, data_dir) -> DataFrame ----------------------------------------------
def load(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store the five delivery tables, raw text as given, in ``namespace``; row count per table."""
    return table_counts(store_tables(read_tables(spark, data_dir, TABLES), namespace))


def from_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> Delivery:
    return Delivery(*(spark.table(f"`{namespace}`.`{t}`") for t in TABLES))


def clean_runner_orders(spark, data_dir, namespace: str = NAMESPACE):
    """Write the typed dispatch table (replacing the previous one) and read it back."""
    return store_table(Delivery.read(spark, data_dir).dispatch(), namespace, "clean_runner_orders")


def clean_customer_orders(spark, data_dir, namespace: str = NAMESPACE):
    """Write the typed order lines (replacing the previous table) and read them back."""
    return store_table(Delivery.read(spark, data_dir).lines(), namespace, "clean_customer_orders")


def item_count(spark, data_dir):
    return Delivery.read(spark, data_dir).item_count()


def unique_customers(spark, data_dir):
    return Delivery.read(spark, data_dir).unique_customers()


def unique_orders(spark, data_dir):
    return Delivery.read(spark, data_dir).unique_orders()


def by_runner(spark, data_dir):
    return Delivery.read(spark, data_dir).by_runner()


def by_item(spark, data_dir):
    return Delivery.read(spark, data_dir).by_item()


def customer_items(spark, data_dir):
    return Delivery.read(spark, data_dir).customer_items()


def largest_order(spark, data_dir):
    return Delivery.read(spark, data_dir).largest_order()


def changes(spark, data_dir):
    return Delivery.read(spark, data_dir).changes()


def both_changes(spark, data_dir):
    return Delivery.read(spark, data_dir).both_changes()


def hourly_volume(spark, data_dir):
    return Delivery.read(spark, data_dir).hourly_volume()


def weekday_volume(spark, data_dir):
    return Delivery.read(spark, data_dir).weekday_volume()


def runner_signups(spark, data_dir):
    return Delivery.read(spark, data_dir).runner_signups()


def pickup_time_by_line(spark, data_dir):
    return Delivery.read(spark, data_dir).pickup_time_by_line()


def pickup_time(spark, data_dir):
    return Delivery.read(spark, data_dir).pickup_time()


def prep_time_by_size(spark, data_dir):
    return Delivery.read(spark, data_dir).prep_time_by_size()


def customer_distance_by_line(spark, data_dir):
    return Delivery.read(spark, data_dir).customer_distance_by_line()


def customer_distance(spark, data_dir):
    return Delivery.read(spark, data_dir).customer_distance()


def distance_range(spark, data_dir):
    return Delivery.read(spark, data_dir).distance_range()


def duration_range(spark, data_dir):
    return Delivery.read(spark, data_dir).duration_range()


def speed(spark, data_dir):
    return Delivery.read(spark, data_dir).speed()


def speed_per_order(spark, data_dir):
    return Delivery.read(spark, data_dir).speed_per_order()


def success_rate(spark, data_dir):
    return Delivery.read(spark, data_dir).success_rate()


def recipes(spark, data_dir):
    return Delivery.read(spark, data_dir).recipes()


def top_extra_token(spark, data_dir):
    return Delivery.read(spark, data_dir).top_extra_token()


def top_exclusion_token(spark, data_dir):
    return Delivery.read(spark, data_dir).top_exclusion_token()


def top_extra(spark, data_dir):
    return Delivery.read(spark, data_dir).top_extra()


def top_exclusion(spark, data_dir):
    return Delivery.read(spark, data_dir).top_exclusion()


def item_labels(spark, data_dir):
    return Delivery.read(spark, data_dir).item_labels()


def ingredient_list_by_group(spark, data_dir):
    return Delivery.read(spark, data_dir).ingredient_list_by_group()


def ingredient_usage_by_order(spark, data_dir):
    return Delivery.read(spark, data_dir).ingredient_usage_by_order()


def ingredient_list(spark, data_dir):
    return Delivery.read(spark, data_dir).ingredient_list()


def ingredient_usage(spark, data_dir):
    return Delivery.read(spark, data_dir).ingredient_usage()


def order_revenue(spark, data_dir):
    return Delivery.read(spark, data_dir).order_revenue(read_table(spark, data_dir, "pizza_prices"))


def runner_ratings(spark, data_dir):
    return Delivery.read(spark, data_dir).runner_ratings(read_table(spark, data_dir, "runner_ratings"))


def time_forecast(spark, data_dir):
    return Delivery.read(spark, data_dir).time_forecast()


def runner_load(spark, data_dir):
    return Delivery.read(spark, data_dir).runner_load()


def quality_audit(spark, data_dir, namespace: str = NAMESPACE):
    """Write every rule-breaking row to the quarantine table (replacing the previous one) and count them by rule."""
    return Delivery.count_breaks(store_table(Delivery.read(spark, data_dir).rule_breaks(), namespace, "quarantine"))
