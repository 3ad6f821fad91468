"""Weekly retail mart study: cleaning pre-aggregated weekly sales and rolling them up.

``weekly_sales`` stores the Monday of each week as 'd/M/yy' text. The cleaned table parses it
once and adds calendar fields and segment labels in a single projection (no shuffle), is written
to the mart namespace and read back. Roll-ups are partial aggregations; shares divide by group
totals through a window over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.dates import add_calendar, day_of_year_week, iso_week, month_start, parse_dmy, weekday_sunday0
from bizlytics.functions.numbers import int_div, percent_rounded, ratio_rounded, safe_ratio
from bizlytics.functions.text import map_codes
from bizlytics.operators.calendar import missing_values
from bizlytics.operators.metrics import share_of_total
from bizlytics.operators.series import level_shifts, smoothed_level
from bizlytics.sources.catalog import drop_table, store_table
from bizlytics.sources.tables import read_tables

TABLES = ("weekly_sales",)
NAMESPACE = "mart"

# Segment codes: the last character gives the age band, the first the demographic.
AGE_BANDS = [("1", "Young Adults"), ("2", "Middle Aged"), ("3", "Retirees")]
AGE_BANDS_WITH_4 = [("1", "Young Adults"), ("2", "Middle Aged"), (("3", "4"), "Retirees")]
DEMOGRAPHICS = [("C", "Couples"), ("F", "Families")]

# Week (counted from 1 January) of the change compared by before_after, and the spans in weeks;
# week 23 splits a season of weekly data from early March to early September in two halves.
CHANGE_WEEK = 23
BEFORE_AFTER_SPANS = (4, 12)
BEFORE_AFTER_DIMENSIONS = ("region", "platform", "demographic")


def age_band(segment="segment", rules=AGE_BANDS_WITH_4, default="unknown"):
    return map_codes(segment, rules, default, how="endswith")


def demographic(segment="segment", default="unknown"):
    return map_codes(segment, DEMOGRAPHICS, default, how="startswith")


class Mart:
    def __init__(self, weekly_sales: DataFrame):
        self.weekly_sales = weekly_sales

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Mart":
        return cls(**read_tables(spark, data_dir, TABLES))

    def dated(self) -> DataFrame:
        return self.weekly_sales.withColumn("_d", parse_dmy("week_date"))

    # -- cleaned tables --------------------------------------------------------------------
    def cleaned_as_given(self) -> DataFrame:
        """Parsed date, ISO week, month, year, age band (suffix 1-3), demographic and the
        truncated average transaction; source columns not carried."""
        d = self.dated()
        return d.select(
            F.col("_d").alias("week_date"), iso_week("_d").alias("week_number"),
            F.month("_d").alias("month"), F.year("_d").alias("year"),
            age_band("segment", AGE_BANDS, "Unknown").alias("age_band"),
            demographic("segment", "Unknown").alias("demographic"),
            int_div("sales", "transactions").cast("bigint").alias("avg_transaction"))

    def cleaned(self) -> DataFrame:
        """The cleaned table with source columns kept, week counted from 1 January, 'unknown'
        for missing segments, suffix 4 as Retirees and the average transaction to 2 decimals."""
        d = self.dated()
        segment = F.when(F.col("segment").isNull() | (F.col("segment") == "null"), F.lit("unknown")) \
                   .otherwise(F.col("segment"))
        return d.select(
            F.col("_d").alias("week_date"), day_of_year_week("_d").alias("week_number"),
            F.month("_d").alias("month_number"), F.year("_d").alias("calendar_year"),
            "region", "platform", segment.alias("segment"),
            age_band(segment).alias("age_band"), demographic(segment).alias("demographic"),
            "customer_type", "transactions", "sales",
            ratio_rounded("sales", "transactions", 2).alias("avg_transaction"))

    # -- date exploration ------------------------------------------------------------------
    def weekdays(self) -> DataFrame:
        return (self.dated().filter(F.col("_d").isNotNull())
                    .select(weekday_sunday0("_d").alias("dow")).distinct())

    def missing_weeks(self) -> DataFrame:
        weeks = self.dated().select(iso_week("_d").alias("w"))
        return missing_values(weeks, "w", 1, 53, out="total_weeks")

    # -- roll-ups --------------------------------------------------------------------------
    def yearly_transactions(self) -> DataFrame:
        return (add_calendar(self.dated(), "_d", ["year"]).groupBy("year")
                    .agg(F.sum("transactions").cast("bigint").alias("transactions")))

    def transactions_by_month_number_region(self) -> DataFrame:
        return (self.dated().groupBy(F.month("_d").alias("month"), "region")
                    .agg(F.sum("transactions").cast("bigint").alias("transactions")))

    def sales_by_region_month(self) -> DataFrame:
        return (add_calendar(self.dated(), "_d", ["month_start"]).groupBy("region", "month_start")
                    .agg(F.sum("sales").cast("bigint").alias("sales")))

    def transactions_by_month_number_platform(self) -> DataFrame:
        return (self.dated().groupBy(F.month("_d").alias("month"), "platform")
                    .agg(F.sum("transactions").cast("bigint").alias("transactions")))

    def transactions_by_platform(self) -> DataFrame:
        return (self.weekly_sales.groupBy("platform")
                    .agg(F.sum("transactions").cast("bigint").alias("transactions")))

    def platform_share(self) -> DataFrame:
        s = (self.dated().groupBy(month_start("_d").alias("month_start"), "platform")
                 .agg(F.sum("sales").cast("bigint").alias("sales")))
        return share_of_total(s, ["month_start"], "sales")

    def demographic_share(self) -> DataFrame:
        s = (self.dated().groupBy(F.year("_d").alias("year"), demographic("segment").alias("demographic"))
                 .agg(F.sum("sales").cast("bigint").alias("sales")))
        return share_of_total(s, ["year"], "sales")

    def retail_contributors(self) -> DataFrame:
        s = (self.weekly_sales.filter(F.col("platform") == "Retail")
                 .groupBy(age_band("segment").alias("age_band"), demographic("segment").alias("demographic"))
                 .agg(F.sum("sales").cast("bigint").alias("sales")))
        # one row per (age band, demographic) label pair, so the window spans a handful of rows
        everything = Window.partitionBy()
        return (s.withColumn("percentage", percent_rounded(F.col("sales"), F.sum("sales").over(everything), 2))
                 .withColumn("sales_rank", F.dense_rank().over(Window.orderBy(F.col("sales").desc()))))

    def avg_transaction(self) -> DataFrame:
        d = self.dated()
        row_avg = F.when(F.col("transactions") > 0, F.col("sales").cast("double") / F.col("transactions"))
        return (d.groupBy(F.year("_d").alias("year"), "platform")
                 .agg(safe_ratio(F.sum("sales"), F.sum("transactions")).alias("avg_transaction_size"),
                      F.avg(row_avg).alias("avg_of_row_averages")))

    def yearly_growth(self) -> DataFrame:
        """Sales per year at every level of region, platform and demographic, with the year before.

        A null in one of the three columns means all its values. Rows are first summed at the finest
        level; only these few sums enter the eight grouping sets.
        """
        dims = ["region", "platform", "demographic"]
        finest = (self.dated().groupBy(F.year("_d").alias("calendar_year"), "region", "platform", demographic("segment").alias("demographic"))
                      .agg(F.sum("sales").alias("_s")))
        levels = [["calendar_year", *(d for k, d in enumerate(dims) if level >> k & 1)] for level in range(2 ** len(dims))]
        sums = (finest.groupingSets([[F.col(c) for c in level] for level in levels], "calendar_year", *dims)
                      .agg(F.sum("_s").cast("bigint").alias("sales")))
        year_before = Window.partitionBy(*dims).orderBy("calendar_year").rangeBetween(-1, -1)
        # rows of unreadable dates have no year, and so no year before
        previous = F.when(F.col("calendar_year").isNotNull(), F.sum("sales").over(year_before))
        return (sums.withColumn("previous_sales", previous)
                    .withColumn("growth", safe_ratio((F.col("sales") - F.col("previous_sales")) * 100, "previous_sales")))

    def sales_forecast(self, weeks: int = 12) -> DataFrame:
        """Expected sales of each region and platform in each of the ``weeks`` weeks after the table's last.

        Sales are first summed per week, so a series is as long as the calendar. Weeks without rows are unknown and passed over.
        """
        d = self.dated().filter(F.col("_d").isNotNull())
        weekly = d.groupBy("region", "platform", "_d").agg(F.sum("sales").cast("double").alias("_s"))
        series = weekly.groupBy("region", "platform").agg(F.array_sort(F.collect_list(F.struct("_d", "_s")))["_s"].alias("_values"))
        last = d.select(F.max("_d")).scalar()
        expected = F.greatest(smoothed_level(F.col("_values")), F.lit(0.0))
        ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_week")
        return (series.select("region", "platform", expected.alias("forecast"), ahead)
                      .select("region", "platform", F.date_add(last, F.col("_week") * 7).alias("week_date"), "forecast"))

    def level_shifts(self) -> DataFrame:
        """Levels of each region's weekly sales, with the change from one to the next."""
        weekly = (self.dated().filter(F.col("_d").isNotNull()).groupBy("region", "_d").agg(F.sum("sales").alias("_s")))
        return level_shifts(weekly, "region", "_d", "_s").select(
            "region", F.col("from_date").alias("from_week"), F.col("to_date").alias("to_week"), F.col("mean").alias("avg_sales"), "change")

    def before_after(self, change_week: int = CHANGE_WEEK, spans=BEFORE_AFTER_SPANS) -> DataFrame:
        """Sales in the weeks before and from a change week, per calendar year and span.

        Weeks are counted from 1 January (as in the cleaned table). For each span n, 'before'
        holds weeks ``change_week - n`` .. ``change_week - 1`` and 'after' weeks ``change_week``
        .. ``change_week + n - 1`` of the same year; rows whose date does not parse are left
        out. change_percentage is 100 x (after - before) / before, rounded half away from zero
        to 2 decimals (null when before is 0). Every row is copied once per span and summed by
        one partial aggregation.
        """
        rows = (self.dated().filter(F.col("_d").isNotNull())
                    .select(F.year("_d").alias("calendar_year"), day_of_year_week("_d").alias("_wk"), "sales")
                    .withColumn("weeks", F.explode(F.array(*[F.lit(n) for n in spans]))))
        before = (F.col("_wk") >= F.lit(change_week) - F.col("weeks")) & (F.col("_wk") < F.lit(change_week))
        after = (F.col("_wk") >= F.lit(change_week)) & (F.col("_wk") < F.lit(change_week) + F.col("weeks"))
        sums = (rows.filter(before | after).groupBy("calendar_year", "weeks")
                    .agg(F.sum(F.when(before, F.col("sales")).otherwise(F.lit(0))).cast("bigint").alias("before_sales"),
                         F.sum(F.when(after, F.col("sales")).otherwise(F.lit(0))).cast("bigint").alias("after_sales")))
        change = F.col("after_sales") - F.col("before_sales")
        return sums.select("calendar_year", F.col("weeks").cast("int"), "before_sales", "after_sales",
                           change.alias("sales_change"),
                           percent_rounded(change, "before_sales", 2).alias("change_percentage"))

    def before_after_by(self, dimensions=BEFORE_AFTER_DIMENSIONS, change_week: int = CHANGE_WEEK,
                        spans=BEFORE_AFTER_SPANS) -> DataFrame:
        """``before_after`` broken down by each of ``dimensions`` of the cleaned table.

        Returns one row per (dimension, value, calendar_year, weeks). Every cleaned row is copied
        once per dimension and span and summed by one partial aggregation, so the whole breakdown
        costs a single pass and a single small shuffle.
        """
        c = self.cleaned().filter(F.col("week_date").isNotNull())
        pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                          for d in dimensions])
        rows = (c.select("calendar_year", F.col("week_number").alias("_wk"), "sales", F.explode(pairs).alias("_p"))
                 .withColumn("weeks", F.explode(F.array(*[F.lit(n) for n in spans]))))
        before = (F.col("_wk") >= F.lit(change_week) - F.col("weeks")) & (F.col("_wk") < F.lit(change_week))
        after = (F.col("_wk") >= F.lit(change_week)) & (F.col("_wk") < F.lit(change_week) + F.col("weeks"))
        sums = (rows.filter(before | after)
                    .groupBy(F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"),
                             "calendar_year", "weeks")
                    .agg(F.sum(F.when(before, F.col("sales")).otherwise(F.lit(0))).cast("bigint").alias("before_sales"),
                         F.sum(F.when(after, F.col("sales")).otherwise(F.lit(0))).cast("bigint").alias("after_sales")))
        change = F.col("after_sales") - F.col("before_sales")
        return sums.select("dimension", "value", "calendar_year", F.col("weeks").cast("int"), "before_sales",
                           "after_sales", change.alias("sales_change"),
                           percent_rounded(change, "before_sales", 2).alias("change_percentage"))

    def answers(self) -> dict[str, DataFrame]:
        return {
            "mart_weekdays": self.weekdays(),
            "mart_missing_weeks": self.missing_weeks(),
            "mart_yearly_transactions": self.yearly_transactions(),
            "mart_region_monthly": self.transactions_by_month_number_region(),
            "mart_region_monthly_fixed": self.sales_by_region_month(),
            "mart_platform_transactions": self.transactions_by_month_number_platform(),
            "mart_platform_transactions_fixed": self.transactions_by_platform(),
            "mart_platform_share": self.platform_share(),
            "mart_demographic_share": self.demographic_share(),
            "mart_retail_contributors": self.retail_contributors(),
            "mart_avg_transaction": self.avg_transaction(),
            "mart_yearly_growth": self.yearly_growth(),
            "mart_sales_forecast": self.sales_forecast(),
            "mart_level_shifts": self.level_shifts(),
            "mart_before_after": self.before_after(),
            "mart_before_after_by_region": self.before_after_by(),
        }


# -- entry points: (spark, data_dir) -> DataFrame ----------------------------------------------
def clean_weekly_sales(spark, data_dir, namespace: str = NAMESPACE, table: str = "clean_weekly_sales"):
    """Drop the cleaned table if it exists, rebuild it as the statement computes it, read it back."""
    drop_table(spark, namespace, table)
    return store_table(Mart.read(spark, data_dir).cleaned_as_given(), namespace, table)


def cleaned_weekly_sales(spark, data_dir, namespace: str = NAMESPACE, table: str = "cleaned_weekly_sales"):
    """Replace the full cleaned table (source columns kept) and read it back."""
    return store_table(Mart.read(spark, data_dir).cleaned(), namespace, table)


def weekdays(spark, data_dir):
    return Mart.read(spark, data_dir).weekdays()


def missing_weeks(spark, data_dir):
    return Mart.read(spark, data_dir).missing_weeks()


def yearly_transactions(spark, data_dir):
    return Mart.read(spark, data_dir).yearly_transactions()


def transactions_by_month_number_region(spark, data_dir):
    return Mart.read(spark, data_dir).transactions_by_month_number_region()


def sales_by_region_month(spark, data_dir):
    return Mart.read(spark, data_dir).sales_by_region_month()


def transactions_by_month_number_platform(spark, data_dir):
    return Mart.read(spark, data_dir).transactions_by_month_number_platform()


def transactions_by_platform(spark, data_dir):
    return Mart.read(spark, data_dir).transactions_by_platform()


def platform_share(spark, data_dir):
    return Mart.read(spark, data_dir).platform_share()


def demographic_share(spark, data_dir):
    return Mart.read(spark, data_dir).demographic_share()


def retail_contributors(spark, data_dir):
    return Mart.read(spark, data_dir).retail_contributors()


def avg_transaction(spark, data_dir):
    return Mart.read(spark, data_dir).avg_transaction()


def before_after(spark, data_dir):
    return Mart.read(spark, data_dir).before_after()


def before_after_by_region(spark, data_dir):
    return Mart.read(spark, data_dir).before_after_by()


def yearly_growth(spark, data_dir):
    return Mart.read(spark, data_dir).yearly_growth()


def sales_forecast(spark, data_dir):
    return Mart.read(spark, data_dir).sales_forecast()


def level_shifts_by_region(spark, data_dir):
    return Mart.read(spark, data_dir).level_shifts()
