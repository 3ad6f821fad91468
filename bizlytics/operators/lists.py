"""Delimited id lists, their decoding into names, and bills of materials.

A bill of materials starts from a product's recipe (a list of item ids), removes the items a
line excludes and adds the items it asks for as extras. Lines carry no identity, so per-line
results are computed once per distinct *spec* - (product, removals, additions) - and joined back
to the lines; identical lines keep identical rows and nothing depends on row ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.text import id_list


def explode_list(df: DataFrame, keep, list_col, out: str = "item_id", with_pos: bool = False) -> DataFrame:
    """One row per element of an array column (``list_col``), with the ``keep`` columns."""
    arr = F.col(list_col) if isinstance(list_col, str) else list_col
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", out))
    return df.select(*keep, F.explode(arr).alias(out))


def recipe_items(recipes: DataFrame, key: str, list_col: str, item: str = "item_id") -> DataFrame:
    """(key, item, qty): how many times each item id occurs in each recipe's id list."""
    return (explode_list(recipes, [key], id_list(list_col), item)
            .groupBy(key, item).agg(F.count(F.lit(1)).alias("qty")))


def ordered_text(item: str, sep: str, *order_cols: str) -> Column:
    """Ordered concatenation of ``item`` within a group (nulls skipped)."""
    order = ", ".join(f"`{c}`" for c in order_cols)
    return F.expr(f"listagg(`{item}`, '{sep}') WITHIN GROUP (ORDER BY {order})")


def decode_list(df: DataFrame, keys, ids, lookup: DataFrame, lookup_id: str, lookup_name: str,
                sep: str = ", ", order: str = "id", out: str = "names") -> DataFrame:
    """Turn an array of ids into one text of names per key, joined by ``sep``.

    ``order='id'`` sorts by numeric id, ``'position'`` keeps list order, ``'name'`` sorts names
    by bytes. Ids absent from the lookup are skipped; keys whose ids are all unknown get no row.
    """
    exploded = explode_list(df, keys, ids, "_id", with_pos=True)
    named = exploded.join(lookup.select(F.col(lookup_id).alias("_id"), F.col(lookup_name).alias("_name")), "_id")
    order_cols = {"id": ("_id", "pos"), "position": ("pos",), "name": ("_name", "_id")}[order]
    return named.groupBy(*keys).agg(ordered_text("_name", sep, *order_cols).alias(out))


def spec_bill(specs: DataFrame, spec_keys, product_key: str, items: DataFrame,
              remove_col: str, add_col: str, item: str = "item_id") -> DataFrame:
    """Bill of materials per distinct spec (one line's product, removals and additions).

    An item's quantity is its recipe count, set to 0 when the spec removes it, plus its number of
    occurrences among the additions. Returns (spec_keys..., item, qty) with qty > 0.
    """
    spec_keys = list(spec_keys)
    base = (specs.join(items, product_key)
                 .filter(~F.array_contains(F.col(remove_col), F.col(item)))
                 .select(*spec_keys, item, "qty"))
    added = explode_list(specs, spec_keys, add_col, item).withColumn("qty", F.lit(1).cast("bigint"))
    return (base.unionByName(added)
                .groupBy(*spec_keys, item).agg(F.sum("qty").alias("qty"))
                .filter(F.col("qty") > 0))


def render_quantities(df: DataFrame, keys, name: str, qty: str, sep: str = ",",
                      style: str = "always", tie: str | None = None, out: str = "text") -> DataFrame:
    """One text per key listing items by name (byte order) with quantity prefixes.

    ``style='always'`` writes every item as 'Nx Name'; ``'plural'`` writes 'NxName' for N >= 2
    and the bare name for 1.
    """
    n = F.col(qty).cast("string")
    if style == "always":
        label = F.concat(n, F.lit("x "), F.col(name))
    elif style == "plural":
        label = F.when(F.col(qty) >= 2, F.concat(n, F.lit("x"), F.col(name))).otherwise(F.col(name))
    else:
        raise ValueError("style must be 'always' or 'plural'")
    order_cols = (name,) + ((tie,) if tie else ())
    return (df.withColumn("_label", label)
              .groupBy(*keys).agg(ordered_text("_label", sep, *order_cols).alias(out)))


def group_item_quantities(lines: DataFrame, group_keys, base_ids: Column, removals: Column,
                          additions: Column, item: str = "item_id") -> DataFrame:
    """Bill of materials per group, where a removal on any line applies to the whole group.

    Each line is read once: its base items, additions and removals become rows together, and one
    partial aggregation per (group, item) adds them up, so a group holding a large share of all
    lines is reduced on the map side. An item's quantity is its base occurrences over the group's
    lines (0 if any line removes it) plus its additions, which are never removed. Returns
    (group_keys..., item, qty) with qty > 0.
    """
    group_keys = list(group_keys)

    def entries(ids: Column, base: int, extra: int, removed: bool) -> Column:
        return F.transform(ids, lambda i: F.struct(i.alias(item), F.lit(base).alias("_b"), F.lit(extra).alias("_x"),
                                                   F.lit(removed).alias("_r")))

    expanded = lines.select(*group_keys, F.inline(F.concat(entries(base_ids, 1, 0, False), entries(additions, 0, 1, False),
                                                           entries(removals, 0, 0, True))))
    summed = (expanded.groupBy(*group_keys, item)
                      .agg(F.sum("_b").alias("_b"), F.sum("_x").alias("_x"), F.max("_r").alias("_r")))
    qty = F.when(F.col("_r"), F.lit(0)).otherwise(F.col("_b")) + F.col("_x")
    return summed.select(*group_keys, item, qty.cast("bigint").alias("qty")).filter(F.col("qty") > 0)


def join_specs(lines: DataFrame, specs: DataFrame, keys, common: Column, spread: Column, ways: int = 64) -> DataFrame:
    """Join each spec's result back to its lines, with the specs that many lines share dealt out.

    Where ``common`` holds (it may only use ``keys``), lines are dealt ``ways`` ways by the hash of
    ``spread`` and the spec is repeated as often, so that no task gets all lines of a common spec.
    """
    dealt = lines.withColumn("_way", F.when(common, F.pmod(F.xxhash64(spread), F.lit(ways)).cast("int")).otherwise(0))
    repeated = specs.withColumn("_way", F.explode(F.when(common, F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(repeated, [*keys, "_way"]).drop("_way")
