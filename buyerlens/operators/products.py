"""Products that sell to the same customers, and recommendations from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import strip_space
from buyerlens.sources.tables import stored

#: Customers that meet the similarities of products in one group.
GROUP_CUSTOMERS = 200_000
#: Candidates and similarities looked at side by side.
CELLS = 2_000_000


def buyers_of_products(silver_tx: DataFrame) -> DataFrame:
    """Rows (customer_id, product): who ever bought what, products trimmed and in lower case."""
    rows = silver_tx.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return rows.select("customer_id", F.lower(strip_space("product_id")).alias("product")).distinct()


def product_affinity(bought: DataFrame, least_buyers: int = 10, wide_basket: int = 1000) -> DataFrame:
    """Pairs of products with at least ``least_buyers`` common buyers, and their lift over chance.

    ``bought`` holds distinct rows (customer_id, product); read it from storage, so that
    Spark can split a customer who bought very many products. A product with too few
    buyers can't be in a pair and leaves before pairs are formed. Blank products count
    for no pair.

    Customers with more than ``wide_basket`` products, up to ``least_buyers`` - 1 of them,
    form no pairs: together they are too few to make one that counts. They are added to the
    pairs of all others, from the list of such buyers that each product carries. The result
    does not depend on ``wide_basket``.
    """
    customers = bought.agg(F.count_distinct("customer_id")).scalar()
    buyers = bought.where("product <> ''").groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    common = buyers.where(F.col("buyers") >= least_buyers)
    baskets = stored(bought.join(common.select("product"), "product", "left_semi"), "baskets")
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > wide_basket)
    wide = [r.customer_id for r in sizes.orderBy(F.desc("products"), "customer_id").limit(least_buyers - 1).collect()]
    is_wide = F.col("customer_id").isin(wide)
    a = baskets.where(~is_wide).select("customer_id", F.col("product").alias("product_a"))
    b = baskets.where(~is_wide).select("customer_id", F.col("product").alias("product_b"))
    pairs = a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("others")).where(F.col("others") >= least_buyers - len(wide))
    products = baskets.groupBy("product").agg(
        F.count(F.lit(1)).alias("buyers"), F.collect_list(F.when(is_wide, F.col("customer_id"))).alias("wide")
    )
    products = stored(products, "product-buyers")
    side_a, side_b = (products.select(*[F.col(c).alias(f"{c}_{side}") for c in products.columns]) for side in "ab")
    both = F.col("others") + F.size(F.array_intersect("wide_a", "wide_b"))
    found = pairs.join(side_a, "product_a").join(side_b, "product_b").withColumn("buyers_both", both)
    return found.where(F.col("buyers_both") >= least_buyers).select(
        "product_a",
        "product_b",
        "buyers_a",
        "buyers_b",
        "buyers_both",
        (F.col("buyers_both").cast("double") * customers / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"),
    )


def _best_candidates(k: int):
    """Group function: each basket's ``k`` best products among the links' candidates.

    Similarities come in units of 1e-15 and are summed exactly, in two parts, for some
    baskets at a time; scores are in millionths.
    """

    def find(baskets: pa.Table, links: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        names = links["candidate"].combine_chunks().unique().sort()
        products = links["product"].combine_chunks().unique()
        if len(names) and baskets.num_rows:
            place = np.asarray(pc.index_in(links["product"], value_set=products))
            order = np.argsort(place, kind="stable")
            candidate = np.asarray(pc.index_in(links["candidate"], value_set=names))[order].astype(np.int64)
            high, low = np.divmod(np.asarray(links["similarity"])[order], 10**8)
            first = np.searchsorted(place[order], np.arange(len(products) + 1))
            lists = baskets["products"].combine_chunks()
            offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            bought = lists.flatten()
            linked = np.asarray(pc.index_in(bought, value_set=products).fill_null(-1))
            owned = np.asarray(pc.index_in(bought, value_set=names).fill_null(-1))
            size = np.where(linked >= 0, first[linked + 1] - first[linked], 0)
            work = np.concatenate([[0], np.cumsum(size)])[offsets] + np.arange(len(offsets)) * len(names)
            start, parts = 0, []
            while start < baskets.num_rows:
                stop = max(start + 1, int(np.searchsorted(work, work[start] + CELLS, side="right")) - 1)
                rows = slice(offsets[start], offsets[stop])
                basket = np.repeat(np.arange(stop - start), np.diff(offsets[start : stop + 1]))
                n = size[rows]
                at = np.repeat(first[linked[rows]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                cell = np.repeat(basket, n) * len(names) + candidate[at]
                cells = (stop - start) * len(names)
                rest = np.bincount(cell, low[at], cells).astype(np.int64)
                units = np.bincount(cell, high[at], cells).astype(np.int64) + rest // 10**8
                is_new = (units > 0) | (rest > 0)
                has = owned[rows] >= 0
                is_new[basket[has] * len(names) + owned[rows][has]] = False
                # Higher scores first, then names in order.
                rank = np.where(is_new, (units + 5) // 10 * len(names) + np.tile(np.arange(len(names))[::-1], stop - start), -1)
                rank = rank.reshape(stop - start, -1)
                best = np.partition(rank, -k, axis=1)[:, -k:] if k < len(names) else rank
                row, column = np.nonzero(best >= 0)
                score, name = np.divmod(best[row, column], len(names))
                parts.append((start + row, len(names) - 1 - name, score))
                start = stop
            found = [np.concatenate(x) for x in zip(*parts)]
        row, name, score = found
        return pa.table(
            {"customer_id": baskets["customer_id"].take(pa.array(row)), "product": names.take(pa.array(name)), "score": pa.array(score)}
        )

    return find


def recommend_products(bought: DataFrame, affinity: DataFrame, k: int = 5, group_links: int = 2_000_000) -> DataFrame:
    """Each customer's ``k`` best products not bought yet, by their similarity to those bought.

    ``bought`` is as for ``product_affinity``, whose pairs ``affinity`` holds. Two products
    are as similar as the cosine of their buyers; a product's score is the sum over all
    products the customer has. Similarities are summed as decimals, so that ties and ranks
    don't depend on the order of rows. Customers without candidates have no row.

    Customers meet the similarities in groups, and only their best products leave a group,
    never all their candidates. Where there are more than ``group_links`` similarities,
    groups hold a share of the candidates each. The result does not depend on it.
    """
    cosine = F.col("buyers_both") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))
    units = (cosine.cast("decimal(18,15)") * F.lit(10**15)).cast("long")
    pairs = stored(affinity.select("product_a", "product_b", units.alias("similarity")), "similarities")
    links = pairs.toDF("product", "candidate", "similarity").unionByName(pairs.toDF("candidate", "product", "similarity"))
    baskets = stored(bought.groupBy("customer_id").agg(F.collect_list("product").alias("products")), "customer-baskets")
    shares = max(1, -(-2 * pairs.count() // group_links))
    groups = max(bought.sparkSession.sparkContext.defaultParallelism, -(-baskets.count() // GROUP_CUSTOMERS))
    every_share, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shares, groups))
    own_group, own_share = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("customer_id", groups), ("candidate", shares)))
    left = baskets.select("*", own_group.alias("group"), every_share.alias("share")).groupBy("group", "share")
    right = links.select("*", own_share.alias("share"), every_group.alias("group")).groupBy("group", "share")
    found = left.cogroup(right).applyInArrow(_best_candidates(k), "customer_id string, product string, score long")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "product", (F.col("score") / F.lit(1e6)).alias("score"))
