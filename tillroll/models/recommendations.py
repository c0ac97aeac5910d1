"""Product recommendations from a latent class model of baskets.

Baskets are assigned to clusters (the ``theme`` column), and each customer is recommended the best
sellers of the clusters they buy from. Every basket line is used, but no product pairs are
generated, so the cost is linear in the number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.joins import join_groups
from tillroll.plans.ranking import first_in_groups, first_rows, with_running_totals
from tillroll.plans.sizing import estimate_num_partitions
from tillroll.workspace import materialize

REFINEMENT_ITERATIONS = 3
CLUSTERS_PER_CODE = 4
CLUSTERS_PER_CUSTOMER = 4

# Smoothing terms added to denominators, so that two out of two isn't treated as certain.
SMOOTHING_BASKETS = 5
SMOOTHING_LINES = 50

_PURCHASE_KEYS = ["customer_id", "stock_code"]
_BASKET_KEYS = ["customer_id", "invoice_no"]


def recommend_products(
    lines: DataFrame, cutoff: str, n: int = 10, n_clusters: int = 64
) -> DataFrame:
    """Return each customer's top ``n`` products not bought before ``cutoff``, ranked by ``place``.

    If a customer's clusters yield too few new products, the list is padded with the products that
    have the most customers, so it is only short when the catalogue is exhausted. ``bought_later``
    indicates whether the customer bought the product on or after the cutoff.
    """
    product_lines = lines.filter(F.col("stock_code").isNotNull())
    is_history = F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")
    baskets = materialize(
        product_lines.filter(is_history)
        .groupBy(*_BASKET_KEYS)
        .agg(F.collect_set("stock_code").alias("codes"))
        .select(F.monotonically_increasing_id().alias("basket"), "customer_id", "codes")
    )
    purchases = materialize(
        _explode_basket_items(baskets).select(*_PURCHASE_KEYS).distinct()
    )

    clustered = materialize(
        baskets.join(
            _initialize_clusters(_explode_basket_items(baskets), n_clusters), "basket"
        )
    )
    for _ in range(REFINEMENT_ITERATIONS):
        clustered = materialize(
            baskets.join(
                _reassign_clusters(_explode_basket_items(clustered), n_clusters),
                "basket",
            )
        )

    candidates = materialize(
        _score_cluster_candidates(_explode_basket_items(clustered), purchases, n)
        .join(purchases, _PURCHASE_KEYS, "left_anti")
        .transform(first_in_groups, "customer_id", n, F.desc("score"), "stock_code")
    )
    recommendations = (
        candidates.drop("place")
        .unionByName(_get_popular_fallbacks(purchases, candidates, n))
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.max("score").alias("score"))
        .transform(first_in_groups, "customer_id", n, F.desc("score"), "stock_code")
    )

    holdout = product_lines.filter(~is_history).select(*_PURCHASE_KEYS).distinct()
    return (
        recommendations.join(
            holdout.withColumn("bought_later", F.lit(True)), _PURCHASE_KEYS, "left"
        )
        .fillna({"bought_later": False})
        .select("customer_id", "place", "stock_code", "bought_later")
    )


def _explode_basket_items(baskets: DataFrame) -> DataFrame:
    """Explode ``codes`` into one row per basket item. Fan-out is bounded by the catalogue size."""
    return baskets.withColumn("stock_code", F.explode("codes")).drop("codes")


def _to_fixed_point(share: Column) -> Column:
    """Convert a share to a fixed-point integer, so results don't depend on summation order."""
    return F.ceil(share * 1e6)


def _initialize_clusters(items: DataFrame, n_clusters: int) -> DataFrame:
    """Seed clusters with the most frequent products and assign each basket to its rarest seed."""
    by_frequency = [F.desc("count"), "stock_code"]
    seeds = first_rows(
        items.groupBy("stock_code").count(), n_clusters, *by_frequency
    ).select(
        "stock_code", F.row_number().over(Window.orderBy(*by_frequency)).alias("theme")
    )
    cluster_id = F.coalesce(F.max("theme"), F.lit(1)).alias("theme")
    return (
        items.join(F.broadcast(seeds), "stock_code", "left")
        .groupBy("basket")
        .agg(cluster_id)
    )


def _reassign_clusters(items: DataFrame, n_clusters: int) -> DataFrame:
    """Reassign each basket to the cluster where its products are most overrepresented.

    A basket's own items are excluded from its current cluster's counts.
    """
    counts = materialize(
        items.groupBy(F.col("theme").alias("choice"), "stock_code").count()
    )
    prior = F.sum("count") / counts.agg(F.sum("count")).scalar()
    affinities = materialize(
        counts.withColumn(
            "baskets", F.sum("count").over(Window.partitionBy("stock_code"))
        )
        .transform(
            first_in_groups, "stock_code", CLUSTERS_PER_CODE, F.desc("count"), "choice"
        )
        .transform(
            join_groups, counts.groupBy("choice").agg(prior.alias("chance")), ["choice"]
        )
        .groupBy("stock_code")
        .agg(
            F.collect_list(F.struct("choice", "count", "baskets", "chance")).alias(
                "leanings"
            )
        )
    )
    # Pack each vote into one integer that sorts by score and then by cluster id.
    base = n_clusters + 1

    def pack_vote(affinity: Column) -> Column:
        n_others = affinity["count"] - (affinity["choice"] == F.col("theme")).cast(
            "int"
        )
        score = _to_fixed_point(
            n_others / (affinity["baskets"] + SMOOTHING_BASKETS) - affinity["chance"]
        )
        return score * base + affinity["choice"]

    votes = F.array(
        *(pack_vote(F.get("leanings", i)) for i in range(CLUSTERS_PER_CODE))
    )
    n_votes = CLUSTERS_PER_CODE * (counts.agg(F.sum("count")).first()[0] or 0)
    cluster_id = F.pmod("ballot", F.lit(base))
    return (
        items.join(affinities, "stock_code")
        .select("basket", votes.alias("ballots"))
        .repartition(estimate_num_partitions(items.sparkSession, n_votes), "basket")
        .select("basket", F.explode_outer("ballots").alias("ballot"))
        .filter(F.col("ballot").isNotNull())
        .groupBy("basket", cluster_id.alias("choice"))
        .agg(F.sum(F.col("ballot") - cluster_id).alias("votes"))
        .groupBy("basket")
        .agg(F.max(F.col("votes") + F.col("choice")).alias("ballot"))
        .select("basket", cluster_id.cast("int").alias("theme"))
    )


def _score_cluster_candidates(
    items: DataFrame, purchases: DataFrame, n: int
) -> DataFrame:
    """Score products by their share of a customer's top clusters, weighted by purchases in each.

    If a customer has bought k products, a cluster's top k + ``n`` include its ``n`` best new ones.
    """
    ranked = with_running_totals(
        items.groupBy("theme", "stock_code").count(),
        order=[F.desc("count"), "stock_code"],
        amounts={"theme_place": F.lit(1), "lines": F.col("count")},
        within=["theme"],
    )
    share = _to_fixed_point(F.col("count") / (F.col("lines_total") + SMOOTHING_LINES))
    return (
        items.groupBy("customer_id", "theme")
        .agg(F.count("*").alias("weight"))
        .transform(
            first_in_groups,
            "customer_id",
            CLUSTERS_PER_CUSTOMER,
            F.desc("weight"),
            "theme",
        )
        .join(
            purchases.groupBy("customer_id").agg(F.count("*").alias("owned_codes")),
            "customer_id",
        )
        .withColumn(
            "theme_place", F.explode(F.sequence(F.lit(1), F.col("owned_codes") + n))
        )
        .join(ranked, ["theme", "theme_place"])
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.sum(F.col("weight") * share).alias("score"))
    )


def _get_popular_fallbacks(
    purchases: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return popular products for customers with fewer than ``n`` candidates.

    Fallbacks score below all cluster candidates. If a customer has bought k products, the
    k + ``n`` most popular include ``n`` new ones.
    """
    popularity = with_running_totals(
        purchases.groupBy("stock_code").agg(F.count("*").alias("customers")),
        order=[F.desc("customers"), "stock_code"],
        amounts={"popular_place": F.lit(1)},
    )
    return (
        purchases.groupBy("customer_id")
        .agg(F.count("*").alias("owned_codes"))
        .join(candidates.filter(F.col("place") == n), "customer_id", "left_anti")
        .withColumn(
            "popular_place", F.explode(F.sequence(F.lit(1), F.col("owned_codes") + n))
        )
        .join(popularity, "popular_place")
        .join(purchases, _PURCHASE_KEYS, "left_anti")
        .select("customer_id", "stock_code", (-F.col("popular_place")).alias("score"))
    )
