"""Cluster customers by recency, frequency and spend, as an alternative to rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import with_double_amounts
from tillroll.models.regression import log_amount
from tillroll.operators.segments import RFM_MEASURES, customer_rfm
from tillroll.workspace import materialize

# A standard deviation below this is rounding noise, so the measure is treated as constant.
MIN_SPREAD = 1e-12


def cluster_customers(
    lines: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``cluster_no`` using k-means on standardised log RFM measures.

    Customers with identical features are fitted as one weighted point, so a large number of
    one-time buyers can't take up all the initial centroids.
    """
    customers = customer_rfm(lines).transform(with_double_amounts)
    log_cols = {f"logged_{name}": log_amount(F.col(name)) for name in RFM_MEASURES}
    log_rfm = customers.withColumns(log_cols)
    moments = log_rfm.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in log_cols)
    ).first()
    if not any(stddev and stddev > MIN_SPREAD for _, stddev in moments):
        return customers.withColumn("cluster_no", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev > MIN_SPREAD else F.lit(0.0)
        for name, (mean, stddev) in zip(log_cols, moments)
    ]
    features = array_to_vector(F.array(*standardised))
    points = materialize(log_rfm.groupBy(*log_cols).agg(F.count("*").alias("weight")))
    model = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol="weight",
        predictionCol="cluster_no",
    ).fit(points.withColumn("features", features))
    return model.transform(log_rfm.withColumn("features", features)).drop(
        "features", *log_cols
    )
