"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, get, lit

from feedmill.session import run_concurrently
from feedmill.sources.scratch import eager_checkpoint

_FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "log1p(transactions)",
    "spend": "log1p(greatest(revenue, 0))",
}


def segment_buyers(
    totals: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Cluster the output of ``sales.aggregate_buyer_totals`` using k-means on standardized features.

    Segments are numbered from 0 in ascending order of spend. K-means can converge to a poor local optimum, so
    several models are fitted with different seeds and the one with the lowest training cost is used.
    """
    totals = eager_checkpoint(
        totals.select("customer_id", "last_date", "transactions", "revenue")
    )
    recency = datediff(totals.selectExpr("max(last_date)").scalar(), "last_date")
    buyers = totals.select(
        "customer_id", recency.alias("recency_days"), "transactions", "revenue"
    )
    if len(totals.take(2)) < 2:
        return buyers.withColumn("segment", lit(0))

    features = buyers.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURES.items()}
    )
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="raw").transform(
        features
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = eager_checkpoint(scaler.transform(vectors))

    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit, scaled)
        for seed in range(num_restarts)
    ]
    model = min(
        run_concurrently(totals.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    by_spend = sorted(range(len(centroids)), key=lambda cluster: centroids[cluster][-1])
    segment = get(
        lit([by_spend.index(cluster) for cluster in range(len(centroids))]),
        "prediction",
    )
    return model.transform(scaled).select(*buyers.columns, segment.alias("segment"))
