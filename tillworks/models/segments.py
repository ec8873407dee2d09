"""Customer segmentation using k-means on order count, revenue and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, datediff, expr, lit

from tillworks.functions.numbers import cast_decimals_to_double
from tillworks.models.training import fit_deterministically
from tillworks.operators.projection import with_global_aggregates
from tillworks.plans.sales import get_customer_orders, order_totals
from tillworks.storage import materialize

# Log transforms prevent a single outlier customer from forming its own segment.
_FEATURES = ("ln(1 + greatest(revenue, 0))", "ln(1 + order_count)", "recency_days")
_SEED = 7


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's order count, revenue and recency in days, relative to the latest order overall."""
    totals = (
        get_customer_orders(orders)
        .groupBy("customer_id")
        .agg(*order_totals(), F.max("order_date").alias("last_day"))
    )
    with_as_of_date = with_global_aggregates(
        cast_decimals_to_double(totals), today=F.max("last_day")
    )
    return with_as_of_date.withColumn(
        "recency_days", datediff("today", "last_day")
    ).drop("today", "last_day")


def assign_segments(profiles: DataFrame, segment_count: int) -> DataFrame:
    """Add a `segment` column to `profiles`, numbered from 0 in ascending order of centroid revenue."""
    profiles = materialize(profiles)
    features = _standardize_features(profiles)
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=segment_count, seed=_SEED, maxIter=200, tol=2e-3, solver="row")
    model = fit_deterministically(k_means, features, "customer_id")
    if model is None:
        return profiles.withColumn("segment", lit(0))
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = (array_position(lit(clusters_by_revenue), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector scaled to zero mean and unit variance. Constant features are set to 0."""
    moments = profiles.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in _FEATURES)
    )
    scaled = (
        (expr(feature) - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, moments.first())
    )
    return profiles.withColumn("features", array_to_vector(array(*scaled)))
