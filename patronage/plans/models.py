"""Table-level jobs for the analytical models: scaling, cluster metrics, clustering,
principal components, feature importance and outliers.

Every job builds the customer table from the invoice lines, writes it (and
the scaled features) once under the shared work folder, and runs its
model on the written copy, so the many jobs of a model fit never recompute
the cleaning and scoring plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import cluster_metrics as cm
from patronage.operators import explain, isolation, selection
from patronage.operators.clustering import fit_kmeans, label_with
from patronage.operators.density import density_clusters as run_density
from patronage.operators.density import density_summary
from patronage.operators.scaling import ALL_SCALED, RFM_SCALED, scaled_features as scale
from patronage.plans.jobs import customer_table, materialise

KEY = "customer_id"


def customer_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written customer table and its written scaled features (with the segment)."""
    customers = customer_table(spark, data_dir)
    features = materialise(scale(customers, keep=("segment",)), "scaled_features")
    return customers, features


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and the five z columns (log1p, then population z-score)."""
    _, features = customer_features(spark, data_dir)
    return features.select(KEY, *ALL_SCALED)


def _segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    _, features = customer_features(spark, data_dir)
    return features.select(KEY, "segment", *RFM_SCALED)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full silhouette of the rule segments on scaled R, F, M (every pair)."""
    return cm.silhouette_value(_segment_points(spark, data_dir), KEY, "segment", RFM_SCALED)


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the rule segments on a seeded sample of at most 2,000 customers."""
    return cm.sampled_silhouette(_segment_points(spark, data_dir), KEY, "segment", RFM_SCALED)


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the rule segments on scaled R, F, M (lower is better)."""
    return cm.davies_bouldin(_segment_points(spark, data_dir), "segment", RFM_SCALED)


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz index of the rule segments on scaled R, F, M (higher is better)."""
    return cm.calinski_harabasz(_segment_points(spark, data_dir), "segment", RFM_SCALED)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean R, F, M and CLV per cluster, with the rule segments as clusters."""
    return cm.cluster_profile(customer_table(spark, data_dir), label="segment")


def _components(spark: SparkSession, data_dir: str):
    _, features = customer_features(spark, data_dir)
    return features, explain.principal_components(features, ALL_SCALED)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, segment and the first three principal-component coordinates."""
    features, comps = _components(spark, data_dir)
    return explain.project(features, comps, 3, keep=(KEY, "segment"))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of variance explained by each of the first three components."""
    _, comps = _components(spark, data_dir)
    return explain.explained_variance(spark, comps, 3)


def gmm_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture labels per customer with the chosen k, its BIC and the whole BIC curve."""
    _, features = customer_features(spark, data_dir)
    choice = selection.choose_k(features)
    labels = label_with(choice.model, features, RFM_SCALED, [KEY])
    curve = F.create_map(*[x for k, b in sorted(choice.bic.items()) for x in (F.lit(k), F.lit(float(b)))])
    return labels.select(KEY, "cluster", F.lit(choice.k).alias("k"),
                         F.lit(float(choice.bic[choice.k])).alias("bic"), curve.alias("bic_curve"))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means labels per customer (best of ten restarts) with k from the mixture's BIC choice."""
    _, features = customer_features(spark, data_dir)
    k = selection.choose_k(features).k
    model = fit_kmeans(features, RFM_SCALED, max(2, k), restarts=10)
    return label_with(model, features, RFM_SCALED, [KEY]).withColumn("k", F.lit(max(2, k)))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clustering on scaled R, F, M: clusters, noise points, points and the smallest cluster size."""
    _, features = customer_features(spark, data_dir)
    return density_summary(run_density(features, KEY, RFM_SCALED))


def cluster_customers(spark: SparkSession, data_dir: str, method: str = "gmm") -> DataFrame:
    """Cluster label per customer by ``method`` (mixture by default) with its silhouette."""
    _, features = customer_features(spark, data_dir)
    return selection.cluster_customers(features, method)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means, mixture and density clustering scored by sampled silhouette, Davies-Bouldin and Calinski-Harabasz."""
    _, features = customer_features(spark, data_dir)
    return selection.model_comparison(features)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster count and full silhouette of mixture, k-means and density clustering."""
    _, features = customer_features(spark, data_dir)
    return selection.baseline_comparison(features)


def silhouette_over_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled silhouette of k-means for k = 2..10 (four restarts each) and the best k."""
    _, features = customer_features(spark, data_dir)
    return selection.silhouette_over_k(features)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of R, F, M, CLV and health for the segment, scaled to the largest."""
    return explain.feature_importance(customer_table(spark, data_dir))


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, isolation-forest score and the outlier flag (top 5% of scores)."""
    _, features = customer_features(spark, data_dir)
    return isolation.outlier_flags(features, KEY, RFM_SCALED)


def model_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best clustering model and the two most important features, with a sentence each."""
    customers, features = customer_features(spark, data_dir)
    best = selection.model_comparison(features).where("best").first()["model"]
    top = [r["feature"] for r in explain.feature_importance(customers).orderBy("position").limit(2).collect()]
    rows = [(best, top[0] if top else None, top[1] if len(top) > 1 else None,
             f"{best} separates the customer groups best (highest silhouette).",
             f"The strongest drivers of the segments are {', '.join(top)}.")]
    return spark.createDataFrame(rows, "best_model string, top_feature string, second_feature string, "
                                       "model_finding string, feature_finding string")
