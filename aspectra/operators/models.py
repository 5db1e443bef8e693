"""Models over the per-review aspect vectors.

All training is distributed: the regression reduces the data to a
(leaves + 1)-square Gram matrix in one aggregate, and the classifier and
clustering use Spark ML estimators, which aggregate gradients and centroids
across tasks.  Only fixed-size summaries (a 20 x 20 matrix, model weights,
k centroids) reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectra.functions.parsing import BANDS
from aspectra.session import cut_lineage
from aspectra.sources.taxonomy import Taxonomy


def aspect_score_regression(scored: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Least-squares weights of score on the leaf hits, plus an intercept.

    Solves the normal equations with a pseudo-inverse, which gives the
    minimum-norm solution when the leaves are collinear (for example a leaf
    that is never hit).  Returns (term, coef); no rows without reviews.
    """
    spark = scored.sparkSession
    leaves = list(taxonomy.leaves)
    xs = [F.lit(1.0)] + [F.get("hits", a.idx).cast("double") for a in leaves]
    y = F.col("score").cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * y).alias(f"b{i}") for i in range(k)]
    row = scored.agg(*aggs).first()
    schema = "term string, coef double"
    if not row or not row["n"]:
        return spark.createDataFrame([], schema)
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"]
    rhs = np.array([row[f"b{i}"] for i in range(k)], dtype=float)
    coef = np.linalg.pinv(gram, rcond=1e-10, hermitian=True) @ rhs
    names = ["intercept"] + [a.key for a in leaves]
    return spark.createDataFrame([(n, float(c)) for n, c in zip(names, coef)], schema)


def _features(scored: DataFrame) -> DataFrame:
    return scored.withColumn("features", array_to_vector(F.transform("hits", lambda x: x.cast("double"))))


def held_out(keys: list[str], percent: int) -> Column:
    """A stable split: a row is held out when the hash of its key falls in the last ``percent``."""
    return F.pmod(F.xxhash64(*keys), F.lit(100)) >= F.lit(100 - percent)


def band_classifier(scored: DataFrame, *, keys=("file_name", "line_no"), held_out_percent: int = 20,
                    max_iter: int = 50, reg: float = 0.0) -> DataFrame:
    """Train multinomial logistic regression on the aspect vectors; score held-out reviews.

    Reviews are split by a hash of their key, so the split is stable across
    runs and retries.  Returns the held-out reviews with their predicted
    band and its probability.
    """
    labels = F.create_map(*[x for i, b in enumerate(BANDS) for x in (F.lit(b), F.lit(float(i)))])
    data = _features(scored).withColumn("label", F.element_at(labels, F.col("band")))
    test = held_out(list(keys), held_out_percent)
    model = LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial").fit(
        data.where(~test))
    names = F.array(*[F.lit(b) for b in BANDS])
    scored_out = model.transform(data.where(test))
    return scored_out.select(
        *keys,
        "band",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_band"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


#: Clustering keeps vectors in memory, about half a kilobyte each, in parts of about so many.
VECTORS_PER_PART = 250_000


def review_clusters(scored: DataFrame, taxonomy: Taxonomy, *, k: int = 6, seed: int = 7,
                    max_iter: int = 30) -> DataFrame:
    """Cluster reviews by their aspect vectors (k-means on log1p of the hits).

    Returns one row per cluster and aspect: the cluster's size, its share of
    all reviews and the mean hits of each aspect in it.  Reviews are scored
    once, and the vectors of large partitions are dealt into smaller ones.
    """
    # A place has the number of the row's partition in its upper bits.
    stored = cut_lineage(scored.select("hits", F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", 33).cast("int")
    sizes = stored.groupBy(part.alias("part")).count().agg(F.max("part"), F.max("count")).first()
    last, most = (n or 0 for n in sizes)
    pieces = max(1, -(-most // VECTORS_PER_PART))
    dealt = stored.repartitionById((last + 1) * pieces, (part * pieces + F.col("place") % pieces).cast("int"))
    vectors = dealt.sortWithinPartitions("place").withColumn(
        "features", array_to_vector(F.transform("hits", lambda x: F.log1p(x.cast("double")))))
    model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(vectors)
    assigned = model.transform(vectors).select(F.col("prediction").alias("cluster"), "hits")
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.avg(F.get("hits", a.idx)).alias(f"m{a.idx}") for a in taxonomy.aspects],
    )
    shares = sums.withColumn(
        "share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))  # k rows
    structs = [F.struct(F.lit(a.idx).alias("aspect_idx"), F.lit(a.key).alias("aspect"),
                        F.col(f"m{a.idx}").alias("mean_hits")) for a in taxonomy.aspects]
    return shares.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("reviews").cast("bigint").alias("reviews"),
        "share",
        F.inline(F.array(*structs)),
    )
