"""Flight behaviour models: category classification, usage clustering and identity anomaly detection."""

import math
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.consolidation import filter_to_export_day
from aeroledger.adsb.movement import has_airborne_measurements
from aeroledger.functions.times import utc_date
from aeroledger.learning.outcome import ModelResult
from aeroledger.operators.joins import join_aggregates
from aeroledger.session import run_concurrently
from aeroledger.workspace import materialize

MIN_POINTS = 5

# A quarter of the aircraft, selected by the last hex digit of their ICAO code, form the holdout set.
HOLDOUT_DIGITS = ("0", "4", "8", "c")

# Higher readings are encoder faults and would skew the mean.
MAX_ALTITUDE_FEET = 50_000

USAGE_FEATURES = ("mean_altitude", "mean_speed", "active_days")
USAGE_CLUSTERS = 6
KMEANS_STARTS = 3
AIRCRAFT_PER_TASK = 500_000

# Lower bound on an aircraft type's estimated standard deviation, in feet and knots.
MIN_SPREAD = {"altitude": 1000.0, "speed": 10.0}
MIN_DAYS_PER_TYPE = 5
ANOMALY_THRESHOLD = 5.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def predict_categories(positions: DataFrame) -> ModelResult:
    """Return each airborne aircraft's most reported category as `label`, and the one `predicted` from flight features.

    Uses Gaussian naive Bayes on log-transformed speed, altitude and climb rate, which trains in a single pass.
    The report compares holdout accuracy with a baseline that predicts the holdout set's majority class.
    """
    aircraft = materialize(_build_labelled_features(positions))
    training = aircraft.filter("label IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        predictions = aircraft.withColumn("predicted", F.expr("string(NULL)"))
    else:
        label_indexer = StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ).fit(training)
        model = NaiveBayes(modelType="gaussian", labelCol="class").fit(
            label_indexer.transform(training)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        )
        predictions = label_decoder.transform(model.transform(aircraft))
    rows = predictions.select("icao", "label", "held_out", "predicted")
    report = (
        rows.filter("held_out AND label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.expr("count(*) AS aircraft"),
            F.expr("count_if(predicted = label) AS hits"),
        )
        .selectExpr(
            "ifnull(sum(aircraft), 0) AS held_out_aircraft",
            "sum(hits) / sum(aircraft) AS accuracy",
            "max(aircraft) / sum(aircraft) AS baseline_accuracy",
        )
    )
    return ModelResult(rows, report)


def cluster_by_usage(
    positions: DataFrame, num_clusters: int = USAGE_CLUSTERS
) -> ModelResult:
    """Assign each airborne aircraft a `cluster` based on standardised altitude, speed and number of active days.

    Uses the lowest-cost model from several k-means initialisations. The report gives each cluster's size and centroid.
    """
    aircraft = materialize(
        positions.filter(has_airborne_measurements())
        .groupBy("icao", utc_date("event_time"))
        .agg(
            F.expr("count(*) AS points"),
            F.expr("sum(alt_baro) AS feet"),
            F.expr("sum(ground_speed) AS knots"),
        )
        .groupBy("icao")
        .agg(
            F.expr("sum(feet) / sum(points) AS mean_altitude"),
            F.expr("sum(knots) / sum(points) AS mean_speed"),
            F.expr("count(*) AS active_days"),
            F.expr("sum(points) AS points"),
        )
        .filter(f"points >= {MIN_POINTS}")
    )
    stats_exprs = (f"array(avg({name}), stddev_pop({name}))" for name in USAGE_FEATURES)
    num_aircraft, *feature_stats = aircraft.selectExpr("count(*)", *stats_exprs).first()
    if any(stddev for _, stddev in feature_stats):
        scaled_features = (
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(USAGE_FEATURES, feature_stats)
        )
        features_df = aircraft.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        assignments = _fit_best_kmeans(
            features_df, num_aircraft, num_clusters
        ).transform(features_df)
    else:
        assignments = aircraft.withColumn("cluster", F.lit(0))
    rows = assignments.select("icao", *USAGE_FEATURES, "cluster")
    centroid_exprs = (F.expr(f"avg({name}) AS {name}") for name in USAGE_FEATURES)
    return ModelResult(
        rows,
        rows.groupBy("cluster").agg(F.expr("count(*) AS aircraft"), *centroid_exprs),
    )


def score_identity_anomalies(positions: DataFrame) -> ModelResult:
    """Score each aircraft-day by how far its cruising altitude and speed deviate from those of its reported type.

    Each type's baseline uses medians and interquartile ranges, so it is robust to misidentified aircraft. The `score`
    is a distance in standard deviations, or null for a type with too few days. The report counts suspect days.
    """
    aircraft_days = materialize(
        filter_to_export_day(positions)
        .filter(has_airborne_measurements() & (F.col("t") != ""))
        .groupBy("icao", "day", F.expr("t AS type_code"))
        .agg(
            F.expr("count(*) AS points"),
            F.expr("percentile_approx(alt_baro, 0.75) AS altitude"),
            F.expr("percentile_approx(ground_speed, 0.75) AS speed"),
        )
        .filter(f"points >= {MIN_POINTS}")
    )
    type_baselines = aircraft_days.groupBy("type_code").agg(
        F.expr("count(*) AS days"),
        *(
            F.expr(
                f"percentile_approx(double({name}), array(0.25, 0.5, 0.75)) AS {name}_norm"
            )
            for name in MIN_SPREAD
        ),
    )

    def robust_zscore(name: str) -> str:
        scale = f"greatest(({name}_norm[2] - {name}_norm[0]) / {_NORMAL_IQR}, {MIN_SPREAD[name]})"
        return f"({name} - {name}_norm[1]) / {scale}"

    rows = (
        join_aggregates(
            aircraft_days,
            type_baselines.filter(f"days >= {MIN_DAYS_PER_TYPE}"),
            ["type_code"],
        )
        .selectExpr(
            *aircraft_days.columns,
            *(f"{name}_norm[1] AS typical_{name}" for name in MIN_SPREAD),
            f"hypot({robust_zscore('altitude')}, {robust_zscore('speed')}) AS score",
        )
        .selectExpr("*", f"(score >= {ANOMALY_THRESHOLD}) IS TRUE AS suspect")
    )
    return ModelResult(
        rows,
        rows.selectExpr(
            "count(score) AS scored_days", "count_if(suspect) AS suspect_days"
        ),
    )


def _build_labelled_features(positions: DataFrame) -> DataFrame:
    """Compute each aircraft's `label` (from all rows) and `features` (from airborne rows) in a single scan."""
    sum_exprs = {
        "points": "1",
        "knots": "abs(ground_speed)",
        "feet": f"least(greatest(alt_baro, 0), {MAX_ALTITUDE_FEET})",
        "climb": "abs(bigint(vertical_rate))",
    }
    feature_exprs = (
        "top_knots",
        "knots / points",
        "feet / points",
        "ifnull(climb, 0) / points",
    )
    return (
        positions.withColumn("flying", has_airborne_measurements())
        .groupBy("icao", F.expr("nullif(aircraft_category, '') AS label"))
        .agg(
            F.expr("count(*) AS reports"),
            F.expr("max(abs(ground_speed)) FILTER (WHERE flying) AS top_knots"),
            *(
                F.expr(f"sum({value}) FILTER (WHERE flying) AS {name}")
                for name, value in sum_exprs.items()
            ),
        )
        .groupBy("icao")
        .agg(
            F.expr(
                "min_by(label, struct(-reports, label)) FILTER (WHERE label IS NOT NULL) AS label"
            ),
            F.expr("max(top_knots) AS top_knots"),
            *(F.expr(f"sum({name}) AS {name}") for name in sum_exprs),
        )
        .filter(f"points >= {MIN_POINTS}")
        .select(
            "icao",
            "label",
            F.expr(f"right(icao, 1) IN {HOLDOUT_DIGITS} AS held_out"),
            array_to_vector(
                F.array(*(F.expr(f"log1p({feature})") for feature in feature_exprs))
            ).alias("features"),
        )
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_aircraft: int, num_clusters: int
) -> KMeansModel:
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = max(2, math.ceil(num_aircraft / AIRCRAFT_PER_TASK))
    training = materialize(
        features_df.repartition(num_partitions, "icao")
        .sortWithinPartitions("icao")
        .select("features")
    )
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        for seed in range(KMEANS_STARTS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, training) for estimator in estimators),
    )
    # Round the cost so floating-point noise between runs that find the same clusters cannot change the cluster IDs.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.8g}"))
