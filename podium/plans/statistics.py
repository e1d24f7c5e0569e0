"""Statistical reports: approximate quantiles and distinct counts, a line fit,
imputation, body-type clusters and a gender classifier.

Approximate reports use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``): each task builds a small sketch per group and
only sketches are shuffled, so neither a large group nor a hot key is ever
gathered in one place. The line fit is a single aggregation of moments per
gender. k-means runs one distributed aggregation per round over the points
and moves only the four centres through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import gender_reading, trim_spaces
from podium.functions.values import GAMES_OPENING_DAY, positive_number
from podium.plans.snapshot import _per_discipline, _with_country, cleaned_athletes
from podium.operators.once import compute_once
from podium.sources.roster_lines import POSITION, csv_field_at, csv_lines

# Sketch accuracy: relative rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Starting centres (height cm, weight kg) of the four body-type clusters.
CLUSTER_START = ((160.0, 55.0), (170.0, 65.0), (180.0, 80.0), (190.0, 100.0))
MAX_ROUNDS = 100


def approx_height_quantiles_by_country(athletes: DataFrame) -> DataFrame:
    """Approximate quartiles of positive heights per country, with the exact count."""
    rows = _with_country(athletes).where(F.col("h").isNotNull())
    q = F.percentile_approx("h", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("athletes"), q.alias("q"))
        .select(
            "country",
            "athletes",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_distinct_names_by_country(lines: DataFrame) -> DataFrame:
    """Lines and approximate distinct upper-cased names per delegation code (CSV field 6)."""
    rows = compute_once(
        csv_lines(lines),
        delegation=trim_spaces(csv_field_at("text", POSITION["country_code"])),
        name=F.upper(trim_spaces(csv_field_at("text", POSITION["name"]))),
    )
    named = rows.where(
        F.col("delegation").isNotNull() & (F.col("delegation") != "") & (F.col("name") != "")
    ).select("delegation", "name")
    return named.groupBy("delegation").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("name", DISTINCT_RSD).alias("distinct_names"),
    )


def approx_median_age_by_discipline(athletes: DataFrame, as_of: str | None = GAMES_OPENING_DAY) -> DataFrame:
    """Approximate median whole-year age per discipline, with the exact count."""
    rows = _per_discipline(athletes, as_of).where(F.col("age").isNotNull())
    return rows.groupBy("discipline").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.percentile_approx("age", 0.5, QUANTILE_ACCURACY).cast("long").alias("median_age"),
    )


def _measured(athletes: DataFrame) -> DataFrame:
    return cleaned_athletes(athletes).where(
        F.col("gender").isNotNull() & F.col("h").isNotNull() & F.col("w").isNotNull()
    )


def weight_on_height_fit(athletes: DataFrame) -> DataFrame:
    """Least-squares line ``weight = intercept + slope * height`` per recognised gender.

    Computed from population covariance and variances, which Spark
    accumulates with numerically stable running updates and merges across
    tasks. For a line fitted with an intercept, R² equals the squared
    correlation; it is null when all weights are equal.
    """
    stats = _measured(athletes).groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("h", "w").alias("cov"),
        F.var_pop("h").alias("var_h"),
        F.var_pop("w").alias("var_w"),
        F.avg("h").alias("mean_h"),
        F.avg("w").alias("mean_w"),
        F.min("h").alias("min_h"),
        F.max("h").alias("max_h"),
    )
    slope = F.col("cov") / F.col("var_h")
    r = F.col("cov") / F.sqrt(F.col("var_h") * F.col("var_w"))
    return stats.where((F.col("n") >= 2) & (F.col("min_h") < F.col("max_h"))).select(
        "gender",
        "n",
        slope.alias("slope"),
        (F.col("mean_w") - slope * F.col("mean_h")).alias("intercept"),
        F.when(F.col("var_w") > 0, r * r).alias("r2"),
    )


def impute_missing_weight(athletes: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Predicted weight, from the gender's line fit, for athletes with a height but no weight.

    ``fit`` is a saved result of ``weight_on_height_fit``; when omitted it
    is computed from the same table. It has at most one row per
    recognised gender, so it is broadcast to the candidates.
    """
    if fit is None:
        fit = weight_on_height_fit(athletes)
    rows = athletes.select(
        "athlete_code",
        gender_reading("gender").alias("gender"),
        positive_number("height").alias("height"),
        positive_number("weight").alias("w"),
    )
    cand = rows.where(F.col("gender").isNotNull() & F.col("height").isNotNull() & F.col("w").isNull())
    joined = cand.join(F.broadcast(fit.select("gender", "slope", "intercept")), "gender")
    return joined.select(
        "athlete_code",
        "gender",
        "height",
        (F.col("intercept") + F.col("slope") * F.col("height")).alias("predicted_weight"),
    )


def _nearest(centres: Sequence[tuple[float, float]]) -> Column:
    """Index of the nearest centre, the lower index on a tie."""
    d = [(F.col("h") - ch) ** 2 + (F.col("w") - cw) ** 2 for ch, cw in centres]
    expr = None
    for i in range(len(d) - 1):
        cond = F.lit(True)
        for j in range(i + 1, len(d)):
            cond = cond & (d[i] <= d[j])
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.otherwise(len(d) - 1)


def body_measure_clusters(
    athletes: DataFrame,
    start: Sequence[tuple[float, float]] = CLUSTER_START,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """k-means on (height, weight) from fixed starting centres.

    Each round assigns every point to its nearest centre and moves each
    centre to the mean of its points (a centre with no points stays). The
    loop stops when no assignment changes, or after ``max_rounds`` rounds.
    Athletes with the same two measures are counted once, up front, so a round
    reads far fewer rows than there are athletes.
    """
    spark = athletes.sparkSession
    points = athletes.select(
        positive_number("height").alias("h"), positive_number("weight").alias("w")
    ).where(F.col("h").isNotNull() & F.col("w").isNotNull())
    pairs = points.groupBy("h", "w").agg(F.count(F.lit(1)).alias("n")).persist()
    centres = [tuple(map(float, c)) for c in start]
    counts = [0] * len(centres)
    before = None
    try:
        for _ in range(max_rounds):
            stats = (
                pairs.groupBy(_nearest(centres).alias("cluster"))
                .agg(
                    F.sum(F.col("h") * F.col("n")).alias("sh"),
                    F.sum(F.col("w") * F.col("n")).alias("sw"),
                    F.sum("n").alias("n"),
                    F.expr("bit_xor(xxhash64(h, w))").alias("members"),
                )
                .collect()
            )
            assigned = {r["cluster"]: (r["n"], r["members"]) for r in stats}
            if assigned == before:
                break
            before, counts = assigned, [0] * len(centres)
            for r in stats:
                counts[r["cluster"]] = r["n"]
                centres[r["cluster"]] = (r["sh"] / r["n"], r["sw"] / r["n"])
    finally:
        pairs.unpersist()
    rows = [(i, c[0], c[1], counts[i]) for i, c in enumerate(centres)]
    return spark.createDataFrame(
        rows, "cluster int, centre_height double, centre_weight double, athletes long"
    )


def gender_features(athletes: DataFrame) -> DataFrame:
    """Per athlete: the gender reading, height and weight with presence flags, and event counts.

    Event names such as ``Women's 100m`` and ``Men's Singles`` carry most
    of the signal; missing measures become 0 with a flag.
    """
    events = F.coalesce(F.col("events"), F.array().cast("array<string>"))
    def starting(prefix: str) -> Column:
        return F.size(F.filter(events, lambda e: F.lower(e).startswith(prefix))).cast("double")

    h = positive_number("height")
    w = positive_number("weight")
    return athletes.select(
        "athlete_code",
        F.col("gender").alias("raw_gender"),
        gender_reading("gender").alias("gender"),
        F.coalesce(h, F.lit(0.0)).alias("height"),
        F.coalesce(w, F.lit(0.0)).alias("weight"),
        h.isNotNull().cast("double").alias("has_height"),
        w.isNotNull().cast("double").alias("has_weight"),
        starting("women's").alias("women_events"),
        starting("men's").alias("men_events"),
        starting("mixed").alias("mixed_events"),
    )


_FEATURES = ["height", "weight", "has_height", "has_weight", "women_events", "men_events", "mixed_events"]


def train_gender_model(features: DataFrame):
    """Logistic regression of ``female`` on the features, trained on recognised rows."""
    train = features.where(F.col("gender").isNotNull()).withColumn(
        "label", (F.col("gender") == "female").cast("double")
    )
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(train)
    return LogisticRegression(maxIter=50, regParam=0.001).fit(assembled)


def predict_gender(model, features: DataFrame) -> DataFrame:
    """``predicted_gender`` and ``female_probability`` for every row of ``features``."""
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(features)
    scored = model.transform(assembled)
    p_female = vector_to_array("probability")[1]
    return scored.select(
        "athlete_code",
        "raw_gender",
        F.when(p_female >= 0.5, "female").otherwise("male").alias("predicted_gender"),
        p_female.alias("female_probability"),
    )


def gender_from_measures(athletes: DataFrame) -> DataFrame:
    """Predicted gender of athletes whose gender field is unrecognised."""
    features = gender_features(athletes)
    model = train_gender_model(features)
    return predict_gender(model, features.where(F.col("gender").isNull()))
