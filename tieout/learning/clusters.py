"""Clustering of similar breaks, so that investigators can look for a shared root cause."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    desc,
    explode,
    hour,
    length,
    lit,
    log10,
    lower,
    minute,
    nullif,
    regexp_extract,
    row_number,
    sin,
    struct,
    when,
    xxhash64,
)

from tieout.functions.amounts import total
from tieout.functions.text import words
from tieout.operators.joins import lookup_join
from tieout.operators.ordering import keep_first
from tieout.plans.entries import (
    ENTRY_COLUMNS,
    build_downstream_entries,
    in_period,
    journal_entries,
    build_ledger_entries,
    union_entries,
)
from tieout.plans.extracts import downstream_rows, ledger_rows
from tieout.scope import Scope
from tieout.sources.scratch import write_scratch_table_with_metrics, write_scratch_table
from tieout.sources.tables import Tables

# The ledger has no channel column, so it is derived from system user names. Other users' journals count as manual.
SYSTEM_USER_PATTERN = r"\ASYS_(.+)"
MANUAL_CHANNEL = "manual"

_NUM_WORD_FEATURES = 256
_NUM_ATTRIBUTE_FEATURES = 256


def build_enriched_history(tables: Tables, scope: Scope) -> DataFrame:
    """Return entries for all dates. In-period entries are row-level and include ``description`` and ``channel``.

    The result is used both to explain and to enrich breaks, so each payload is parsed only once.
    """
    system_channel = nullif(
        lower(regexp_extract("userid_create", SYSTEM_USER_PATTERN, 1)), lit("")
    )
    ledger = build_ledger_entries(ledger_rows(tables, scope)).withColumn(
        "channel", coalesce(system_channel, lit(MANUAL_CHANNEL))
    )
    downstream = build_downstream_entries(
        downstream_rows(tables, scope.all_dates(), extra_members=["channel"])
    )
    attributes = {
        name: when(in_period(scope), col(name)) for name in ("description", "channel")
    }
    other_journals = (
        journal_entries(tables, scope.all_dates())
        .filter(~in_period(scope))
        .select(*ENTRY_COLUMNS)
    )
    history = (
        union_entries(ledger, downstream, *attributes)
        .withColumns(attributes)
        .unionByName(other_journals, allowMissingColumns=True)
    )
    return history.drop("document_id", "raw_reference")


def enrich_breaks(breaks: DataFrame, history: DataFrame, scope: Scope) -> DataFrame:
    """Add the ``description`` and ``channel`` of each break's in-period row with the largest gross amount."""
    period_rows = history.filter(in_period(scope)).select(
        "reference_no", "gross", "description", "channel"
    )
    return keep_first(
        lookup_join(period_rows, breaks, ["reference_no"]),
        ["reference_no"],
        [-col("gross")],
    ).drop("gross")


def _with_features(breaks: DataFrame) -> DataFrame:
    """Add the feature vector used for clustering.

    Features are scaled so that a different side, channel or description is comparable to a 12-hour shift in time of
    day or a 100x difference in amount.
    """
    angle = (hour("occurred_at") + minute("occurred_at") / 60) * (2 * math.pi / 24)
    numeric_features = {
        "clock_x": cos(angle) * math.sqrt(0.5),
        "clock_y": sin(angle) * math.sqrt(0.5),
        "magnitude": log10(F.abs("net_amount") + 1) * math.sqrt(0.5),
    }
    encoder = PipelineModel(
        [
            HashingTF(
                inputCol="words",
                outputCol="word_counts",
                numFeatures=_NUM_WORD_FEATURES,
            ),
            Normalizer(inputCol="word_counts", outputCol="wording"),
            FeatureHasher(
                inputCols=["status", "channel"],
                outputCol="traits",
                numFeatures=_NUM_ATTRIBUTE_FEATURES,
            ),
            VectorAssembler(
                inputCols=["wording", "traits", *numeric_features], outputCol="features"
            ),
        ]
    )
    return encoder.transform(
        breaks.withColumns({**numeric_features, "words": words(col("description"))})
    )


def _profile_clusters(assignments: DataFrame) -> DataFrame:
    """Summarize each cluster's size, exposure and most common side, channel and hour, numbering by descending size.

    ``telling_word`` is a word that is both frequent in the cluster and specific to it; the most frequent word alone
    would often be the same in every cluster.
    """
    attributes = {
        "usual_status": array("status"),
        "usual_channel": array("channel"),
        "usual_hour": array(hour("occurred_at").cast("string")),
        "telling_word": F.filter(
            words(col("description")), lambda word: length(word) > 2
        ),
    }
    occurrences = assignments.select(
        "prediction", *(values.alias(name) for name, values in attributes.items())
    )
    occurrences = occurrences.unpivot(
        "prediction", list(attributes), "trait", "values"
    ).withColumn("value", explode("values"))
    count = col("count")
    cluster_share = count / F.sum(count).over(Window.partitionBy("trait", "value"))
    weight = when(col("trait") == "telling_word", count * cluster_share**3).otherwise(
        count
    )
    weighted = (
        occurrences.groupBy("prediction", "trait", "value")
        .count()
        .withColumn("weight", weight)
    )
    top_value = F.min(struct(-col("weight"), "value"))["value"]
    top_attributes = (
        weighted.groupBy("prediction").pivot("trait", list(attributes)).agg(top_value)
    )
    sizes = assignments.groupBy("prediction").agg(
        F.count("*").alias("cluster_size"),
        total(F.abs("net_amount")).alias("cluster_exposure"),
    )
    cluster_id = row_number().over(Window.orderBy(desc("cluster_size"), "prediction"))
    return sizes.join(top_attributes, "prediction").withColumns(
        {"cluster_id": cluster_id, "usual_hour": col("usual_hour").cast("int")}
    )


def cluster_breaks(breaks: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each enriched break to a k-means cluster and attach that cluster's profile."""
    # K-means requires at least two distinct points.
    feature_hash = xxhash64("features")
    encoded, metrics = write_scratch_table_with_metrics(
        _with_features(breaks), varied=F.min(feature_hash) != F.max(feature_hash)
    )
    if metrics["varied"]:
        # The block solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=clusters, seed=seed, tol=0.01, solver="row").fit(encoded)
        assignments = write_scratch_table(
            model.transform(encoded).select(*breaks.columns, "prediction")
        )
    else:
        assignments = encoded.withColumn("prediction", lit(0))
    profiles = write_scratch_table(_profile_clusters(assignments))
    profile_columns = [
        name for name in profiles.columns if name not in ("prediction", "cluster_id")
    ]
    return assignments.join(profiles, "prediction").select(
        "cluster_id", *breaks.columns, *profile_columns
    )
