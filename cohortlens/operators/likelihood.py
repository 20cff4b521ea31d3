"""A learned induction score: a random forest on career profiles.

The report ranks players by one number against one bar.  A learned score
instead weighs career rate, playing time and position together the way past
ballots did: it is fitted on players who have appeared on a ballot for
players (label: inducted as a player) and then scores every profiled player, so
non-inducted players can be ordered by how much they look like inductees.

Everything runs as Spark ML stages: the position index is a distributed
aggregate, and each level of tree growing sums split statistics over all
partitions.  Ballot vote shares are not features: they decide the label.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training rows are laid out in this many hash partitions of player_id, each
# sorted by id: tree bootstraps draw per partition, so a fixed layout gives the
# same model whatever the session's shuffle settings or the input file splits.
TRAIN_PARTITIONS = 64

# Numeric model inputs built from a profile row by ``features``.
NUMERIC_FEATURES = ("woba_in", "log_ab", "log_games", "last_year_in")


def ballot_players(halloffame: DataFrame, category: str | None = "Player") -> DataFrame:
    """``player_id, ballots, elected``: people with at least one ballot row (in ``category`` when set)."""
    rows = halloffame if category is None else halloffame.where(F.col("category") == F.lit(category))
    return rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("ballots"), F.max(F.col("inducted") == "Y").alias("elected")
    )


def features(prof: DataFrame) -> DataFrame:
    """Profile columns plus the numeric model inputs; NULL inputs read as 0."""
    return prof.select(
        "*",
        F.coalesce(F.col("woba"), F.lit(0.0)).alias("woba_in"),
        F.log1p(F.coalesce(F.col("total_ab"), F.lit(0)).cast("double")).alias("log_ab"),
        F.log1p(F.coalesce(F.col("games"), F.lit(0)).cast("double")).alias("log_games"),
        F.coalesce(F.col("last_year"), F.lit(0)).cast("double").alias("last_year_in"),
        F.coalesce(F.col("most_played_position"), F.lit("none")).alias("position_in"),
    )


def pipeline(num_trees: int = 60, max_depth: int = 6, seed: int = 7) -> Pipeline:
    """Position one-hot + numeric inputs -> random forest of probability trees.

    Trees keep the score bounded outside the training range: a player with a
    handful of at-bats and an extreme rate lands in a low-playing-time leaf
    instead of being extrapolated along a linear rate coefficient, and the
    rate x playing-time interaction needs no hand-made feature.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="position_in", outputCol="position_ix", handleInvalid="keep", stringOrderType="alphabetAsc"
            ),
            OneHotEncoder(inputCols=["position_ix"], outputCols=["position_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "position_vec"], outputCol="features"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol="label",
                numTrees=num_trees,
                maxDepth=max_depth,
                minInstancesPerNode=5,
                seed=seed,
            ),
        ]
    )


def training_rows(prof: DataFrame, ballots: DataFrame, cutoff: int) -> DataFrame:
    """Ballot players retired before ``cutoff`` with ``label`` 1.0 when these ballots elected them."""
    return (
        features(prof.join(ballots.select("player_id", "elected"), "player_id"))
        .where(F.col("last_year") < cutoff)
        .withColumn("label", F.coalesce("elected", F.lit(False)).cast("double"))
    )


def fit(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline; the training rows are kept in memory (spilling to disk)
    for the repeated passes of tree growing and released afterwards."""
    train = (
        train.repartition(TRAIN_PARTITIONS, "player_id")
        .sortWithinPartitions("player_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return pipeline(**params).fit(train)
    finally:
        train.unpersist()


def score(model: PipelineModel, prof: DataFrame) -> DataFrame:
    """Profile columns plus ``score``: the model's probability of induction.

    When no training row was inducted the model knows one class and its
    probability vector has one entry; the score is then 0.
    """
    out = model.transform(features(prof))
    p_inducted = F.try_element_at(vector_to_array("probability"), F.lit(2))
    return out.select(*prof.columns, F.coalesce(p_inducted, F.lit(0.0)).alias("score"))
