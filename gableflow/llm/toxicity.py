"""Train the toxicity classifier on a bounded sample, and use it to score or filter a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    xxhash64,
)

from gableflow.llm.batches import limit_arrow_batch_size, broadcast_model
from gableflow.llm.toxicity_model import NetworkSettings, ToxicityModel
from gableflow.session import create_local_df

THRESHOLD = 0.5


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 20% holdout set excluded from training. Null ids have no label and are held out."""
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(True))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    characters_per_class: int = 8_000_000,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train the classifier to predict `labels.toxic` (0 or 1) on a sample of documents outside the holdout set.

    Full texts are sampled from each class in id hash order, up to `rows_per_class` and `characters_per_class`.
    Only this sample is collected to the driver, and it does not depend on input partitioning or row order. Null
    labels and texts are skipped, identical texts are deduplicated, and an id with conflicting labels counts as toxic.
    """
    train_labels = (
        labels.filter(~is_held_out(col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    clean, toxic = (
        train_labels.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    train_docs = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    deduped_docs = train_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    cumulative_chars = F.sum(length("text")).over(
        Window.partitionBy("toxic").orderBy(*sort_keys, "text")
    )
    sample = (
        deduped_docs.filter(length("text") <= characters_per_class)
        .withColumn("so_far", cumulative_chars)
        .filter(col("so_far") <= characters_per_class)
        .toArrow()
        .sort_by("text")
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str
) -> Column:
    """Return the maximum score, from 0 to 1, over the sliding windows of a text of any length.

    Null texts and texts with no words score 0.
    """
    limit_arrow_batch_size(spark)
    model_bc = broadcast_model(spark, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.score(texts))

    return arrow_udf(score, "double")(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `held_out`, `score` and `predicted` for every input row, regardless of its id.

    Other input columns are ignored.
    """
    score = toxicity_score(docs.sparkSession, model, "text")
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and without a shuffle. Null and empty texts are kept."""
    return docs.filter(toxicity_score(docs.sparkSession, model, "text") < threshold)


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    create_local_df(spark, [(model.to_bytes(),)], "model binary").write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    return ToxicityModel.from_bytes(spark.read.parquet(path).first()["model"])
