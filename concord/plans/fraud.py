"""Fraud model over card authorizations, trained with Spark ML.

Rows are distinct authorizations (replays removed).  Reviewed rows (a
``fraud_tag``) are the labelled set; ids divisible by 5 are held out for
evaluation and the model learns from the rest.  Features: the five gate
flags (with a missing-value indicator each), the cleaned channel, the hour
of the request and the log amount.  The fitted pipeline is saved in the
shared folder and used to score every authorization.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from concord.session import output_folder
from concord.sources.tables import read_table
from concord.sources.versions import read_version, write_version

FLAGS = ("system_declined", "basic_fraud", "funds_declined", "fraud_rules_met", "outbound_call")
TRAIN_SCHEMA = T.StructType([
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("test_positives", T.LongType()),
    T.StructField("auc", T.DoubleType()),
])


def authorizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authorizations with model inputs (copies are identical rows)."""
    df = read_table(spark, tables_dir, "auth_requests").dropDuplicates(["auth_id"])
    cols = [F.col("auth_id"), F.col("fraud_tag"),
            F.coalesce(F.lower(F.trim(F.col("channel"))), F.lit("unknown")).alias("channel_clean"),
            F.hour("requested_at").cast("string").alias("hour"),
            F.log1p(F.coalesce(F.abs(F.col("amount")).cast("double"), F.lit(0.0))).alias("log_amount"),
            F.col("amount").isNull().cast("double").alias("amount_missing")]
    for flag in FLAGS:
        cols += [F.coalesce(F.col(flag).cast("double"), F.lit(0.0)).alias(f"{flag}_f"),
                 F.col(flag).isNull().cast("double").alias(f"{flag}_missing")]
    return df.select(*cols)


def held_out(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reviewed rows split by id: divisible by 5 held out, the rest to train."""
    labelled = df.filter(F.col("fraud_tag").isNotNull()).withColumn(
        "label", F.col("fraud_tag").cast("double"))
    test = F.pmod(F.col("auth_id"), F.lit(5)) == 0
    return labelled.filter(~test), labelled.filter(test)


def pipeline() -> Pipeline:
    cats = ["channel_clean", "hour"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                        handleInvalid="keep")
    numeric = ["log_amount", "amount_missing", *[f"{f}_f" for f in FLAGS],
               *[f"{f}_missing" for f in FLAGS]]
    vec = VectorAssembler(inputCols=[*numeric, *[f"{c}_vec" for c in cats]], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0,
                            standardization=True)
    return Pipeline(stages=[idx, enc, vec, lr])


def model_path(spark: SparkSession, tables_dir: str) -> str:
    return output_folder(spark, "fraud_model", tables_dir)


def save_model(model: PipelineModel, path: str) -> None:
    """Save in a folder of its own, then name it in the table of models at
    ``path``; a save that fails leaves the former model in use."""
    folder = f"{path.rstrip('/')}/model-{uuid.uuid4().hex}"
    model.save(folder)
    write_version(SparkSession.active().createDataFrame([(folder,)], "folder string"), path)


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])


def train(spark: SparkSession, tables_dir: str, path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training ids, save, and report quality on held-out ids."""
    train_df, test_df = held_out(authorizations(spark, tables_dir))
    # the optimiser passes over the training rows many times
    train_df = train_df.cache()
    try:
        model = pipeline().fit(train_df)
        train_rows = train_df.count()
    finally:
        train_df.unpersist()
    save_model(model, path or model_path(spark, tables_dir))
    scored = with_score(model, test_df)
    counts = test_df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud_tag")).alias("p")).first()
    auc = None
    if counts.p and counts.p < counts.n:
        # numBins=0: the exact curve over every distinct score (tied
        # scores form one step, counting half), not a 1000-bin sketch
        auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
    report = spark.createDataFrame([(train_rows, counts.n, counts.p, auc)], TRAIN_SCHEMA)
    return model, report


def fraud_model_train(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Train the fraud model; one row of held-out quality figures."""
    return train(spark, tables_dir, path)[1]


def fraud_model_score(spark: SparkSession, tables_dir: str, path: str | None = None,
                      output_path: str | None = None, write: bool = True) -> DataFrame:
    """Score every distinct authorization with the saved model (trained
    first when none is saved).  The scores are written for case review
    (``output_path``, by default a folder per input) and read back."""
    where = path or model_path(spark, tables_dir)
    saved = read_version(spark, where)
    model = PipelineModel.load(saved.first().folder) if saved else train(spark, tables_dir, where)[0]
    scores = with_score(model, authorizations(spark, tables_dir)).select("auth_id", "fraud_score")
    if not write:
        return scores
    return write_version(scores, output_path or output_folder(spark, "fraud_scores", tables_dir))
