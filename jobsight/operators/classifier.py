"""A role classifier: predict the searched data role of a posting from its
title and description, trained on the role it was searched under.

Spark ML pipeline: tokenize title + description, hash term frequencies,
weight by IDF and fit a multinomial logistic regression. Training and
scoring are distributed; the model is a few hundred thousand coefficients.
Postings are split into training and held-out sets by a hash of their id, so
the split is stable and needs no driver-side sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

FEATURES = 1 << 18


def with_text(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("_text", F.concat_ws(" ", F.coalesce("job_title", F.lit("")),
                                                F.coalesce("job_description", F.lit(""))))


def held_out(col: str = "id", share: int = 5) -> F.Column:
    """One posting in ``share`` is held out, chosen by a hash of its id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(share)) == 0


def fit(train: DataFrame, label: str = "role_searched", max_iter: int = 50) -> PipelineModel:
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    stages = [
        indexer,
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}+#]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=0.01,
                           family="multinomial"),
    ]
    # Read back from the shared folder, the model no longer holds the summary of its
    # training, which can't be sent to executors once the session has observed a write.
    path = scratch_path(train.sparkSession, "role-classifier")
    Pipeline(stages=stages).fit(with_text(train)).save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    # Roles that training never saw have no label, so the indexer would drop their postings.
    scored = PipelineModel(model.stages[1:]).transform(with_text(jobs))
    to_role = IndexToString(inputCol="prediction", outputCol="predicted_role", labels=labels)
    out = to_role.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))
