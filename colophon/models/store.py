"""Save and load trained models as data files on shared storage, without using pickle."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from colophon.models.adapters import Model, SparkMlModel
from colophon.models.forest import ForestModel
from colophon.models.linear import LinearModel
from colophon.sources.files import exists


def save_model(
    spark: SparkSession, model: LinearModel | SparkMlModel, path: str
) -> None:
    """Save a trained model to ``path``, which must not already exist."""
    if isinstance(model, LinearModel):
        columns = (
            F.lit(value).alias(name) for name, value in model.as_columns().items()
        )
        spark.range(1, numPartitions=1).select(*columns).write.parquet(path)
    else:
        PipelineModel([model.fitted]).save(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a Spark ML pipeline, or a Parquet table with one logistic model or the nodes of a forest."""
    if exists(spark, f"{path}/stages"):
        return SparkMlModel(PipelineModel.load(path))
    df = spark.read.parquet(path)
    if "node_id" in df.columns:
        return ForestModel.from_table(df)
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold exactly one logistic model")
    return LinearModel.from_row(rows[0])
