"""Z-score scaling with the population standard deviation. MLlib's ``StandardScaler`` only supports the sample one."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, posexplode, stddev_pop, when


def is_vector(dataset: DataFrame, col_name: str) -> bool:
    return isinstance(dataset.schema[col_name].dataType, VectorUDT)


def as_array(dataset: DataFrame, col_name: str) -> Column:
    """Convert a column of MLlib vectors or numeric arrays to ``array<double>``."""
    return (
        vector_to_array(col_name)
        if is_vector(dataset, col_name)
        else col(col_name).cast("array<double>")
    )


class StandardizerModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Standardizes each element of the array or vector ``featuresCol`` as (value - mean) / scale."""

    means = Param(
        Params._dummy(),
        "means",
        "what is subtracted from each feature",
        TypeConverters.toListFloat,
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "what each feature is divided by",
        TypeConverters.toListFloat,
    )

    def __init__(
        self, means: list[float] | None = None, scales: list[float] | None = None
    ):
        super().__init__()
        self._set(means=means or [], scales=scales or [])

    def parameters(self) -> dict[str, list[float]]:
        return {
            "means": self.getOrDefault(self.means),
            "scales": self.getOrDefault(self.scales),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_name = self.getFeaturesCol()
        stats = zip(*self.parameters().values(), strict=True)
        z_scores = [
            f"(`{col_name}`[{i}] - double('{mean}')) / double('{scale}')"
            for i, (mean, scale) in enumerate(stats)
        ]
        if is_vector(dataset, col_name):
            scaled_df = self._transform(
                dataset.withColumn(col_name, vector_to_array(col_name))
            )
            return scaled_df.withColumn(col_name, array_to_vector(col_name))
        return (
            dataset.withColumn(col_name, expr(f"array({', '.join(z_scores)})"))
            if z_scores
            else dataset
        )


class Standardizer(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the mean and standard deviation of each element of ``featuresCol``. Constant features get a scale of 1."""

    def __init__(self, featuresCol: str = "features"):
        super().__init__()
        self._set(featuresCol=featuresCol)

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        has_variance = F.min("value") < F.max("value")
        stats_df = (
            dataset.select(
                posexplode(as_array(dataset, self.getFeaturesCol())).alias(
                    "position", "value"
                )
            )
            .groupBy("position")
            .agg(
                when(has_variance, avg("value"))
                .otherwise(F.min("value"))
                .alias("mean"),
                when(has_variance, stddev_pop("value")).alias("deviation"),
            )
        )
        stats = sorted(stats_df.collect())
        model = StandardizerModel(
            [row.mean for row in stats], [row.deviation or 1.0 for row in stats]
        )
        return self._copyValues(model)
