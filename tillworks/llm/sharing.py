"""Broadcast a model together with its code."""

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as its cloudpickled value. A plain broadcast would pickle the class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to each executor once. The model's size must be bounded by its own parameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
