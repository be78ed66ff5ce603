"""Utilities for broadcasting fitted models to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its class definitions, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
