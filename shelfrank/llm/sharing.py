"""Broadcast objects whose classes are not installed on the executors, caching one copy per worker."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its class definition. Its size must not depend on the data."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Serialises an object with cloudpickle and unpickles as that object.

    Broadcast variables use standard pickle, which would only store a reference to the class.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
