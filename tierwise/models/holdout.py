"""Deterministic train/test split of accounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"

_HOLDOUT_MODULUS = 5


def holdout_role() -> Column:
    """Assign every fifth account key to ``test`` and the rest to ``train``, in all realms and runs."""
    return when(col("spa_key") % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
