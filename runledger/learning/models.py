"""Persist trained models alongside a store's tables, and prepare their input features."""

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from runledger.functions.sql import aggregate_by
from runledger.sources.store import Snapshot, Table, Transaction

MODEL = "model"
ROWS_PER_TRAINING_TASK = 20_000
MAX_TRAINING_TASKS = 8_192
PREDICTIONS = Table("predictions")
QUALITY = Table("quality")


def save_model(transaction: Transaction, model: Model | None) -> None:
    """Make ``model`` the store's model. None stands for having had nothing to learn from."""
    if model is None:
        transaction.detach(MODEL)
    else:
        model.save(transaction.attach(MODEL))


def load_model[M: Model](snapshot: Snapshot, model_class: type[M]) -> M | None:
    path = snapshot.attachment(MODEL)
    return model_class.load(path) if path else None


def hash_features(df: DataFrame, num_features: int) -> DataFrame:
    """Hash the ``tokens`` array column into a sparse binary ``features`` vector.

    Hashing needs no vocabulary, so the model's size is fixed and unseen values need no handling.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df)


def build_training_set(df: DataFrame, row_count: int, num_features: int) -> DataFrame:
    """Deduplicate rows, record their counts as ``weight`` and apply :func:`hash_features`.

    ``row_count`` is the approximate input size. Estimators aggregate and sample per partition, so
    rows are repartitioned and sorted by value to make the model independent of input order and
    cluster size.
    """
    deduplicated = aggregate_by(df, df.columns, "double(count(*)) AS weight")
    num_partitions = min(1 + row_count // ROWS_PER_TRAINING_TASK, MAX_TRAINING_TASKS)
    repartitioned = deduplicated.repartition(num_partitions, *df.columns)
    return hash_features(repartitioned.sortWithinPartitions(*df.columns), num_features)
