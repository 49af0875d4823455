"""Jobs that rebuild the lookup tables derived from customers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators import gender
from innflow.operators.audiences import combine_customers
from innflow.operators.sizing import broadcast_if_small
from innflow.sources.tables import Warehouse

log = logging.getLogger(__name__)


def _rebuild_table(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    table = warehouse.table(table_name)
    table.replace(df)
    return table.read()


def rebuild_combined_customers(
    guests: DataFrame, signups: DataFrame, quizzes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return ``combined_customers``, with one row per email across all sources."""
    return _rebuild_table(
        warehouse, "combined_customers", combine_customers(guests, signups, quizzes)
    )


def rebuild_gender_lookup(
    guests: DataFrame, given_names: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return ``name_gender`` by looking up guest names in the name dictionary."""
    return _rebuild_table(
        warehouse, "name_gender", gender.lookup_genders(guests, given_names)
    )


def rebuild_enriched_customers(
    customers: DataFrame, given_names: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``name_gender`` and then ``enriched_customers`` from the combined customers.

    Returns ``enriched_customers``, which adds ``gender`` and a ``form_only`` flag for customers
    who appear only in form submissions.
    """
    name_col = "firstname_clean"
    name_genders = gender.lookup_genders(customers, given_names, name_col)
    lookup = _rebuild_table(warehouse, "name_gender", name_genders).withColumnRenamed(
        gender.NAME, name_col
    )
    enriched = customers.join(broadcast_if_small(lookup), name_col, "left").select(
        *customers.columns, "gender", (F.col("guest_count") == 0).alias("form_only")
    )
    return _rebuild_table(warehouse, "enriched_customers", enriched)


def rebuild_gender_predictions(
    guests: DataFrame, given_names: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on the name dictionary, then overwrite and return ``name_gender_predictions``.

    The accuracy on the held-out names is logged and stored in ``name_gender_accuracy``.
    """
    labelled = gender.split_labelled_names(given_names)
    model = gender.fit_suffix_model(labelled.filter(F.col("name_set") == "train"))
    predicted = model.predict(gender.add_unlabelled_names(labelled, guests))
    predictions = _rebuild_table(warehouse, "name_gender_predictions", predicted)

    accuracy = _rebuild_table(
        warehouse,
        "name_gender_accuracy",
        gender.compute_prediction_accuracy(predictions),
    )
    if test_metrics := accuracy.filter(F.col("name_set") == "test").first():
        log.info(
            "accuracy on %d held-out names: %.4f",
            test_metrics.name_count,
            test_metrics.accuracy,
        )
    return predictions
