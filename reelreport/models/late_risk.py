"""Predict at checkout whether a rental will be returned late.

A logistic regression uses the rental duration and the late-return history of the customer, film
and store. The history grows with the data, so it is saved as a table alongside the model and
joined at scoring time instead of being embedded in the model.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.functions.periods import timestamp_ntz_literal
from reelreport.operators.extract import build_inventory_lookup, build_film_lookup
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources

ENTITY_KEYS = ("customer_id", "film_id", "store_id")

# Smoothing prior, in rentals at the overall late rate, so that a short history has little effect.
PRIOR_RENTALS = 20

_HISTORY_SCHEMA = "party string, id bigint, late bigint, timely bigint"
_FEATURES = (
    "log_days_allowed",
    "days_unknown",
    "rate_unknown",
    *(f"{key}_odds" for key in ENTITY_KEYS),
)


def enrich_checkouts(sources: Sources, rentals: DataFrame) -> DataFrame:
    """Return the rentals of known films, enriched with the attributes available at checkout.

    Inventory is joined to film first, so the much larger rentals table is shuffled only once.
    """
    inventory_lookup = build_inventory_lookup(sources.inventory)
    film_lookup = build_film_lookup(sources.film, "rental_rate", "rental_duration")
    inventory_df = join_lookups(
        inventory_lookup.table, film_lookup, spread_by=inventory_lookup.key
    )
    return join_lookups(
        rentals, Lookup(inventory_df, inventory_lookup.key), spread_by="rental_id"
    )


def add_late_label(rentals: DataFrame, payment: DataFrame) -> DataFrame:
    """Add ``late``: whether any payment exceeded the rental rate. Null until returned and paid."""
    max_payments_df = payment.groupBy("rental_id").agg(
        F.max("amount").alias("largest_payment"), F.lit(True).alias("paid")
    )
    late_sql = "IF(paid AND return_date IS NOT NULL, (largest_payment > rental_rate) IS TRUE, NULL)"
    joined_df = rentals.join(max_payments_df, "rental_id", "left")
    return joined_df.selectExpr(*rentals.columns, f"{late_sql} AS late")


def train_late_risk(sources: Sources, cutoff: date | datetime, path: str) -> None:
    """Train on rentals checked out and returned before ``cutoff``, and save to a new ``path``."""
    spark = sources.rental.sparkSession
    cutoff_ts = timestamp_ntz_literal(cutoff)
    is_rented = F.col("rental_date") < cutoff_ts
    is_returned = F.col("return_date") < cutoff_ts
    # The label only needs a non-null return_date, and a constant adds no data to the shuffles.
    returned_df = sources.rental.filter(is_rented & is_returned).withColumn(
        "return_date", cutoff_ts
    )
    labelled_df = materialize(
        add_late_label(enrich_checkouts(sources, returned_df), sources.payment)
        .filter("late IS NOT NULL")
        .selectExpr(
            "rental_id",
            *ENTITY_KEYS,
            "rental_rate",
            "rental_duration",
            "int(late) AS label",
        ),
        "late-examples",
    )
    history_df = (
        labelled_df.withColumn("everyone", F.lit(0))
        .unpivot("label", [*ENTITY_KEYS, "everyone"], "party", "id")
        .groupBy("party", "id")
        .agg(F.sum("label").alias("late"), F.sum(1 - F.col("label")).alias("timely"))
    )
    history_df.write.partitionBy("party").parquet(f"{path}/records")

    # One all-zero example per class keeps the fit well defined when there is no rental history.
    synthetic_df = spark.range(2, numPartitions=1).selectExpr(
        "id", *("0D" for _ in _FEATURES)
    )
    features_df = _add_features(labelled_df, path, in_records=True).select(
        "label", *_FEATURES
    )
    # Fitting evaluates its input four times, so materialize it to avoid recomputing the joins.
    features_df = materialize(features_df, "late-features")
    classifier = LogisticRegression(regParam=1e-4, tol=1e-3, probabilityCol="chances")
    classifier.fit(_assemble_features(features_df.union(synthetic_df))).save(
        f"{path}/classifier"
    )


def score_late_risk(rentals: DataFrame, path: str) -> DataFrame:
    """Add a late-return ``probability`` to ``enrich_checkouts`` rows with the model at ``path``."""
    classifier = LogisticRegressionModel.load(f"{path}/classifier")
    # Hot key detection also scans the rentals, so materialize them to avoid recomputing the joins.
    rentals = materialize(rentals, "checkouts")
    scored_df = classifier.transform(_assemble_features(_add_features(rentals, path)))
    return scored_df.select(
        *rentals.columns, vector_to_array("chances")[1].alias("probability")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def _add_features(rentals: DataFrame, path: str, in_records: bool = False) -> DataFrame:
    """Add the model features. Set ``in_records`` to exclude each rental from its own history."""
    history_df = rentals.sparkSession.read.schema(_HISTORY_SCHEMA).parquet(
        f"{path}/records"
    )
    totals = history_df.filter("party = 'everyone'").first()
    base_rate = (totals.late + 1) / (totals.late + totals.timely + 2) if totals else 0.5
    own_late, own_on_time = (
        (F.col("label"), 1 - F.col("label")) if in_records else (0, 0)
    )

    def build_history_lookup(key: str) -> Lookup:
        columns = f"id AS {key}", f"struct(late, timely) AS {key}_record"
        return Lookup(
            history_df.filter(F.col("party") == key).selectExpr(*columns), key, "left"
        )

    def smoothed_log_odds_ratio(counts: Column) -> Column:
        late_ratio = (counts["late"] - own_late) / (PRIOR_RENTALS * base_rate)
        on_time_ratio = (counts["timely"] - own_on_time) / (
            PRIOR_RENTALS * (1 - base_rate)
        )
        return F.coalesce(F.log1p(late_ratio) - F.log1p(on_time_ratio), F.lit(0.0))

    return join_lookups(
        rentals, *map(build_history_lookup, ENTITY_KEYS), spread_by="rental_id"
    ).withColumns(
        {
            "log_days_allowed": F.log1p(F.greatest("rental_duration", F.lit(0))),
            "days_unknown": F.isnull("rental_duration").cast("double"),
            "rate_unknown": F.isnull("rental_rate").cast("double"),
            **{
                f"{key}_odds": smoothed_log_odds_ratio(F.col(f"{key}_record"))
                for key in ENTITY_KEYS
            },
        }
    )
