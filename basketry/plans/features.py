"""The preprocessing job: raw invoice lines to the customer feature table.

raw lines -> clean lines -> per-customer roll-up -> lifecycle days
-> z-scores -> three principal scores -> spend / frequency / recency bands.

The roll-up is checkpointed once: every later statistic (reference date,
means, covariances, three global ranks) reads it again, and the
checkpoint both avoids recomputing the line aggregation and cuts lineage,
so a lost executor only costs the customer table, not the line scan.
Everything after the checkpoint reads one row per customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketry.operators.cleaning import clean_transactions, require_columns
from basketry.operators.ranking import with_segments
from basketry.operators.reduction import (
    FeatureModel, SCALED_FEATURES, fit_feature_model, with_scaled, with_scores,
)
from basketry.operators.rollup import customer_rollup, with_lifecycle

CUSTOMER_COLUMNS = (
    "CustomerID", "order_count", "total_quantity", "total_spend", "avg_unit_price",
    "avg_basket_size", "active_months", "shopping_hour_mean", "weekend_purchase_ratio",
    "dominant_country", "customer_lifespan_days", "recency_days",
) + SCALED_FEATURES + ("pca_1", "pca_2", "pca_3", "spend_segment", "frequency_segment",
                       "recency_segment")


@dataclass(frozen=True)
class CustomerFeatures:
    table: DataFrame
    model: FeatureModel


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Roll-up plus lifecycle days (one row per customer).

    The roll-up is checkpointed before the lifecycle step: the reference
    date is a maximum over all customers, and without the checkpoint that
    second branch would recompute the line aggregation from the scan.
    """
    require_columns(lines)
    return with_lifecycle(customer_rollup(clean_transactions(lines)).checkpoint(eager=True))


def build_customer_features(lines: DataFrame, components: int = 3) -> CustomerFeatures:
    """The 28-column customer table and the fitted scaling / PCA model."""
    profiles = customer_profiles(lines)
    model = fit_feature_model(profiles, components=components)
    table = (profiles.transform(with_scaled, model).transform(with_scores, model)
             .transform(with_segments).select(*CUSTOMER_COLUMNS))
    return CustomerFeatures(table, model)


def customer_features(lines: DataFrame) -> DataFrame:
    """The 28-column customer table of ``lines``."""
    return build_customer_features(lines).table
