"""End-to-end pipeline from landed data in its native formats, through all three layers, to payouts."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import marts, staging, warehouse
from tiffin.plans.options import DEFAULT_OPTIONS, LoadOptions
from tiffin.plans.tables import open_layers
from tiffin.sources.delivery_api import COURIER_FIELDS, DELIVERY_FIELDS, read_responses
from tiffin.sources.landed import read_lines
from tiffin.storage import Layer


class LandedSources(NamedTuple):
    """Locations of the landed sources.

    Attributes:
        orders, restaurants, users: directories of exported documents, one per line.
        couriers, deliveries: directories of delivery API responses, one per file.
        loyalty: ``bonus_ranks``, ``bonus_users`` and ``bonus_outbox``, each a DataFrame or a `JdbcTable`.
    """

    orders: str
    restaurants: str
    users: str
    couriers: str
    deliveries: str
    loyalty: Mapping[str, staging.Source]


def stage_exports(
    orders_dir: str,
    restaurants_dir: str,
    layer: Layer,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Stage the order and restaurant exports, preserving all fields regardless of schema."""
    export_dirs = {
        staging.EXPORTED_ORDERS: orders_dir,
        staging.EXPORTED_RESTAURANTS: restaurants_dir,
    }
    sources = {
        load.feed: read_lines(layer.spark, path) for load, path in export_dirs.items()
    }
    staging.stage_all(sources, layer, list(export_dirs), options)


def settle_from_sources(
    spark: SparkSession,
    sources: LandedSources,
    root: str,
    as_of: datetime,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally load ``sources`` into the layers under ``root`` and return the payouts at ``as_of``."""
    feeds = {
        **{
            load.feed: sources.loyalty[load.feed]
            for load in (staging.RANKS, staging.MEMBERS, staging.EVENTS)
        },
        staging.ORDERS.feed: read_lines(spark, sources.orders),
        staging.RESTAURANTS.feed: read_lines(spark, sources.restaurants),
        staging.USERS.feed: read_lines(spark, sources.users),
        staging.COURIERS.feed: read_responses(spark, sources.couriers, COURIER_FIELDS),
        staging.DELIVERIES.feed: read_responses(
            spark, sources.deliveries, DELIVERY_FIELDS
        ),
    }
    layers = open_layers(spark, root)
    staging.stage_all(feeds, layers.staging, staging.LANDED_LOADS, options)
    warehouse.load_warehouse(layers.staging, layers.warehouse, options=options)
    return marts.settle_month(
        layers.warehouse, layers.marts, as_of, options.on_violation
    )
