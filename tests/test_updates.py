"""Test that merging new record versions preserves IDs and that batch replays are idempotent."""

from functools import partial

import pytest

from tests.support import values
from tiffin.plans import model, staging, tables, updates
from tiffin.plans.options import LoadOptions
from tiffin.sources.feeds import Feeds


def restaurant_versions(feeds):
    return model.restaurant_rows(
        staging.RESTAURANTS.versions(feeds["restaurant_docs"]), "fetched_at"
    )


def stage_orders_in_update_mode(documents, table):
    staging.StagingRun(
        staging.ORDERS, table, LoadOptions(on_conflict="update")
    ).take_all(documents)


def number_orders(documents, table):
    updates.insert_new_keys(documents.selectExpr("object_id", "1 AS load_no"), table)


@pytest.mark.parametrize(
    ("spec", "read", "merge"),
    [
        (
            tables.RESTAURANTS,
            restaurant_versions,
            partial(updates.merge_latest, order=["active_from"]),
        ),
        (
            tables.STG_ORDERS,
            lambda feeds: feeds["order_docs"],
            stage_orders_in_update_mode,
        ),
        (updates.ORDER_KEYS, lambda feeds: feeds["order_docs"], number_orders),
        (
            updates.MENU_HISTORY,
            lambda feeds: feeds["restaurant_docs"],
            updates.merge_menus,
        ),
    ],
    ids=["restaurants", "orders", "keys", "menus"],
)
def test_merge_preserves_ids_and_is_idempotent(
    spark, layers, messy_feeds, spec, read, merge
):
    df = read(Feeds(spark, messy_feeds))
    table = layers.warehouse.table(spec)
    key_cols = [name for name in table.read().columns if name in ("id", *spec.key)]
    early_df = df.filter("year(fetched_at) < 2024")
    late_df = df.filter("year(fetched_at) >= 2024")

    merge(early_df, table)
    existing_keys = set(values(table.read(), *key_cols))
    merge(late_df, table)
    assert table.progress.batch == 2 and existing_keys <= set(
        values(table.read(), *key_cols)
    )

    progress = table.progress
    for batch_df in (late_df, early_df):
        merge(batch_df, table)
    assert table.progress == progress
