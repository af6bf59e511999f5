"""Keeping the best sellers current from only the totals that each batch changes.

The *leaders* are the top of the ranking, with some to spare (Yi et al., "Efficient maintenance of
materialized top-k views", 2003). Whatever a batch leaves alone and is no leader ranks below the
last leader, so those leaders and changed products that reach that rank are again the top of the
ranking. All totals are read only when returns or unknown products leave too few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import TOTALS_SCHEMA
from tillhouse.marts.products import TOP_PRODUCT_COUNT, best_sellers
from tillhouse.operators.frames import top_k
from tillhouse.runtime.scratch import materialize, materialize_with_count
from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake
from tillhouse.streaming.history import BatchHistory

MAX_LEADERS = 100

CHANGED_TOTALS = Table("changed_totals", {"product_id": "bigint", **TOTALS_SCHEMA})
BEST_SELLERS = Table("leaders", CHANGED_TOTALS.columns)


def update_best_sellers(
    state: Lake, changed_df: DataFrame, products: DataFrame, batch_id: int
) -> DataFrame:
    """Save the updated totals of the products sold in a batch, and return the overall top ten.

    Retries are idempotent because they start from the same earlier batches.
    """

    def save_top_candidates(totals_df: DataFrame) -> DataFrame:
        state.write_batch(
            BEST_SELLERS,
            top_k(totals_df, MAX_LEADERS, _build_ranking_key().desc()),
            batch_id,
        )
        return state.read_batch(BEST_SELLERS, batch_id)

    state.write_batch(CHANGED_TOTALS, changed_df, batch_id)
    candidates_df = changed_df = state.read_batch(CHANGED_TOTALS, batch_id)
    if batch_id:
        previous_df = state.read_batch(BEST_SELLERS, batch_id - 1)
        cutoff = previous_df.agg(F.min(_build_ranking_key())).scalar()
        candidates_df = _get_latest_totals(previous_df.union(changed_df)).filter(
            _build_ranking_key() >= cutoff
        )
    top_df, row_count = materialize_with_count(
        best_sellers(save_top_candidates(candidates_df), products), "best"
    )
    if row_count == TOP_PRODUCT_COUNT:
        return top_df

    versions_df = (
        BatchHistory(state, state).before(CHANGED_TOTALS, batch_id).union(changed_df)
    )
    totals_df = materialize(_get_latest_totals(versions_df), "totals")
    save_top_candidates(totals_df)
    return best_sellers(totals_df, products)


def _build_ranking_key() -> Column:
    return F.struct(
        "total_items_sold", "total_revenue", F.bitwise_not("product_id").alias("tie")
    )


def _get_latest_totals(versions_df: DataFrame) -> DataFrame:
    """Return the latest totals for each product, identified by the highest `orders_count`."""
    latest = F.max(F.struct("orders_count", "total_revenue", "total_items_sold")).alias(
        "newest"
    )
    totals_df = versions_df.groupBy("product_id").agg(latest)
    return CHANGED_TOTALS.conform(totals_df.select("product_id", "newest.*"))
