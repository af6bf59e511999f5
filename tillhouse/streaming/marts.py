"""Data marts maintained by streaming aggregation.

Running totals are kept in Spark's state store. There is no watermark, because late-arriving sales
must always be counted. Each micro-batch overwrites the small mart table. If the source table is
replaced, the query fails and recomputes its totals from scratch on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.marts.inputs import Grain, MartInputs
from tillhouse.marts.periods import SALES_MONTHLY_TREND
from tillhouse.marts.products import TOP_PRODUCTS
from tillhouse.plans.staging import select_complete_rows
from tillhouse.schema.staging import STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake
from tillhouse.streaming import runner
from tillhouse.streaming.leaders import update_best_sellers

LIVE_MONTHLY_TREND = Table(
    "live_monthly_trend",
    SALES_MONTHLY_TREND.columns,
    order_key=SALES_MONTHLY_TREND.order_key,
)

LIVE_TOP_PRODUCTS = Table(
    "live_top_products", {"place": "int", **TOP_PRODUCTS.columns}, order_key=("place",)
)


def start_monthly_trend(
    source: Lake, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals as raw staging rows arrive, counting only complete rows as sales."""
    generation = source.generation(STAGING)
    checkpoint_name = _checkpoint_name("monthly-trend", generation)
    staging_df = source.read_stream(STAGING)
    sales_df = select_complete_rows(staging_df).withColumnRenamed(
        "sale_total_price", "total_price"
    )

    def write_mart(totals_df: DataFrame, _batch_id: int) -> None:
        target.replace(LIVE_MONTHLY_TREND, totals_df)

    process_batch = runner.with_generation_check(
        write_mart, source, STAGING, generation
    )
    return runner.start(
        Grain.MONTH.total(sales_df),
        process_batch,
        target,
        checkpoint_name,
        every,
        "complete",
    )


def start_top_products(
    source: Lake, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep the ten best sellers current as fact rows arrive.

    Totals are kept for all products, so one that returns to the list brings its full history. A
    batch passes on only those of the products that it sold.
    """
    generation = source.generation(SALES_FACT)
    checkpoint_name = _checkpoint_name("best-sellers", generation)
    state = runner.get_state_lake(target, checkpoint_name)

    def write_mart(changed_df: DataFrame, batch_id: int) -> None:
        top_df = update_best_sellers(
            state, changed_df, MartInputs(source).products, batch_id
        )
        window = Window.orderBy(
            F.desc("total_units_sold"), F.desc("total_revenue"), "product_id"
        )
        target.replace(
            LIVE_TOP_PRODUCTS, top_df.withColumn("place", F.row_number().over(window))
        )

    totals_df = Grain.PRODUCT.total(source.read_stream(SALES_FACT))
    process_batch = runner.with_generation_check(
        write_mart, source, SALES_FACT, generation
    )
    return runner.start(
        totals_df, process_batch, target, checkpoint_name, every, "update"
    )


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update and return the monthly trend in `target_dir` using available staging rows."""
    target = Lake.at(spark, target_dir)
    start_monthly_trend(Lake(spark, data_dir), target).awaitTermination()
    return target.read_or_empty(LIVE_MONTHLY_TREND)


def stream_top_products(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update and return the best sellers in `target_dir` using available fact rows."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    start_top_products(source, target).awaitTermination()
    return target.read_or_empty(LIVE_TOP_PRODUCTS)


def _checkpoint_name(stream_name: str, generation: str) -> str:
    """Return a checkpoint name that isolates aggregation state per source table generation."""
    return f"{stream_name}-{generation}" if generation else stream_name
