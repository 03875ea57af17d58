"""Product-level analyses, whose output size scales with the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from orderlens.functions import dates
from orderlens.functions.dates import REPORT_YEARS, ComparisonYears, sales_column
from orderlens.functions.measures import sales_growth, yoy_growth
from orderlens.functions.money import ratio, total, total_profit, total_sales
from orderlens.operators.ranking import top_n_per_group, with_running_total
from orderlens.schema import AMOUNT


def top_products_per_state_month(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by sales per state and month, with row number ``rn``."""
    totals = lines.groupBy("state", dates.month_start(), "product_id").agg(
        total_sales()
    )
    ranked = top_n_per_group(
        totals, ["state", "month_start"], "total_sales", n, ["product_id"]
    )
    return ranked.select(
        "state",
        dates.order_year_month("month_start"),
        "product_id",
        "total_sales",
        "rn",
    )


def product_growth(
    lines: DataFrame, years: ComparisonYears = REPORT_YEARS
) -> DataFrame:
    """Return each product's year-over-year growth and highest-sales month (earliest if tied)."""
    month = col("month_start")
    sales = col("total_sales")
    monthly_sales = lines.groupBy("product_id", dates.month_start()).agg(total_sales())
    sort_key = when(month.isNotNull() & sales.isNotNull(), struct(-sales, month))
    yearly_sales = {
        sales_column(year): when(F.year(month) == year, sales) for year in years
    }
    return (
        monthly_sales.groupBy("product_id")
        .agg(
            *(total(amount).alias(name) for name, amount in yearly_sales.items()),
            min_by(struct(month, sales), sort_key).alias("best"),
        )
        .select(
            "product_id",
            *yearly_sales,
            sales_growth(years).cast(AMOUNT).alias("growth"),
            yoy_growth(years),
            dates.order_year_month("best.month_start").alias("best_month"),
            col("best.total_sales").alias("best_month_sales"),
        )
    )


def product_revenue_pareto(lines: DataFrame) -> DataFrame:
    """Rank all products with non-null sales and compute their cumulative share of revenue."""
    totals = (
        lines.groupBy("product_id")
        .agg(total_sales())
        .filter(col("total_sales").isNotNull())
    )
    return with_running_total(totals, "total_sales", ["product_id"]).select(
        "product_id",
        "total_sales",
        "rn",
        col("running_total").cast(AMOUNT).alias("running_sales"),
        ratio(col("running_total"), col("grand_total")).alias("running_share"),
    )


def loss_making_products(lines: DataFrame) -> DataFrame:
    """Return products with negative total profit, flagging those that break even at list price."""
    return (
        lines.filter(col("profit").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("profit") < 0).alias("loss_lines"),
            total_sales(),
            total("discount").alias("total_discount"),
            total_profit(),
            (F.sum(col("list_price") - col("cost_price")) >= 0).alias(
                "caused_by_discount"
            ),
        )
        .filter(col("total_profit") < 0)
    )
