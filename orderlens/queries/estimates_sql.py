"""DuckDB SQL for the discount-profit regression, the only model expressible in SQL."""

from orderlens.queries.inputs_sql import WITH_LINES

DISCOUNT_PROFIT_REGRESSION = f"""{WITH_LINES}
SELECT sub_category, count(*) AS line_count,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT sub_category, discount_percent::DOUBLE AS x, profit::DOUBLE AS y FROM lines)
WHERE y IS NOT NULL GROUP BY sub_category"""
