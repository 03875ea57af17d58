"""End-to-end tests of every report on eight synthetic CSV rows, against hand-computed results."""

from decimal import Decimal

import pytest

from orderlens.jobs import end_to_end
from orderlens.plans import dashboard, measures
from orderlens.sources import tables
from tests.support import HEADER, collect_tuples, write_files

EXPORT_CSV = f"""{HEADER}
1,2022-01-10,Express,Household,Nowhere,Alder,Calder,93727,West,Furniture,Chairs,P1,400,500,2,2
1,2022-01-10,Express,Household,Nowhere,Alder,Calder,93727,West,Technology,Phones,P2,300,400,1,0
2,2022-02-15,Not Available,Trade,Nowhere,Birch,Wold,98103,West,Furniture,Tables,P3,295,300,3,3
3,2023-01-20,unknown,Trade,Nowhere,Birch,Wold,98103,West,Furniture,Chairs,P4,150,200,1,4
4,2023-02-05,Ground,Household,Nowhere,Alder,Calder,93727,West,Office,Paper,P5,80,100,5,5
5,2023-03-07,Ground,Household,Nowhere,Alder,Calder,93727,West,Office,Paper,P6,70,100,2,5
6,2023-01-25,N/A,School,Nowhere,Cedar,Nene,07102,East,Technology,Phones,P2,500,600,1,1
7,2023-12-31,Overnight,Household,Nowhere,Cedar,Nene,07102,East,Technology,Copiers,P7,700,1000,4,10
"""

# Rows are separated by spaces and fields by commas; an empty field is null.
EXPECTED_ORDERED = {
    "top_products": "P2,994 P7,900 P1,490 P3,291 P4,192 P5,95 P6,95",
    "top_products_per_region": (
        "East,P7,900,1 East,P2,594,2 West,P1,490,1 West,P2,400,2 West,P3,291,3 West,P4,192,4 "
        "West,P5,95,5"
    ),
    "monthly_sales_by_year": "1,890,786 2,291,95 3,0,95 12,0,900",
    "subcategory_growth": (
        "Copiers,0,900,900 Phones,400,594,194 Paper,0,190,190 Tables,291,0,-291 Chairs,490,192,-298"
    ),
    "profit_margin": (
        "Technology,Copiers,900,200,22.22 Office,Paper,190,40,21.05 "
        "Technology,Phones,994,194,19.52 Furniture,Chairs,682,132,19.35 "
        "Furniture,Tables,291,-4,-1.37"
    ),
    "discount_band_profit": "0%,1,100,100 1-2%,2,92,184 3-4%,2,19,38 5%+,3,80,240",
    "top_states": "Nene,1494,294,2 Calder,1080,230,3 Wold,483,38,2",
    "segment_ship_mode": (
        "Household,Overnight,900,200 Household,Express,890,190 Household,Ground,190,40 "
        "School,,594,94 Trade,,483,38"
    ),
    "subcategory_growth_nulls": (
        "Copiers,,900,900 Phones,400,594,194 Paper,,190,190 Tables,291,,-291 Chairs,490,192,-298"
    ),
    "summary": "1,0,8,3057,562,7,19,0.18384,436.714286,1181,1876,0.588484",
}
EXPECTED_UNORDERED = {
    "best_month_per_category": "Furniture,2022-01,490 Office,2023-02,95 Technology,2023-12,900",
    "top_products_per_region_ties": EXPECTED_ORDERED["top_products_per_region"]
    + " West,P6,95,5",
    "best_month_per_category_ties": (
        "Furniture,2022,Jan,490,1 Office,2023,Feb,95,1 Office,2023,Mar,95,1 "
        "Technology,2023,Dec,900,1"
    ),
}


def format_rows(df):
    def format_value(value):
        if isinstance(value, float | Decimal):
            return f"{value:.6f}".rstrip("0").rstrip(".")
        return "" if value is None else str(value)

    return [",".join(map(format_value, row)) for row in collect_tuples(df)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    database = tables.create_temp_database(spark)
    input_dir = write_files(
        tmp_path_factory.mktemp("example"), {"export.csv": EXPORT_CSV}
    )
    end_to_end.run(
        spark, end_to_end.PipelineConfig(input_dir, database, output=database)
    )
    return database


@pytest.fixture
def lines(spark, shop):
    return spark.table(f"{shop}.order_lines")


def test_stored_order_lines_have_expected_values(lines):
    sorted_df = lines.orderBy("order_id", "product_id")
    expected = (
        "10,490,90 0,400,100 9,291,-4 8,192,42 5,95,15 5,95,25 6,594,94 100,900,200"
    )
    assert (
        format_rows(sorted_df.select("discount", "sale_price", "profit"))
        == expected.split()
    )
    assert sorted_df.filter("ship_mode IS NULL").count() == 3
    assert sorted_df.filter("postal_code = '07102'").count() == 2


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_ordered_results(spark, shop, name):
    assert format_rows(spark.table(f"{shop}.{name}")) == EXPECTED_ORDERED[name].split()


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_unordered_results(spark, shop, name):
    assert sorted(format_rows(spark.table(f"{shop}.{name}"))) == sorted(
        EXPECTED_UNORDERED[name].split()
    )


def test_yearly_measures_ignore_grouping_by_year(lines):
    by_year_df = measures.compute_measures(lines, ["order_year"]).orderBy("order_year")
    assert format_rows(
        by_year_df.select("order_year", "total_sales", "sales_2022", "sales_2023")
    ) == [
        "2022,1181,1181,1876",
        "2023,1876,1181,1876",
    ]


def test_matrix_groups_unlisted_years_into_other_column(lines):
    matrix_df = dashboard.month_year_matrix(lines, years=[2023])
    assert matrix_df.columns == [
        "order_month",
        "month_name",
        "sales_2023",
        "sales_other",
    ]
    assert format_rows(matrix_df) == [
        "1,Jan,786,890",
        "2,Feb,95,291",
        "3,Mar,95,",
        "12,Dec,900,",
    ]
