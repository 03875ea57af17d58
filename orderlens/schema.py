"""Order line schemas: column names, data types, length limits and null markers."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Prices and the derived amounts of a validated line.
PRICE = DecimalType(10, 2)
# Fits amounts derived from any price and discount percent, and is still 64-bit in Spark and Parquet.
LINE_AMOUNT = DecimalType(18, 2)
# Amounts in query results.
AMOUNT = DecimalType(20, 2)
# Amounts computed from unbounded prices or weights.
WIDE_AMOUNT = DecimalType(38, 2)


class OrderColumn(NamedTuple):
    name: str
    header: str
    data_type: DataType
    max_length: int | None = None


# The 16 export columns: name, CSV header, stored type and maximum string length.
ORDER_COLUMNS = (
    OrderColumn("order_id", "Order Id", LongType()),
    OrderColumn("order_date", "Order Date", DateType()),
    OrderColumn("ship_mode", "Ship Mode", StringType(), 50),
    OrderColumn("segment", "Segment", StringType(), 50),
    OrderColumn("country", "Country", StringType(), 100),
    OrderColumn("city", "City", StringType(), 100),
    OrderColumn("state", "State", StringType(), 100),
    OrderColumn("postal_code", "Postal Code", StringType(), 20),
    OrderColumn("region", "Region", StringType(), 50),
    OrderColumn("category", "Category", StringType(), 50),
    OrderColumn("sub_category", "Sub Category", StringType(), 50),
    OrderColumn("product_id", "Product Id", StringType(), 100),
    OrderColumn("cost_price", "cost price", PRICE),
    OrderColumn("list_price", "List Price", PRICE),
    OrderColumn("quantity", "Quantity", IntegerType()),
    OrderColumn("discount_percent", "Discount Percent", IntegerType()),
)
COLUMN_NAMES = tuple(column.name for column in ORDER_COLUMNS)
HEADER_MAP = {column.header: column.name for column in ORDER_COLUMNS}
MAX_TEXT_LENGTHS = {
    column.name: column.max_length for column in ORDER_COLUMNS if column.max_length
}

# The monetary columns derived during a load, and the clean table's 19 columns in stored order.
DERIVED_COLUMN_NAMES = ("discount", "sale_price", "profit")
CLEAN_COLUMN_NAMES = (
    "order_id",
    "order_date",
    "ship_mode",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "category",
    "sub_category",
    "product_id",
    "quantity",
    "cost_price",
    "list_price",
    "discount_percent",
    "discount",
    "sale_price",
    "profit",
)

# Placeholders that the source order system writes for missing values.
PLACEHOLDERS = ("Not Available", "unknown")

# Strings treated as null: the placeholders above, the empty string, and common spreadsheet and
# DataFrame null markers. Only exact matches count.
NULL_VALUES = (
    *PLACEHOLDERS,
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_LINE_FIELDS = [StructField(column.name, column.data_type) for column in ORDER_COLUMNS]

LINE_SCHEMA = StructType(_LINE_FIELDS)
CLEAN_SCHEMA = StructType(
    [
        StructField(n, PRICE) if n in DERIVED_COLUMN_NAMES else LINE_SCHEMA[n]
        for n in CLEAN_COLUMN_NAMES
    ]
)
EXTRACT_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("batch_id", LongType()),
        *(StructField(name, StringType()) for name in COLUMN_NAMES),
    ]
)
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampType()),
        *_LINE_FIELDS,
    ]
)
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("change_kind", StringType()),
        *_LINE_FIELDS,
    ]
)
SELECTION_SCHEMA = StructType(
    [
        StructField("selection_id", LongType()),
        StructField("order_years", ArrayType(IntegerType())),
        StructField("regions", ArrayType(StringType())),
        StructField("categories", ArrayType(StringType())),
    ]
)
