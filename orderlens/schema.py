"""Marketplace table names and the schemas used by the analyses.

No key constraints are enforced: all columns are nullable, and rows and IDs may be duplicated.
"""

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
MONEY = "decimal(18,2)"
TIMESTAMP = "timestamp_ntz"

CUSTOMERS = "customers_dataset"
ORDERS = "orders_dataset"
REVIEWS = "order_reviews_dataset"
TRANSLATION = "product_category_name_translation"
GEOLOCATION = "geolocation_dataset"
PAYMENTS = "order_payments_dataset"
SELLERS = "sellers_dataset"
ITEMS = "order_items_dataset"
PRODUCTS = "products_dataset"
UPDATES = "order_updates"
FILE_ARCHIVE = "extract_files"

# The nine tables of a full CSV export.
EXTRACT_TABLES = (
    CUSTOMERS,
    ORDERS,
    REVIEWS,
    TRANSLATION,
    GEOLOCATION,
    PAYMENTS,
    SELLERS,
    ITEMS,
    PRODUCTS,
)
KPI_TABLES = (CUSTOMERS, ORDERS, TRANSLATION, PAYMENTS, ITEMS, PRODUCTS)

COLUMNS: dict[str, dict[str, str]] = {
    CUSTOMERS: {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_zip_code_prefix": BIGINT,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    ORDERS: {
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    REVIEWS: {
        "review_id": STRING,
        "order_id": STRING,
        "review_score": BIGINT,
        "review_comment_title": STRING,
        "review_comment_message": STRING,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    TRANSLATION: {
        "product_category_name": STRING,
        "product_category_name_english": STRING,
    },
    GEOLOCATION: {
        "geolocation_zip_code_prefix": BIGINT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": STRING,
        "geolocation_state": STRING,
    },
    PAYMENTS: {
        "order_id": STRING,
        "payment_sequential": BIGINT,
        "payment_type": STRING,
        "payment_installments": BIGINT,
        "payment_value": MONEY,
    },
    SELLERS: {
        "seller_id": STRING,
        "seller_zip_code_prefix": BIGINT,
        "seller_city": STRING,
        "seller_state": STRING,
    },
    ITEMS: {
        "order_id": STRING,
        "order_item_id": BIGINT,
        "product_id": STRING,
        "seller_id": STRING,
        "shipping_limit_date": TIMESTAMP,
        "price": MONEY,
        "freight_value": MONEY,
    },
    PRODUCTS: {
        "product_id": STRING,
        "product_category_name": STRING,
        "product_photos_qty": BIGINT,
        "product_weight_g": DOUBLE,
        "product_length_cm": DOUBLE,
        "product_height_cm": DOUBLE,
        "product_width_cm": DOUBLE,
    },
    UPDATES: {
        "update_id": BIGINT,
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "updated_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    },
    FILE_ARCHIVE: {
        "file_path": STRING,
        "landed_at": TIMESTAMP,
        "content": STRING,
    },
}

# Short names for the columns that most analyses group by.
STATE = "customer_state"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
CATEGORY = "product_category_name_english"
PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def table_ddl(table: str) -> str:
    """Return the table's schema as a Spark DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
