"""Order outcome predicates and the failure rate derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import DELIVERED_AT

# Order statuses are matched exactly. Other spellings and nulls are neither delivered nor failed.
DELIVERED = "delivered"
FAILED_STATUSES = ("unavailable", "canceled")
SHIPPED = "shipped"
KNOWN_STATUSES = (
    "created",
    "approved",
    "processing",
    SHIPPED,
    DELIVERED,
    *FAILED_STATUSES,
)


def is_delivered(status: str = "order_status") -> Column:
    """Check whether an order was delivered; null if the status is null."""
    return F.col(status) == DELIVERED


def is_failed(
    status: str = "order_status", failed: Sequence[str] = FAILED_STATUSES
) -> Column:
    """Check whether an order has one of the ``failed`` statuses; null if the status is null."""
    return F.col(status).isin(*failed)


def is_late() -> Column:
    """Check whether an order was delivered on a later calendar date than estimated."""
    return F.expr(f"date({DELIVERED_AT}) > date(order_estimated_delivery_date)")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("bigint")


def failure_rate(failed: str = "is_failed", delivered: str = "is_delivered") -> Column:
    """Compute failures per 100 deliveries, which can exceed 100.

    With no deliveries, the rate is 100 if there are any failures and 0 otherwise.
    """
    return F.expr(
        f"CASE WHEN {delivered} > 0 THEN 100D * {failed} / {delivered} "
        f"WHEN {failed} > 0 THEN 100D ELSE 0D END"
    )
