"""Small hand-built extract rows for unit tests."""

from datetime import datetime, timezone
from decimal import Decimal

from shoplake.sources.extracts import EXTRACT_SCHEMAS
from shoplake.plans.sqlparts import columns

T0 = datetime(2025, 3, 1, 10, 0, tzinfo=timezone.utc)


def ts(day: int, hour: int = 10, minute: int = 0, second: int = 0, micro: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, second, micro, tzinfo=timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


DEFAULTS = {
    "customers": dict(customer_key="CUST-1", first_name="A", last_name="B", email=None, phone=None,
                      country="US", state=None, city=None, postal_code=None, segment="SMB",
                      status="Active", created_ts=T0, modified_ts=T0),
    "inventory": dict(sku="SKU-1", product_name="Item", brand="B", category="Home",
                      unit_price=money(10), currency="USD", current_qty=5, reorder_level=10,
                      status="Active", created_ts=T0, modified_ts=T0),
    "shop_orders": dict(order_number="ORD-1", customer_id=1, order_ts=T0, order_status="Completed",
                        channel="Web", country="US", subtotal_amount=money(10), tax_amount=money(0),
                        shipping_amount=money(5), total_amount=money(15), currency="USD",
                        correlation_id="c", created_ts=T0, modified_ts=T0),
    "order_items": dict(order_id=1, product_id=1, quantity=1, unit_price=money(10),
                        discount_amount=money(0), line_total=money(10), created_ts=T0, modified_ts=T0),
    "payments": dict(order_id=1, payment_ts=T0, payment_method="Card", provider="P0",
                     payment_status="Success", amount=money(15), currency="USD", failure_reason=None,
                     created_ts=T0, modified_ts=T0),
    "product_returns": dict(order_id=1, order_item_id=None, return_ts=T0, return_reason="Damaged",
                            return_status="Requested", refund_amount=money(5), refund_status="Pending",
                            created_ts=T0, modified_ts=T0),
}


def frame(spark, table: str, rows: list[dict]):
    """A typed extract frame; unspecified columns take a plain default."""
    cols = columns(table)
    data = []
    for r in rows:
        full = dict(DEFAULTS.get(table, {}))
        full.update(r)
        data.append(tuple(full.get(c) for c in cols))
    return spark.createDataFrame(data, EXTRACT_SCHEMAS[table])
