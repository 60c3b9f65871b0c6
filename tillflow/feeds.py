"""Definitions of the four event feeds, including the validation rules for sales and expenses."""

from __future__ import annotations

from dataclasses import dataclass

from tillflow import schemas
from tillflow.schemas import ColumnTypes

# An entity's events are ordered by event time, and the later arrival wins a tie. Arrival order is the partition and
# offset for messages, and the ingestion time for typed events. Nulls sort first.
LOG_ORDER = ("event_time", "msg_partition", "msg_offset")
EVENT_ORDER = ("event_time", "ingestion_time", "event_id")


@dataclass(frozen=True, eq=False)
class Feed:
    """An event type with its message key, business fields and archive table."""

    entity: str
    key: str
    fields: ColumnTypes
    archive: str

    @property
    def payload(self) -> ColumnTypes:
        """The full payload schema: ``event_id``, the business fields and ``ingestion_time``."""
        return {"event_id": "string"} | self.fields | {"ingestion_time": "timestamp"}

    def topic(self, env: str) -> str:
        return f"{self.entity}_topic_{env}"


@dataclass(frozen=True, eq=False)
class FactFeed(Feed):
    """A feed of monetary transactions. An event is a valid fact if it has all ``required`` ids and a positive ``amount``.

    ``labels`` lists the free-text columns. ``null_amount_is_fault`` controls whether a null amount alone sends a row
    to quarantine; if false, the amount is treated as not yet known.
    """

    kind: str
    amount: str
    required: tuple[str, ...]
    labels: tuple[str, ...] = ()
    null_amount_is_fault: bool = True


SALES = FactFeed(
    entity="sales",
    key="sales_id",
    fields=schemas.SALE_SCHEMA,
    archive="sale_events",
    kind="sale",
    amount="sales_amount",
    required=("sales_id", "employee_id", "region_id"),
)
EXPENSES = FactFeed(
    entity="expenses",
    key="expense_id",
    fields=schemas.EXPENSE_SCHEMA,
    archive="expense_events",
    kind="expense",
    amount="expense_amount",
    required=("expense_id", "region_id"),
    labels=("expense_type",),
    null_amount_is_fault=False,
)
EMPLOYEES = Feed(
    entity="employees",
    key="employee_id",
    fields=schemas.EMPLOYEE_CHANGE_SCHEMA,
    archive="employee_changes",
)
REGIONS = Feed(
    entity="regions",
    key="region_id",
    fields=schemas.REGION_SCHEMA,
    archive="region_events",
)

FACT_FEEDS = (SALES, EXPENSES)
FEEDS = (SALES, EXPENSES, EMPLOYEES, REGIONS)
