"""Streaming jobs and the batch jobs whose results they must equal."""

from __future__ import annotations

from orderflow.plans import batch, streams

STREAM_EQUALS_BATCH = {
    "details_check_job": (streams.details_check_job, batch.details_check),
    "fraud_check_job": (streams.fraud_check_job, batch.fraud_check),
    "inventory_check_job": (streams.inventory_check_job, batch.inventory_check),
    "validation_aggregator_job": (streams.validation_aggregator_job, batch.validation_aggregation),
    "stream_order_failures": (streams.stream_order_failures, batch.orders_failed),
    "stream_order_decisions": (streams.stream_order_decisions, batch.order_decision),
    "stream_reserved_stock_history": (streams.stream_reserved_stock_history, batch.reserved_stock_history),
    "stream_customer_session_spend": (streams.stream_customer_session_spend, batch.customer_session_spend),
    "stream_validation_pass_counts": (streams.stream_validation_pass_counts, batch.validation_pass_counts),
    "stream_available_stock": (streams.stream_available_stock, batch.available_stock),
    "stream_late_order_records": (streams.stream_late_order_records, batch.late_order_records),
    "stream_orders_with_payments": (streams.stream_orders_with_payments, batch.orders_with_payments),
    "notification_job": (streams.notification_job, batch.notification),
    "enrichment_job": (streams.enrichment_job, batch.enrichment),
    "customer_table_merge": (streams.customer_table_merge, batch.customers_latest),
    "stock_table_merge": (streams.stock_table_merge, batch.stock_latest),
}
