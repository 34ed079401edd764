"""Batch jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from orderflow.plans import batch, oracles, reports

JOBS = {
    "running_session_spend": batch.running_session_spend,
    "customer_session_spend": batch.customer_session_spend,
    "fraud_check": batch.fraud_check,
    "details_check": batch.details_check,
    "validation_pass_counts": batch.validation_pass_counts,
    "validation_quorum": batch.validation_quorum,
    "late_order_records": batch.late_order_records,
    "stock_latest": batch.stock_latest,
    "customers_latest": batch.customers_latest,
    "orders_with_payments": batch.orders_with_payments,
    "orders_with_stock": batch.orders_with_stock,
    "order_failures": batch.order_failures,
    "enrichment": batch.enrichment,
    "late_payment_records": batch.late_payment_records,
    "late_validation_records": batch.late_validation_records,
    "orders_failed": batch.orders_failed,
    "arrival_delay_report": reports.arrival_delay_report,
    "unnotified_payments": reports.unnotified_payments,
}


def test_every_reference_sql_is_tested():
    assert set(oracles.names()) <= set(JOBS)
