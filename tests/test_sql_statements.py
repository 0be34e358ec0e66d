"""Every batch job against its SQL statement run on DuckDB, row for row."""

import os

import pytest

from _compare import diff, duck
from coldtrace.plans import analytics, dashboard, pending, quality
from coldtrace.plans import sql_statements as rs

JOBS = {
    "STAGE_INGEST_VALIDATE": pending.stage_ingest_validate,
    "REGISTRY_EXTRACT": pending.registry_extract,
    "REGISTERED_ORDERS": pending.registered_orders,
    "STAGE_STATUS_RECONCILE": pending.stage_status_reconcile,
    "CLASSIFIED_STAGE": pending.classified_stage,
    "PENDING_DETAIL": pending.pending_detail,
    "PENDING_PREFIX_DETAIL": pending.pending_prefix_detail,
    "ZERO_REGISTERED_ORDERS": pending.zero_registered_orders,
    "ZERO_REGISTERED_DETAIL": pending.zero_registered_detail,
    "ZERO_REGISTERED_BY_UF": pending.zero_registered_by_uf,
    "CUTOFF_SPLIT": pending.cutoff_split,
    "CUTOFF_SUMMARY": pending.cutoff_summary,
    "ORDER_SUMMARY": pending.order_summary,
    "ORDER_SUMMARY_TEXT_DATES": pending.order_summary_text_dates,
    "ORDER_SUMMARY_BY_CUTOFF": pending.order_summary_by_cutoff,
    "PENDING_BREAKDOWNS": pending.pending_breakdowns,
    "PENDING_PREFIX_BREAKDOWN": pending.pending_prefix_breakdown,
    "REGISTRY_ONLY_ITEMS": pending.registry_only_items,
    "CURRENT_PENDING_DETAIL": pending.current_pending_detail,
    "ORDER_STATUS_ROLLUP": quality.order_status_rollup,
    "IN_TRANSIT_OVERDUE": quality.in_transit_overdue,
    "STAGE_QUALITY_PROFILE": quality.stage_quality_profile,
    "STAGE_DUPLICATE_ROWS": quality.stage_duplicate_rows,
    "STAGE_KEY_CONFLICTS": quality.stage_key_conflicts,
    "REGISTRY_DANGLING_ITEMS": quality.registry_dangling_items,
    "DEVICE_SERIAL_CONFLICTS": quality.device_serial_conflicts,
    "ORDER_CODE_CONFLICTS": quality.order_code_conflicts,
    "UNKNOWN_STAGE_SERIALS": quality.unknown_stage_serials,
    "LATE_STAGE_ROWS": quality.late_stage_rows,
    "PENDING_BACKLOG_BY_DELIVERY_DAY": quality.pending_backlog_by_delivery_day,
    "PENDING_ORDERS_BY_CLIENT": quality.pending_orders_by_client,
    "DAILY_REGISTRATION_THROUGHPUT": quality.daily_registration_throughput,
    "MODAL_NORMALIZATION": quality.modal_normalization,
    "THERMAL_CLASSIFICATION": quality.thermal_classification,
    "EQUIPMENT_CLASSIFICATION": quality.equipment_classification,
    "DATE_TEXT_FORMATS": quality.date_text_formats,
    "SLA_ROWS": dashboard.sla_rows,
    "SLA_BY_EQUIPMENT": dashboard.sla_by_equipment,
    "SLA_ARES_BY_MONTH": dashboard.sla_ares_by_month,
    "SLA_MONTHLY_TREND": dashboard.sla_monthly_trend,
    "SLA_BY_CLIENT": dashboard.sla_by_client,
    "SNAPSHOT_STAGE": dashboard.snapshot_stage,
    "SNAPSHOT_SLA": dashboard.snapshot_sla,
    "STAGE_PANELS": dashboard.stage_panels,
    "SLA_PANELS": dashboard.sla_panels,
    "REPORT_TOTALS": analytics.report_totals,
}


def test_every_sql_statement_has_a_job():
    names = {n[:-4] for n in dir(rs) if n.endswith("_SQL") and n.isupper()}
    assert names == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql_statement(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(base)
    problem = diff(JOBS[name](spark, base), con, getattr(rs, f"{name}_SQL"))
    assert problem is None, problem
