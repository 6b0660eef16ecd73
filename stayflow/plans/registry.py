"""Catalogue of the named queries, for command-line runs and tests."""

from __future__ import annotations

from stayflow.plans import  catalog, changes, listings, reports, sources

QUERIES = {
    "dashboard_overview": reports.dashboard_overview,
    "cottage_activity": reports.cottage_activity,
    "monthly_revenue": reports.monthly_revenue,
    "revenue_report": reports.revenue_report,
    "occupancy_report": reports.occupancy_report,
    "cottage_booking_counts": reports.cottage_booking_counts,
    "package_summary": reports.package_summary,
    "package_popularity": reports.package_popularity,
    "booking_stats": reports.booking_stats,
    "payment_stats": reports.payment_stats,
    "booking_funnel": reports.booking_funnel,
    "daily_payment_revenue": reports.daily_payment_revenue,
    "safari_enquiry_counts": reports.safari_enquiry_counts,
    "safari_summary": reports.safari_summary,
    "safari_stats": reports.safari_stats,
    "payment_reconciliation": reports.payment_reconciliation,
    "approx_distinct_clients_daily": reports.approx_distinct_clients_daily,
    "approx_stay_length_percentiles": reports.approx_stay_length_percentiles,
    "cottage_catalog": catalog.cottage_catalog,
    "package_catalog": catalog.package_catalog,
    "safari_catalog": catalog.safari_catalog,
    "user_profiles": catalog.user_profiles,
    "staff_users": catalog.staff_users,
    "price_list": catalog.price_list,
    "validate_booking_requests": catalog.validate_booking_requests,
    "validate_booking_changes": catalog.validate_booking_changes,
    "resolve_cottages": catalog.resolve_cottages,
    "lookup_active_packages": catalog.lookup_active_packages,
    "guest_contacts": listings.guest_contacts,
    "booking_details": listings.booking_details,
    "booking_documents": listings.booking_documents,
    "guest_history": listings.guest_history,
    "booking_safaris": listings.booking_safaris,
    "booking_payments": listings.booking_payments,
    "recent_user_bookings": listings.recent_user_bookings,
    "recent_bookings": listings.recent_bookings,
    "search_bookings": listings.search_bookings,
    "search_user_bookings": listings.search_user_bookings,
    "search_payments": listings.search_payments,
    "search_users": listings.search_users,
    "page_totals": listings.page_totals,
    "confirmation_payloads": listings.confirmation_payloads,
    "set_booking_status": changes.set_booking_status,
    "set_payment_status": changes.set_payment_status,
    "open_payment_orders": changes.open_payment_orders,
    "verify_payment_signatures": changes.verify_payment_signatures,
    "settle_payments": changes.settle_payments,
    "settle_gateway_callbacks": changes.settle_gateway_callbacks,
    "fail_payments": changes.fail_payments,
    "confirm_offline": changes.confirm_offline,
    "insert_catalog": changes.insert_catalog,
    "insert_admin_catalog": changes.insert_admin_catalog,
    "insert_missing_cottages": changes.insert_missing_cottages,
    "replace_cottages": changes.replace_cottages,
    "replace_packages": changes.replace_packages,
    "replace_safaris": changes.replace_safaris,
    "patch_cottages": changes.patch_cottages,
    "update_profiles": changes.update_profiles,
    "set_user_roles": changes.set_user_roles,
    "update_prices": changes.update_prices,
    "deactivate_cottages": changes.deactivate_cottages,
    "delete_unreferenced": changes.delete_unreferenced,
    "register_users": changes.register_users,
    "cascade_delete": changes.cascade_delete,
    "constraint_violations": sources.constraint_violations,
    "load_reservation_tables": sources.load_reservation_tables,
    "publish_snapshot": sources.publish_snapshot,
    "conform_legacy_tables": sources.conform_legacy_tables,
    "revenue_by_stay_month": reports.revenue_by_stay_month,
}
