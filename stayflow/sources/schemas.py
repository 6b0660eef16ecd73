"""Declared schemas of the stored tables and the change feeds.

Tables are always read with these schemas, never inferred. Money is
``decimal(12,2)``, multipliers ``decimal(3,2)``; timestamps are UTC wall clock
(``timestamp_ntz``) except the access log, whose times carry a zone.
"""

from __future__ import annotations

USERS = (
    "id BIGINT, email STRING, name STRING, first_name STRING, last_name STRING, phone STRING, "
    "password_hash STRING, role STRING, is_active BOOLEAN, date_of_birth DATE, "
    "last_login TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
COTTAGES = (
    "id BIGINT, name STRING, type STRING, description STRING, base_price DECIMAL(12,2), "
    "max_guests INT, amenities ARRAY<STRING>, images ARRAY<STRING>, is_active BOOLEAN, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
PACKAGES = (
    "id BIGINT, name STRING, type STRING, description STRING, price_multiplier DECIMAL(3,2), "
    "includes_safari BOOLEAN, max_safaris INT, is_active BOOLEAN, price DECIMAL(12,2), "
    "duration STRING, inclusions STRING, exclusions STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
SAFARI_TYPES = (
    "id BIGINT, name STRING, description STRING, price DECIMAL(12,2), duration STRING, "
    "max_guests INT, includes ARRAY<STRING>, highlights ARRAY<STRING>, time_slots ARRAY<STRING>, "
    "is_active BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
BOOKINGS = (
    "id BIGINT, booking_reference STRING, user_id BIGINT, cottage_id BIGINT, package_id BIGINT, "
    "check_in_date DATE, check_out_date DATE, adults INT, children INT, total_amount DECIMAL(12,2), "
    "status STRING, payment_status STRING, payment_method STRING, special_requests STRING, "
    "guest_details STRING, admin_notes STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
SAFARI_BOOKINGS = (
    "id BIGINT, booking_id BIGINT, safari_type_id BIGINT, participants INT, date DATE, "
    "time_slot STRING, created_at TIMESTAMP_NTZ"
)
PAYMENTS = (
    "id BIGINT, booking_id BIGINT, amount DECIMAL(12,2), currency STRING, payment_method STRING, "
    "transaction_id STRING, gateway_order_id STRING, gateway_payment_id STRING, "
    "gateway_signature STRING, status STRING, gateway_response STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
SAFARI_ENQUIRIES = "id BIGINT, safari_id BIGINT"

SAFARI_LINE = "STRUCT<safari_id: BIGINT, date: DATE, time_slot: STRING, participants: INT>"

BOOKING_REQUESTS = (
    "request_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, "
    "cottage_type STRING, check_in DATE, check_out DATE, adults INT, children INT, package_id BIGINT, "
    f"safaris ARRAY<{SAFARI_LINE}>, guest_details STRING, payment_method STRING, "
    "total_amount DECIMAL(12,2), special_requests STRING"
)
BOOKING_CHANGES = (
    "change_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, kind STRING, "
    "booking_id BIGINT, booking_reference STRING, status STRING, admin_notes STRING, "
    "payment_status STRING, payment_method STRING, transaction_id STRING, amount DECIMAL(12,2), "
    "gateway_order_id STRING, gateway_payment_id STRING, gateway_signature STRING, error STRING, "
    "guest_details STRING"
)
ENTITY_CHANGES = (
    "change_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, target STRING, "
    "op STRING, target_id BIGINT, name STRING, type STRING, description STRING, "
    "price DECIMAL(12,2), max_guests INT, price_multiplier DECIMAL(3,2), includes_safari BOOLEAN, "
    "max_safaris INT, duration STRING, amenities ARRAY<STRING>, time_slots ARRAY<STRING>, "
    "status STRING, email STRING, first_name STRING, last_name STRING, phone STRING, "
    "password_hash STRING, date_of_birth DATE, role STRING, is_active BOOLEAN, "
    "set_fields ARRAY<STRING>"
)
REQUEST_LOG = (
    "ts TIMESTAMP, client STRING, method STRING, path STRING, status INT, bytes_sent BIGINT, "
    "user_agent STRING, received_at TIMESTAMP"
)

SCHEMAS: dict[str, str] = {
    "users": USERS,
    "cottages": COTTAGES,
    "packages": PACKAGES,
    "safari_types": SAFARI_TYPES,
    "bookings": BOOKINGS,
    "safari_bookings": SAFARI_BOOKINGS,
    "payments": PAYMENTS,
    "safari_enquiries": SAFARI_ENQUIRIES,
    "booking_requests": BOOKING_REQUESTS,
    "booking_changes": BOOKING_CHANGES,
    "entity_changes": ENTITY_CHANGES,
    "request_log": REQUEST_LOG,
}

# The eight stored reservation tables, parents before children.
RESERVATION_TABLES = (
    "users", "cottages", "packages", "safari_types",
    "bookings", "safari_bookings", "payments", "safari_enquiries",
)

# Columns that may never be NULL in a stored row (besides the key).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("email", "password_hash"),
    "cottages": ("name", "type", "base_price", "max_guests"),
    "packages": ("name", "price_multiplier"),
    "safari_types": ("name", "price"),
    "bookings": ("booking_reference", "check_in_date", "check_out_date", "total_amount"),
    "safari_bookings": ("booking_id", "safari_type_id", "participants", "date", "time_slot"),
    "payments": ("booking_id", "amount", "payment_method"),
    "safari_enquiries": ("safari_id",),
}

# Columns whose values must be unique across a table (besides the key).
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("email",),
    "bookings": ("booking_reference",),
}

# (child table, child column, parent table): declared references between tables.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("bookings", "user_id", "users"),
    ("bookings", "cottage_id", "cottages"),
    ("bookings", "package_id", "packages"),
    ("safari_bookings", "booking_id", "bookings"),
    ("safari_bookings", "safari_type_id", "safari_types"),
    ("payments", "booking_id", "bookings"),
    ("safari_enquiries", "safari_id", "safari_types"),
)

# Change feeds and their identifying column.
FEED_KEYS: dict[str, str] = {
    "booking_requests": "request_id",
    "booking_changes": "change_id",
    "entity_changes": "change_id",
}
