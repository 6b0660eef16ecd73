"""Visits in the access log: pauses, order of steps, repeated lines."""

from datetime import date

from stayflow.operators.visits import booking_funnel

CHECK, BOOK, PAY = "/api/cottages/availability", "/api/bookings?x=1", "/api/payments/verify-payment"


def test_funnel_follows_visits(spark):
    # Made-up log lines: client, time, path, status.
    lines = [("a", "2026-01-01 23:40:00", CHECK, 200), ("a", "2026-01-02 00:10:00", BOOK, 201), ("a", "2026-01-02 00:10:00", PAY, 200),
             ("a", "2026-01-02 00:40:00.000001", PAY, 200),                                       # a microsecond too late: a new visit
             ("b", "2026-01-02 08:00:00", BOOK, 200), ("b", "2026-01-02 08:20:00", CHECK, 200),   # booked before the check
             ("c", "2026-01-02 09:00:00", PAY, 200), ("c", "2026-01-02 09:01:00", CHECK, 200), ("c", "2026-01-02 09:02:00", BOOK, 200),
             ("d", "2026-01-02 09:00:00", CHECK, 500), ("d", "2026-01-02 10:20:00", "/", 200)]
    log = spark.createDataFrame(lines + lines[:3], "client string, at string, path string, status int")
    log = log.selectExpr("client", "cast(at as timestamp) as ts", "'POST' as method", "path", "status")
    assert sorted(map(tuple, booking_funnel(log).collect()), key=lambda r: r[0].isoformat()) == [
        (date(2026, 1, 1), 1, 1, 1, 1), (date(2026, 1, 2), 5, 2, 1, 0)]
    assert booking_funnel(log.limit(0)).count() == 0
