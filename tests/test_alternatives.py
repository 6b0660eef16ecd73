"""The search for another cottage gives the same offers however many cottages a round tries."""

from stayflow.operators.alternatives import cheapest_free_cottages


def test_search_in_rounds_equals_brute_force(spark):
    cottages = [(i, (i * 37) % 50, i % 9, i % 7 != 0) for i in range(60)]
    bookings = [(n, n % 60, n * 5 % 40, n * 5 % 40 + 1 + n % 6, "confirmed" if n % 4 else "cancelled") for n in range(400)]
    day = "date_add(date'2026-01-01', {})".format
    c = spark.createDataFrame(cottages, "id bigint, p int, max_guests int, is_active boolean").selectExpr("id", "cast(p as decimal(12,2)) base_price", "max_guests", "is_active")
    b = spark.createDataFrame(bookings, "id bigint, cottage_id bigint, i int, o int, status string").selectExpr(
        "id", "cottage_id", day("i") + " check_in_date", day("o") + " check_out_date", "status")
    wishes = [(a, a + n, g) for a in range(0, 40, 3) for n in (1, 4, 20) for g in (-1, 1, 2, 5, 8, 9)]
    w = spark.createDataFrame(wishes * 2, "a int, b int, guests int").selectExpr(day("a") + " check_in", day("b") + " check_out", "guests")
    expected = {}
    for a, z, g in wishes:
        free = [(p, i) for i, p, size, on in cottages if on and size >= g
                and not any(k == i and status == "confirmed" and s < z and e > a for _, k, s, e, status in bookings)]
        if free:
            expected[a, z - a, g] = min(free)[::-1]
    for first_offers in (1, 50):
        found = cheapest_free_cottages(w, c, b, first_offers).selectExpr("datediff(check_in, date'2026-01-01') a", "datediff(check_out, check_in) n", "guests", "cottage_id", "cast(base_price as int) p").collect()
        assert {(r.a, r.n, r.guests): (r.cottage_id, r.p) for r in found} == expected and len(found) == len(expected)
    assert 0 < len(expected) < len(wishes)
