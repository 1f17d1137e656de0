"""Decisions on ties, nulls, blanks and boundaries, on small hand-built rows."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from shoplake.operators import dedup, history, measures, quality, realtime, security, silver
from shoplake.operators import star as star_ops
from shoplake.operators.ingest import apply_defaults, scan_incremental, upsert
from shoplake.operators.monitoring import table_metrics
from shoplake.streaming.alerts import cooldown_chain, fire_in_order
from tests.rows import T0, frame, money, ts

RUN = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_latest_state_prefers_newest_then_column_order(spark):
    rows = frame(spark, "shop_orders", [
        dict(order_id=1, modified_ts=ts(1), order_status="Pending"),
        dict(order_id=1, modified_ts=ts(2), order_status="Shipped"),
        dict(order_id=2, modified_ts=ts(2), order_status="Cancelled", channel=None),
        dict(order_id=2, modified_ts=ts(2), order_status="Cancelled", channel="Web"),
    ])
    got = {r.order_id: (r.order_status, r.channel)
           for r in dedup.latest_per_key(rows, "order_id").collect()}
    assert got == {1: ("Shipped", "Web"), 2: ("Cancelled", "Web")}


def test_null_order_ids_go_to_quarantine_once_and_never_clean(spark):
    rows = frame(spark, "shop_orders", [dict(order_id=None, order_number="X")] * 2
                 + [dict(order_id=None, order_number="Y"), dict(order_id=3)])
    tagged = silver.silver_orders(rows, RUN).collect()
    bad = [r for r in tagged if r.quarantined]
    assert sorted(r.order_number for r in bad) == ["X", "Y"]
    assert [r.order_id for r in tagged if not r.quarantined] == [3]


def test_quarantine_rules_for_lines_returns_and_stock(spark):
    items = frame(spark, "order_items", [dict(order_item_id=1, quantity=None),
                                         dict(order_item_id=2, quantity=1001),
                                         dict(order_item_id=3, unit_price=money(0))])
    flags = {r.order_item_id: r.quarantined for r in silver.silver_order_items(items, RUN).collect()}
    assert flags == {1: True, 2: False, 3: True}
    rets = frame(spark, "product_returns", [dict(return_id=1, refund_amount=money(0)),
                                            dict(return_id=2, order_item_id=None)])
    flags = {r.return_id: r.quarantined for r in silver.silver_returns(rets, RUN).collect()}
    assert flags == {1: True, 2: False}
    inv = frame(spark, "inventory", [dict(product_id=1, current_qty=0),
                                     dict(product_id=2, current_qty=-1)])
    flags = {r.product_id: r.quarantined for r in silver.silver_inventory(inv, RUN).collect()}
    assert flags == {1: False, 2: True}


def test_blank_country_becomes_unknown_but_spaces_in_values_stay(spark):
    rows = frame(spark, "customers", [dict(customer_id=i, country=c) for i, c in
                                      enumerate([None, "", "   ", " US", "uk"])])
    got = [r.country_clean for r in silver.silver_customers(rows, RUN).orderBy("customer_id").collect()]
    assert got == ["Unknown", "Unknown", "Unknown", " US", "uk"]


def test_type2_history_versions_adjoin_and_reopen(spark):
    rows = frame(spark, "customers", [dict(customer_id=7, country=c, modified_ts=ts(d))
                                      for d, c in [(1, "US"), (2, "US"), (3, "CA"), (4, "US")]])
    hist = history.customer_history_changes(rows).orderBy("effective_start_ts").collect()
    assert [(r.country, r.effective_start_ts.day, r.is_current) for r in hist] == [
        ("US", 1, False), ("CA", 3, False), ("US", 4, True)]
    assert hist[0].effective_end_ts == hist[1].effective_start_ts
    # merging the same states again, or in two batches, gives the same rows
    for early in (F.col("modified_ts") < ts(3), F.dayofmonth("modified_ts").isin(1, 4), F.dayofmonth("modified_ts") == 2):
        merged = history.merge_states(history.customer_states(rows.filter(early)), rows.filter(~early))
        again = history.merge_states(merged, rows)
        for states in (merged, again):
            assert sorted(map(tuple, history.versions_from_states(states).collect())) == sorted(map(tuple, hist))


def _star(spark, sales_rows, payments=(), returns=(), customers=None, products=None):
    orders = frame(spark, "shop_orders", [dict(order_id=r["order_id"], customer_id=r.get("customer_id", 1),
                                                order_ts=r["ts"], channel=r.get("channel", "Web"))
                                           for r in sales_rows])
    items = frame(spark, "order_items", [dict(order_item_id=r["order_id"] * 10, order_id=r["order_id"],
                                              product_id=r.get("product_id", 1),
                                              line_total=money(r["amount"])) for r in sales_rows])
    fact = star_ops.fact_sales(orders, items)
    pays = star_ops.fact_payments(frame(spark, "payments", list(payments)))
    rets = star_ops.fact_returns(frame(spark, "product_returns", list(returns)), items)
    cust = customers or frame(spark, "customers", [dict(customer_id=1)])
    dim_c = star_ops.dim_customer(history.customers_current(history.customer_history_changes(cust)))
    inv = products or frame(spark, "inventory", [dict(product_id=1)])
    return star_ops.Star(star_ops.dim_date(fact, date(2027, 1, 1)), star_ops.dim_product(inv),
                         dim_c, fact, pays, rets)


def test_calendar_spans_thirty_days_each_side_and_week_numbers(spark):
    s = _star(spark, [dict(order_id=1, ts=T0, amount=1)])
    assert s.dim_date.count() == 61
    cal = star_ops.calendar(F.make_date(F.lit(2000), F.lit(1), F.lit(1)),
                            F.make_date(F.lit(2000), F.lit(12), F.lit(31)), spark.range(1))
    weeks = {r.full_date: r.week_of_year for r in cal.collect()}
    assert (weeks[date(2000, 1, 1)], weeks[date(2000, 1, 2)], weeks[date(2000, 12, 31)]) == (1, 2, 54)


def test_month_to_date_carries_forward(spark):
    s = _star(spark, [dict(order_id=1, ts=ts(1), amount=10), dict(order_id=2, ts=ts(3), amount=5)])
    got = {r.full_date: r.sales_mtd for r in measures.sales_to_date(s).collect()}
    assert (got[date(2025, 3, 2)], got[date(2025, 3, 3)]) == (money(10), money(15))
    assert got[date(2025, 2, 28)] is None


def test_net_sales_subtracts_all_refunds_and_missing_side_is_zero(spark):
    s = _star(spark, [dict(order_id=1, ts=ts(1), amount=150)],
              returns=[dict(return_id=1, order_id=1, return_ts=ts(2), refund_amount=money(10))])
    got = {(r.year, r.month): r.net_sales for r in measures.net_sales_year_over_year(s).collect()}
    assert got[(2025, 3)] == money(140)


def test_growth_with_no_current_value_is_minus_one(spark):
    s = _star(spark, [dict(order_id=1, ts=datetime(2024, 2, 29, tzinfo=timezone.utc), amount=10),
                      dict(order_id=2, ts=datetime(2025, 4, 15, tzinfo=timezone.utc), amount=10)])
    got = {(r.year, r.month): r for r in measures.sales_year_over_year(s).collect()}
    feb = got[(2025, 2)]
    assert feb.sales is None and feb.sales_prior_year == money(10) and feb.sales_yoy_pct == -1.0


def test_ranks_skip_after_ties_and_unsold_rank_last(spark):
    products = frame(spark, "inventory", [dict(product_id=i) for i in (1, 2, 3, 4)])
    s = _star(spark, [dict(order_id=1, ts=T0, amount=9, product_id=1),
                      dict(order_id=2, ts=T0, amount=9, product_id=2),
                      dict(order_id=3, ts=T0, amount=5, product_id=3)], products=products)
    got = {r.product_id: r.sales_rank for r in measures.product_sales_rank(s).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_health_score_blank_only_without_payments(spark):
    pays = [dict(payment_id=i, payment_ts=ts(1), payment_status="Success" if i < 9 else "Failed")
            for i in range(10)]
    s = _star(spark, [dict(order_id=1, ts=ts(1), amount=10)], payments=pays)
    got = {(r.year, r.month): r for r in measures.exec_health(s).collect()}
    assert got[(2025, 3)].health_score == 94.0
    assert got[(2025, 2)].health_score is None and got[(2025, 2)].flag_payments == "Payment Risk"


def test_inventory_blank_gap_when_stock_equals_level(spark):
    inv = frame(spark, "inventory", [dict(product_id=1, current_qty=10, reorder_level=10)])
    s = _star(spark, [dict(order_id=1, ts=T0, amount=1)], products=inv)
    row = measures.inventory_kpis(s).collect()[0]
    assert (row.products_below_reorder, row.reorder_gap_units, row.flag_inventory) == (1, None, "Inventory Risk")


def test_return_without_line_is_kept_with_null_product(spark):
    s = _star(spark, [dict(order_id=1, ts=T0, amount=1)],
              returns=[dict(return_id=5, order_id=1, order_item_id=None)])
    assert [(r.return_id, r.product_id) for r in s.fact_returns.collect()] == [(5, None)]


def test_table_metrics_count_null_as_one_key(spark):
    df = spark.createDataFrame([(1, T0), (1, T0), (None, T0), (None, T0)], "k long, modified_ts timestamp")
    r = table_metrics(df, "t", "k", "modified_ts", "r1", RUN).collect()[0]
    both = table_metrics(df, "t", ["k", "modified_ts"], "modified_ts", "r1", RUN).collect()[0]
    assert both.row_count == r.row_count and both.distinct_key_count >= r.distinct_key_count
    assert (r.row_count, r.distinct_key_count, r.duplicate_key_count, r.null_key_count) == (4, 2, 2, 2)


def test_incremental_scan_keeps_microseconds(spark):
    wm = datetime(2025, 3, 1, 10, 0, 0, 500000, tzinfo=timezone.utc)
    rows = frame(spark, "shop_orders", [dict(order_id=i, modified_ts=wm + timedelta(microseconds=d))
                                        for i, d in [(1, -100000), (2, 0), (3, 100000)]])
    assert [r.order_id for r in scan_incremental(rows, wm).collect()] == [3]


def test_upsert_replaces_matched_keys_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    once = upsert(target, batch, "k")
    twice = upsert(once, batch, "k")
    expected = [(1, "a"), (2, None), (3, "c")]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_defaults_fill_absent_columns_only(spark):
    df = spark.createDataFrame([(1, None)], "order_id long, currency string")
    out = apply_defaults(df, {"currency": ("USD", "string"), "tax_amount": ("0.00", "decimal(18,2)")})
    assert out.collect()[0].asDict() == {"order_id": 1, "currency": None, "tax_amount": money(0)}


def test_grants_union_without_repeats_and_no_grant_sees_nothing(spark):
    cust = spark.createDataFrame([(1, "US", "SMB"), (2, "CA", "VIP"), (3, "IN", "SMB")],
                                 "customer_id long, country string, segment string")
    # made-up grant list for the test
    grants = spark.createDataFrame([
        ("a@x.com", "COUNTRY", "US"), ("a@x.com", "COUNTRY", "US"), ("A@X.com ", "SEGMENT", "SMB"),
        ("b@x.com", "country", "CA"), ("b@x.com", "REGION", "EMEA"), ("c@x.com", "ALL", "*")],
        "user_email string, access_type string, access_value string")
    seen = lambda u: sorted(r.customer_id for r in security.rls_customers(cust, grants, u).collect())
    assert seen("a@x.com") == [1, 3]
    assert seen("b@x.com") == [] and seen("nobody@x.com") == []
    assert seen(" C@x.com") == [1, 2, 3]


def test_snapshot_window_excludes_its_lower_edge(spark):
    as_of = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
    ev = spark.createDataFrame([(1, as_of - timedelta(minutes=15), "OrderCreated", 10.0)],
                               "msg_seq long, event_time timestamp, event_type string, amount double")
    r = realtime.kpi_snapshot(ev, as_of).collect()[0]
    assert (r.orders_5m, r.aov_15m, r.payment_success_rate_15m) == (0, 0.0, None)


def test_payment_spike_fires_at_threshold(spark):
    base = datetime(2025, 3, 1, 12, 0, 30, tzinfo=timezone.utc)
    ev = lambda n: spark.createDataFrame(
        [(i, base, "PaymentFailed", "Timeout") for i in range(n)],
        "msg_seq long, event_time timestamp, event_type string, reason string")
    assert realtime.alert_payment_spike(ev(24), threshold=25).count() == 0
    fired = realtime.alert_payment_spike(ev(25), threshold=25).collect()
    assert len(fired) == 15 and all(r.failures == 25 and r.sample_reasons == ["Timeout"] for r in fired)


def test_cooldown_counts_from_last_fired_alert(spark):
    import numpy as np
    fired, _ = fire_in_order(np.array([0, 6, 12, 18, 22]) * 60_000_000, 600_000_000, None)
    assert fired.tolist() == [True, False, True, False, True]
    base = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
    ev = spark.createDataFrame([(i, base + timedelta(minutes=m), 9, 1, 5) for i, m in
                                enumerate([0, 6, 12, 18, 22, 60])],
                               "msg_seq long, event_time timestamp, product_id long, "
                               "inventory_level int, threshold int")
    got = sorted(r.msg_seq for r in cooldown_chain(ev, 600).collect())
    assert got == [0, 2, 4, 5]


def test_issue_summary_samples_nulls_and_skips_clean_tables(spark):
    bad = frame(spark, "shop_orders", [dict(order_id=None, customer_id=None)])
    row = quality.issue_summary(bad, "orders", "invalid_orders", RUN).collect()[0]
    assert row.issue_count == 1 and '"order_id":null' in row.sample_json
    assert quality.issue_summary(bad.limit(0), "orders", "invalid_orders", RUN).count() == 0


def test_kpi_table_repeats_unsliceable_measures(spark):
    from shoplake.operators.kpi import kpi_table
    products = frame(spark, "inventory", [dict(product_id=1, category="A"), dict(product_id=2, category="B")])
    s = _star(spark, [dict(order_id=1, ts=ts(1), amount=100, product_id=1),
                      dict(order_id=2, ts=ts(1), amount=50, product_id=2)], products=products,
              returns=[dict(return_id=1, order_id=1, return_ts=ts(2), refund_amount=money(10))])
    rows = {r.category: (r.total_sales, r.refund_amount)
            for r in kpi_table(s, ["total_sales", "refund_amount"], ["category"]).collect()}
    assert rows == {"A": (money(100), money(10)), "B": (money(50), money(10))}


def test_reset_empties_existing_tables_children_first(spark, tmp_path):
    from shoplake.operators.ingest import reset_tables
    from shoplake.sources.lake import Lake
    lake = Lake(spark, str(tmp_path))
    lake.replace_version(spark.range(3), "bronze", "payments")
    assert reset_tables(lake) == ["payments"]
    assert lake.read_current("bronze", "payments").count() == 0


def test_publish_keeps_target_columns_and_refuses_missing_keys(spark, tmp_path):
    import pytest
    from shoplake.sources.lake import Lake
    lake = Lake(spark, str(tmp_path))
    out = lake.publish(spark.createDataFrame([(1, "x", 2.0)], "a long, b string, c double"),
                       "gold", "t", "a int, b string", ["a"])
    assert out.dtypes == [("a", "int"), ("b", "string")]
    with pytest.raises(Exception, match="null in required column a"):
        lake.publish(spark.createDataFrame([(None, "x")], "a long, b string"), "gold", "t",
                     "a int, b string", ["a"])
    assert [tuple(r) for r in lake.read_current("gold", "t").collect()] == [(1, "x")]


def test_cooldown_chain_matches_brute_force_on_dense_and_sparse_products(spark):
    import random
    from tests.brute import cooldown_reference
    rng = random.Random(7)
    rows, seq = [], 0
    base = datetime(2025, 3, 1, tzinfo=timezone.utc)
    for product, (n, spread) in enumerate([(400, 3), (60, 40), (5, 600), (1, 1)]):
        for _ in range(n):
            rows.append((seq, base + timedelta(minutes=rng.randint(0, n * spread), seconds=rng.randint(0, 59)),
                         product, 1, 5))
            seq += 1
    rows.append((seq, base, 0, 1, 5))  # same instant as possible others: ties by msg_seq
    ev = spark.createDataFrame(rows, "msg_seq long, event_time timestamp, product_id long, "
                                     "inventory_level int, threshold int")
    got = sorted(r.msg_seq for r in cooldown_chain(ev, 600).collect())
    micros = [(s, int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000), p)
              for s, t, p, _, _ in rows]
    assert got == cooldown_reference(micros, 600_000_000)


def test_kpi_slicer_only_restricts_related_facts(spark):
    from shoplake.operators.kpi import kpi_table
    s = _star(spark, [dict(order_id=1, ts=ts(1), amount=100, channel="Web"),
                      dict(order_id=2, ts=ts(1), amount=50, channel="Store")],
              returns=[dict(return_id=1, order_id=1, return_ts=ts(2), refund_amount=money(10))])
    row = kpi_table(s, ["total_sales", "refund_amount"], [], {"channel": ["Store"]}).collect()[0]
    assert (row.total_sales, row.refund_amount) == (money(50), money(10))


def test_current_versions_equal_current_rows_of_history(spark, odd_dir):
    from shoplake.plans.context import Run
    customers = Run(spark, odd_dir).extract("customers")
    direct = history.current_versions(customers)
    via = history.customers_current(history.customer_history_changes(customers))
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via.collect()))


def test_snapshots_give_one_row_on_empty_tables(spark):
    ev = spark.createDataFrame([], "msg_seq long, event_time timestamp, event_type string, amount double")
    row = realtime.kpi_snapshot(ev).collect()
    assert len(row) == 1 and row[0].orders_5m == 0 and row[0].payment_success_rate_15m is None
    rets = spark.createDataFrame([], "return_ts timestamp, refund_amount decimal(18,2)")
    row = realtime.recent_returns(rets).collect()
    assert len(row) == 1 and row[0].returns == 0 and row[0].refund_amount == 0


def test_category_rank_restarts_per_category_and_groups_nulls(spark):
    products = frame(spark, "inventory", [dict(product_id=1, category="A"), dict(product_id=2, category="A"),
                                          dict(product_id=3, category=None), dict(product_id=4, category=None),
                                          dict(product_id=5, category="")])
    s = _star(spark, [dict(order_id=1, ts=T0, amount=5, product_id=1),
                      dict(order_id=2, ts=T0, amount=9, product_id=2),
                      dict(order_id=3, ts=T0, amount=7, product_id=4)], products=products)
    got = {r.product_id: r.category_rank for r in measures.product_category_rank(s).collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 1, 5: 1}


def test_upsert_keeps_target_only_columns_on_matched_keys(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "x")], "k long, v string, note string")
    batch = spark.createDataFrame([(1, "A", 10)], "k long, v string, extra int")
    got = sorted(map(tuple, upsert(target, batch, "k").collect()))
    assert got == [(1, "A", "keep", 10), (2, "b", "x", None)]


def test_anomalies_with_an_event_decades_before_the_others(spark):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    counts = [3, 4, 3, 5, 4, 3, 4, 5, 3, 4, 4, 3, 20, 4, 0, 0]
    times = [start + timedelta(minutes=5 * i, seconds=1) for i, n in enumerate(counts) for _ in range(n)]
    times += [datetime(1970, 1, 1, tzinfo=timezone.utc), start + timedelta(days=2)]
    events = spark.createDataFrame([("OrderCreated", t) for t in times], "event_type string, event_time timestamp")
    got = {r.b: (r.order_count, round(r.trailing_mean, 6)) for r in realtime.anomalies(events).select(
        F.unix_seconds("bucket_start").alias("b"), "order_count", "trailing_mean").collect()}
    first = int(start.timestamp())
    # the first bucket after the long silence, the peak, and the lone event at the end
    assert got == {first: (3, 0.0), first + 300: (4, 0.25), first + 3600: (20, 3.75), first + 2 * 86400: (1, 0.0)}


def test_latest_values_are_those_of_the_latest_whole_row(spark):
    rows = [dict(return_id=i % 7, order_id=i * 5 % 4 or None, order_item_id=i * 3 % 5 or None, return_reason=str(i % 3),
                 modified_ts=ts(1 + i % 2)) for i in range(60)]
    states = frame(spark, "product_returns", rows + [dict(return_id=None, order_id=1)])
    whole = dedup.latest_per_key(states, "return_id", keep_null_keys=False)
    columns = ["order_id", "order_item_id"]
    got = dedup.latest_values(states, "return_id", columns)
    assert sorted(got.collect(), key=str) == sorted(whole.select("return_id", *columns).collect(), key=str)
