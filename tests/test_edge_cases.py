"""Hand-written rows for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.dates import DayWindow
from strata.operators import relational as rel
from strata.plans import first_seen, logs, marts, recommend, reconcile, retail
from strata.sources.warehouse import Warehouse

SHARED = ("game int, gamecode string, pkgtype int, fromapp int, fromappcode string, "
          "ostype int, recomgame int, recomgamecode string")
ENUMS = [("pkgtype", 100, "standard"), ("pkgtype", 400, "mobile bundle"),
         ("ostype", 100, "not a package")]


def enums(spark):
    return spark.createDataFrame(ENUMS, "enum_type string, enum_key int, enum_value string")


def test_pack_instant(spark):
    rows = spark.createDataFrame([(20240105, 0), (20240105, 5), (20240105, 93000),
                                  (20240105, 1234567)], "date int, time int")
    got = [r[0] for r in rows.select(dates.instant_text(dates.pack_instant("date", "time")))
           .collect()]
    assert got == ["20240105000000", "20240105000005", "20240105093000", None]


def test_padded_instant_keeps_long_times(spark):
    rows = spark.createDataFrame([(20240105, 5), (20240105, 1234567)], "date int, time int")
    got = [r[0] for r in rows.select(dates.padded_instant("date", "time")).collect()]
    assert got == [20240105000005, 202401051234567]


def test_scaled_amount_is_exact(spark):
    items = spark.createDataFrame([(1, "x", Decimal("0.29"), 1, 400000000)],
                                  "item_id int, item_name string, item_vale decimal(18,2), "
                                  "is_common int, item_type_id_level_1 int")
    rewards = spark.createDataFrame(
        [(1, "g1", 100, None, None, 1, None, None, 20240105, 1, 3, "20240105")],
        f"{SHARED}, date int, item int, itemnum int, dt string")
    out = marts.cash_reward_spend_detail(rewards, items, enums(spark),
                                         DayWindow("20240101", "20240201"))
    assert [r.item_amount for r in out.collect()] == [87]


def test_mirror_swaps_game_and_referrer(spark):
    df = spark.createDataFrame([(1, "g1", 2, "g2", 3, 10)],
                               "game_id int, game_code string, recom_game_id int, "
                               "recom_game_code string, recom_game_relation int, amount int")
    got = sorted(tuple(r) for r in rel.mirror_referrals(df).collect())
    assert got == [(1, "g1", 2, "g2", 3, 10), (2, "g2", 1, "g1", 2, 10)]


def test_code_only_referral_mirrors_to_unknown_game(spark):
    coupons = spark.createDataFrame(
        [(1, "g1", 100, 1, "", 1, None, "g2", 20240105, 12, 10, "202401")],
        f"{SHARED}, date int, optypeid int, value bigint, dt string")
    out = marts.coupon_spend_detail(coupons, enums(spark), DayWindow("20240101", "20240201"))
    got = sorted((r.game_id, r.recom_game_relation, r.amount) for r in out.collect())
    assert got == [(-1, 2, 10), (1, 3, 10)]
    vouchers = spark.createDataFrame(
        [(1, "g1", 100, 1, "", 1, None, "g2", 20240105, 10, "20240105")],
        f"{SHARED}, date int, num bigint, dt string")
    out = marts.voucher_spend_detail(vouchers, enums(spark), DayWindow("20240101", "20240201"))
    assert [r.recom_game_relation for r in out.collect()] == [1]


def test_month_table_window_reads_both_months(spark):
    coupons = spark.createDataFrame(
        [(1, "g1", 100, 1, "", 1, None, None, 20240131, 12, 5, "202401"),
         (1, "g1", 100, 1, "", 1, None, None, 20240201, 12, 7, "202402")],
        f"{SHARED}, date int, optypeid int, value bigint, dt string")
    out = marts.coupon_spend_detail(coupons, enums(spark), DayWindow("20240131", "20240202"))
    assert sorted(r.amount for r in out.collect()) == [5, 7]


def test_silver_ios_rows_merge_only_in_brief(spark):
    ledger = spark.createDataFrame(
        [(1, 1, "g1", 20240105, 7, "op", 1, 100, 1, "", 3, None, None, 5, "gamelog",
          "20240105"),
         (2, 1, "g1", 20240105, 7, "op", 1, 200, 1, "", 3, None, None, -6, "gamelog",
          "20240105"),
         (3, 1, "g1", 20240105, 7, "op", 1, 200, 1, "", 3, None, None, 9, "gamelog ",
          "20240105")],
        "ledger_id bigint, game_id int, game_code string, date int, op_id int, "
        "op_name string, op_type_id int, package_type_id int, from_app_id int, "
        "from_app_code string, os_type_id int, recom_game_id int, recom_game_code string, "
        "silver_deposit bigint, log_source string, dt string")
    detail = marts.silver_flow_detail(ledger.drop("ledger_id"), enums(spark),
                                      DayWindow("20240101", "20240201"))
    rows = detail.collect()
    assert sorted((r.package_type, r.silver_amount) for r in rows) == [(400, 5), (400, 6)]
    brief = marts.roll_up(detail, ["silver_amount"]).collect()
    assert [(r.package_type, r.silver_amount) for r in brief] == [(400, 11)]


def _login(uid, day, time, channel=1, hardid="d1", app=3003, pkgtype=100, group=10):
    return (uid, group, app, None, 1, channel, None, hardid, None, "g1", None, pkgtype, "hall",
            1, 0, "p", "c", "d", day, time, str(day))


LOGIN_SCHEMA = ("uid bigint, group int, app int, fromapp int, game int, channel int, "
                "promcode int, hardid string, sys int, gamecode string, datatype int, "
                "pkgtype int, fromappcode string, ostype int, jointdatafrom int, "
                "area_province string, area_city string, area_district string, "
                "date int, time int, dt string")


def test_base_backfill_appends_earlier_and_keeps_later(spark):
    wh = Warehouse(spark)
    day5 = spark.createDataFrame([_login(7, 20240105, 100)], LOGIN_SCHEMA)
    first_seen.run_first_login_base(day5, DayWindow("20240105", "20240106"), wh)
    day3 = spark.createDataFrame([_login(7, 20240103, 100)], LOGIN_SCHEMA)
    out = first_seen.run_first_login_base(day3, DayWindow("20240103", "20240104"), wh)
    assert sorted(r.datetimes for r in out.collect()) == ["20240103000100", "20240105000100"]
    day7 = spark.createDataFrame([_login(7, 20240107, 100)], LOGIN_SCHEMA)
    out = first_seen.run_first_login_base(day7, DayWindow("20240107", "20240108"), wh)
    assert out.count() == 2


def test_base_matches_null_and_empty_text(spark):
    wh = Warehouse(spark)
    a = spark.createDataFrame([_login(7, 20240105, 100, hardid=None)], LOGIN_SCHEMA)
    first_seen.run_first_login_base(a, DayWindow("20240105", "20240106"), wh)
    b = spark.createDataFrame([_login(7, 20240107, 100, hardid="")], LOGIN_SCHEMA)
    assert first_seen.run_first_login_base(b, DayWindow("20240107", "20240108"), wh).count() == 1


def test_simultaneous_logins_take_smallest_attributes(spark):
    logins = spark.createDataFrame([_login(7, 20240105, 100, channel=2),
                                    _login(7, 20240105, 100, channel=1)], LOGIN_SCHEMA)
    base = first_seen.login_base(logins, DayWindow("20240101", "20240201"))
    for parts in (1, 2, 5):
        out = first_seen.first_login_bundle_user(base.repartition(parts)).collect()
        assert [r.channel for r in out] == [1]


def test_partner_user_attributes_from_first_login_of_any_kind(spark):
    games = spark.createDataFrame([(1, 3050, "jointop_mobile")],
                                  "game_id int, app_id int, run_type string")
    logins = spark.createDataFrame([_login(7, 20240105, 90000, app=3001),
                                    _login(7, 20240105, 100000, app=3050)], LOGIN_SCHEMA)
    base = first_seen.login_base(logins, DayWindow("20240101", "20240201"))
    out = first_seen.partner_user_candidates(base, games,
                                             DayWindow("20240101", "20240201")).collect()
    assert [(r.time, r.channel, r.group) for r in out] == [(100000, None, None)]


def test_room_rerun_keeps_null_account_once(spark):
    rows = spark.createDataFrame(
        [(None, 3001, 20240102, 5, 6, "p", "c", "d", "h", 1, 1, 0, "20240102"),
         (9, 3001, 20240120, 5, 6, "p", "c", "d", "h", 1, 1, 0, "20240120")],
        "uid bigint, app int, date int, time int, group int, province string, city string, "
        "district string, hardid string, roomno bigint, roomtype int, updatets bigint, "
        "dt string")
    wh = Warehouse(spark)
    cands = first_seen.room_candidates(rows)
    w = DayWindow("20240115", "20240125")
    first_seen.run_incremental(cands, "rooms", ["uid", "app"], w, wh)
    out = first_seen.run_incremental(cands, "rooms", ["uid", "app"], w, wh)
    assert sorted((r.uid is None, r.dt) for r in out.collect()) == [
        (False, "20240120"), (True, "20240102")]


def test_member_discount(spark):
    orders = spark.createDataFrame(
        [(1, 5, 10.0, dt.datetime(2024, 1, 1)), (2, 5, 10.0, dt.datetime(2024, 1, 2)),
         (3, None, 10.0, None)],
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz")
    got = sorted((r.o_orderkey, r.order_seq, r.charged)
                 for r in retail.member_discount(orders).collect())
    assert got == [(1, 1, Decimal("10.00")), (2, 2, Decimal("9.00")), (3, 1, Decimal("10.00"))]


def test_update_just_before_midnight_counts_that_day(spark):
    # 2024-01-05 23:59:59.500 at UTC+08:00, in epoch milliseconds
    stamp = int(dt.datetime(2024, 1, 5, 15, 59, 59, 500000,
                            tzinfo=dt.timezone.utc).timestamp() * 1000)
    docs = spark.createDataFrame([(stamp,), (None,)], "updatets bigint")
    out = reconcile.count_updated_by_day(spark, docs, DayWindow("20240105", "20240107"))
    assert sorted(tuple(r) for r in out.collect()) == [("20240105", 1), ("20240106", 0)]


def test_drift_status(spark):
    rows = spark.createDataFrame([(101, 100), (102, 100), (0, 0), (5, 0), (5, None)],
                                 "w bigint, l bigint")
    drift, status = reconcile.drift_and_status(F.col("w"), F.col("l"))
    got = [r[0] for r in rows.select(status).collect()]
    assert got == ["ok", "drift", "ok", "drift", "missing"]


def test_word_count_keeps_empty_tokens(spark):
    docs = spark.createDataFrame([("a  a",)], "text string")
    got = {r.word: r["count"] for r in logs.word_count(docs).collect()}
    assert got == {"a": 2, "": 1}


def test_goods_name_with_comma_survives_csv(spark, tmp_path):
    df = spark.createDataFrame([(7, 'a,b "c"')], "goods_id int, goods_name string")
    df.write.csv(str(tmp_path / "goods"))
    back = spark.read.schema("goods_id int, goods_name string").csv(str(tmp_path / "goods"))
    assert [tuple(r) for r in back.collect()] == [(7, 'a,b "c"')]


def test_top_regions_exactly_k_without_blanks(spark):
    nations = spark.createDataFrame([(i, f"N{i:02d}") for i in range(12)] + [(12, " "),
                                                                             (13, None)],
                                    "n_nationkey int, n_name string")
    customers = spark.createDataFrame([(i, i % 14) for i in range(140)],
                                      "c_custkey bigint, c_nationkey int")
    out = retail.top_regions(customers, nations).collect()
    assert [r.rank for r in out] == list(range(1, 11))
    assert all(r.n_name.strip() for r in out)


def test_item_levels(spark):
    from strata.plans import dimensions
    types = spark.createDataFrame([(1, "root", 1, 0), (2, "mid", 2, 1), (3, "leaf", 3, 2)],
                                  "item_type_id int, item_type_name string, "
                                  "item_type_level int, parent_type_id int")
    items = spark.createDataFrame([(10, 3), (11, 2), (12, 1), (13, 99)],
                                  "item_id int, item_type_id int")
    for c in dimensions.ITEM_COLUMNS:
        if c not in items.columns:
            items = items.withColumn(c, F.lit(None).cast("string" if "name" in c or "code" in c
                                                        else "int"))
    out = {r.item_id: r for r in dimensions.item_hierarchy(items, types).collect()}
    filled = {k: sum(v[f"item_type_id_level_{n}"] is not None for n in (1, 2, 3))
              for k, v in out.items()}
    assert filled == {10: 3, 11: 2, 12: 1, 13: 0}


def test_malformed_telemetry_gives_all_null_row(spark):
    # made-up payloads for the test: one truncated, one with a mistyped field
    msgs = spark.createDataFrame(
        [("pc_client_log", bytearray(b'{"uid": 5, "cpu-percent": "n/a", "geo": null}')),
         ("pc_client_log", bytearray(b'{"uid": 5, "da'))], "topic string, value binary")
    rows = logs.decode_telemetry(msgs).collect()
    assert len(rows) == 2
    ok, bad = sorted(rows, key=lambda r: r.uid is None)
    assert ok.uid == 5 and ok.cpu_percent is None and ok.lat is None
    assert all(v is None for v in bad)


def _purchases(spark, sets):
    orders, lines = [], []
    for i, (cust, parts) in enumerate(sets):
        orders.append((i, cust, dt.datetime(2024, 1, 1 + i)))
        lines += [(i, p) for p in parts]
    o = spark.createDataFrame(orders, "o_orderkey bigint, o_custkey bigint, "
                                      "o_orderdate timestamp_ntz")
    li = spark.createDataFrame(lines, "l_orderkey bigint, l_partkey bigint")
    return o, li


def test_recommend_from_neighbour(spark):
    o, li = _purchases(spark, [(1, [1, 2]), (2, [1, 2, 3]), (3, [1, 4])])
    got = sorted((r.cust, r.neighbour, r.part)
                 for r in recommend.recommend_from_neighbour(o, li).collect())
    assert got == [(1, 2, 3), (2, 3, 4), (3, 1, 2)]


def test_recommend_one_item(spark):
    o, li = _purchases(spark, [(1, [1, 2]), (2, [1, 5]), (3, [1]), (4, [3]), (5, [4])])
    got = sorted((r.o_orderkey, r.part, r.from_default)
                 for r in recommend.recommend_one_item(o, li).collect())
    assert (2, 5, False) in got and (3, 4, True) in got
    assert 4 not in [k for k, _, _ in got]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (2,), (4,), (7,)], "uid bigint")
    b = spark.createDataFrame([(2,), (5,), (8,), (9,)], "uid bigint")
    def ids(df):
        return sorted(r.uid for r in df.collect())
    assert len(ids(rel.set_union(a, b, "uid"))) == 7
    assert ids(rel.set_intersect(a, b, "uid")) == [2]
    assert ids(rel.set_except(a, b, "uid")) == [1, 4, 7]
    assert ids(rel.set_symmetric_difference(a, b, "uid")) == [1, 4, 5, 7, 8, 9]


def test_calendar_spine_empty_when_backwards(spark):
    assert dates.calendar_spine(spark, DayWindow("20240105", "20240101")).count() == 0
    assert dates.calendar_spine(spark, DayWindow("20240101", "20240105")).count() == 4


def test_hot_member_split_gives_same_overlaps(spark):
    sets = spark.createDataFrame([(c, 1) for c in range(30)] + [(c, 2) for c in range(3)],
                                 "cust bigint, part bigint")
    rows = sorted(map(tuple, rel.count_overlaps(sets, "cust", "part").select("a", "b", "shared").collect()))
    assert rows == [(a, b, 1 + (a < 3 and b < 3)) for a in range(30) for b in range(30) if a != b]
    for hot in ({"hot_owners": 4}, {"hot_members": 1}, {"hot_owners": 3, "hot_members": 1}):
        split = rel.count_overlaps(sets, "cust", "part", **hot).select("a", "b", "shared")
        assert sorted(map(tuple, split.collect())) == rows


def _most_rows(plan) -> int:
    """The most rows that any operator below ``plan`` passed on."""
    made = plan.metrics().get("numOutputRows")
    below = [_most_rows(plan.children().apply(i)) for i in range(plan.children().size())]
    return max([made.get().value() if made.isDefined() else 0, *below])


def test_pairs_that_meet_often_are_not_rows_before_they_are_counted(spark):
    owners, members = 40, 60
    sets = spark.createDataFrame([(c, p) for c in range(owners) for p in range(members)],
                                 "cust bigint, part bigint")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        overlaps = rel.count_overlaps(sets, "cust", "part")
        got = overlaps.collect()
        most = _most_rows(overlaps._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(map(tuple, got)) == [(a, b, members) for a in range(owners)
                                       for b in range(owners) if a != b]
    # they meet 93,600 times; a row for each would fill the memory of the tasks that count
    assert 0 < most <= owners * members


def _small_sets(spark):
    rows = {(c * 1_000_003, (c * k * k + k) % 23) for c in range(40) for k in range(1 + c % 6)}
    sets = {}
    for c, p in rows:
        sets.setdefault(c, set()).add(p)
    return spark.createDataFrame(sorted(rows), "cust bigint, part bigint"), sets


HOT = ({}, {"hot_owners": 4}, {"hot_members": 1}, {"hot_owners": 3, "hot_members": 2})


def test_each_pair_is_counted_once_and_from_the_least_number_on(spark):
    df, sets = _small_sets(spark)
    want = sorted((a, b, len(sets[a] & sets[b])) for a in sets for b in sets
                  if a > b and len(sets[a] & sets[b]) >= 2)
    assert want
    for hot in HOT:
        got = rel.count_overlaps(df, "cust", "part", both=False, least=2, **hot)
        assert sorted(map(tuple, got.collect())) == want


def test_closest_overlap_leaves_out_owners_with_nothing_to_offer(spark):
    df, sets = _small_sets(spark)
    want = {}
    for a in sets:
        able = [(-len(sets[a] & sets[b]), b) for b in sets if b != a and sets[a] & sets[b] and sets[b] - sets[a]]
        if able:
            want[a] = (min(able)[1], -min(able)[0])
    for hot in HOT:
        got = rel.closest_overlap(df, "cust", "part", **hot).collect()
        assert {r["a"]: (r["b"], r["shared"]) for r in got} == want and len(got) == len(want)


def test_greatest_before_across_tasks(spark):
    rows = [(k % 2, k, (k * 7) % 31 if k % 5 else None) for k in range(60)]
    df = spark.createDataFrame(rows, "key int, place int, n int")
    got = {r["place"]: r["m"] for r in rel.greatest_before(df, "key", "place", "n", "m").collect()}
    earlier = lambda key, place: [n for k, p, n in rows if k == key and p < place and n is not None]
    assert got == {p: max(earlier(k, p), default=None) for k, p, _ in rows}


def test_numbering_spreads_a_hot_key(spark):
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(7)] + [(3, 0)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    out = rel.number_within(df, "k", [F.col("v")], "seq", partitions=6)
    got = {(r.k, r.v): r.seq for r in out.collect()}
    assert all(got[(k, v)] == v + 1 for k, v in rows)
