"""Small hand-made ledgers for the tests; all names, ids and texts are made up."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.tables import tables_from_frames

REWARD_COLS = ("order_num", "openid", "invitee_openid", "biz_manager", "reward_city_id",
               "order_amount", "reward", "create_time", "order_type", "channel_level",
               "record_type", "status", "adjust_reasons", "is_deleted")
REWARD_SCHEMA = ("order_num string, openid string, invitee_openid string, biz_manager string, "
                 "reward_city_id bigint, order_amount bigint, reward bigint, "
                 "create_time timestamp_ntz, order_type string, channel_level string, "
                 "record_type string, status string, adjust_reasons string, is_deleted int")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def reward(order, referrer, invitee, manager, time, order_type="COMMON", record="master",
           reason=None, status="ok", deleted=0, city=1, amount=12345, reward_cents=500,
           channel="gold"):
    return (order, referrer, invitee, manager, city, amount, reward_cents, ts(time),
            order_type, channel, record, status, reason, deleted)


def build_tables(spark, rewards, users, referrers, cities, tracked=None):
    return tables_from_frames(
        spark.createDataFrame(rewards, REWARD_SCHEMA),
        spark.createDataFrame(users, "openid string, nick_name string, phone_num string"),
        spark.createDataFrame(referrers, "openid string, city_id bigint, create_time timestamp_ntz"),
        spark.createDataFrame(cities, "id bigint, city_name string"),
        None if tracked is None else spark.createDataFrame(
            [(n,) for n in tracked], "manager_name string"),
    )


# The hand-worked ledger: each row exercises one rule (see the comments).
GOLDEN_REWARDS = [
    reward("o1", "r1", "i1", "m1", "2024-03-14 00:00:00"),  # lower bound is inclusive
    reward("o2", "r1", "i2", "m1", "2024-03-14 10:00:00"),  # plain order
    reward("o3", "r1", "i3", "m1", "2024-03-14 11:00:00", record="forfeiture"),  # lone row
    reward("o4", "r1", "i4", "m1", "2024-03-14 23:59:59"),  # sibling deleted: alone
    reward("o4", "r1", "i4", "m1", "2024-03-14 23:59:59", record="unbind_rentals", deleted=1),
    reward("o5", "r1", "i5", "m1", "2024-03-15 00:00:00"),  # report day: referrer report only
    reward("o6", "r1", "i6", "m1", "2024-02-29 12:00:00"),  # lifetime only
    reward("o7", "r2", "i1", "m2", "2024-03-01 00:00:00"),  # master of a multi-row order
    reward("o7", "r2", "i1", "m2", "2024-03-02 00:00:00", record="adjustment"),  # clean
    reward("o8", "r2", "i7", "m2", "2024-03-03 00:00:00"),  # master of a multi-row order
    reward("o8", "r2", "i7", "m2", "2024-03-04 00:00:00", record="adjustment",
           reason="用户退租"),  # keyword hit: the whole order goes
    reward("X1", "r2", "i8", "m3", "2024-03-05 00:00:00"),  # override, older row
    reward("X1", "r2", "i8", "m3", "2024-03-06 00:00:00", record="unbind_rentals"),  # newest
    reward("o9", "r2", "i9", "m2", "2024-03-07 00:00:00"),  # r2 reaches exactly 3
    reward("o10", "r5", "i10", "m2", "2024-03-14 09:00:00", order_type="RENEWAL"),
    reward("o11", "r5", "i10", "m2", "2024-02-01 00:00:00", order_type="RENEWAL"),
    reward("o12", "r5", "i10", "m2", "2024-01-01 00:00:00", order_type="order_reward"),
    reward("o13", "r3", "i11", "m1", "2024-03-14 12:00:00"),  # excluded city
    reward("o14", "r4", "i12", "m4", "2024-03-10 00:00:00"),  # NULL city stays
    reward("o15", "r1", "i13", None, "2024-03-10 00:00:00"),  # no manager: in no report
    reward(None, "r1", "i14", "m1", "2024-03-10 00:00:00"),  # NULL order number
    reward("o16", "r1", "i15", "m1", "2024-03-10 00:00:00", status=None),  # NULL status
    reward("o17", "r2", "i16", "m5", "2024-01-15 00:00:00"),  # idle manager gets zeros
]
GOLDEN_USERS = [("r1", "Ref1", "p1"), ("r2", "Ref2", "p2"), ("r3", "Ref3", "p3"),
                ("r4", "Ref4", "p4"), ("r5", "Ref5", "p5"), ("m1", "MgrA", "q1"),
                ("m2", "MgrB", "q2"), ("m3", "MgrB", "q3"), ("m4", "MgrC", "q4"),
                ("m5", "MgrD", "q5")]
GOLDEN_REFERRERS = [(r, c, ts("2023-01-01 00:00:00"))
                    for r, c in (("r1", 1), ("r2", 2), ("r3", 3), ("r5", 1))]
GOLDEN_CITIES = [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]
GOLDEN_TRACKED = ["MgrA", "MgrB", "MgrD"]
