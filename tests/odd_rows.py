"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import shutil
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    to_arrow_table,
    at_hour,
    day,
    feed_line,
    make_profile,
    make_purchase,
    raw_line,
    session,
    make_ticket,
)
from tierwise.columns import MEASURES

EDGE_CASE_REALMS = ("", " SEA", "o'/=%x", "007", "*")

_MICROSECOND = timedelta(microseconds=1)
# In the test time zone, daylight saving time skips the hour after this timestamp.
_BEFORE_DST_CHANGE = datetime(2017, 3, 12, 1, 59)


def write_edge_case_warehouse(source, target):
    rows_by_table = {
        "account_profiles": _profile_rows(),
        "profile_feed": _feed_rows(),
        "accounts": _account_rows(),
        "purchases": _purchase_rows(),
        "game_sessions": _session_rows(),
        "support_tickets": _ticket_rows(),
    }
    for path in source.glob("*.parquet"):
        if path.stem in rows_by_table:
            source_table = pq.read_table(path)
            rows = rows_by_table[path.stem]
            duplicates = [] if path.stem == "accounts" else rows[::3]
            edge_case_table = to_arrow_table(rows + duplicates, source_table.schema)
            pq.write_table(
                pa.concat_tables([edge_case_table, source_table]), target / path.name
            )
        else:
            shutil.copyfile(path, target / path.name)


def _profile_rows():
    edge_case_realm_rows = [
        make_profile(
            key,
            realm,
            day(offset),
            sessions_7d_cnt=key * offset % 4,
            purchased_total_amt=key,
        )
        for realm in EDGE_CASE_REALMS
        for offset in (-1, 1, 2)
        for key in (-5, 1, 2)
    ]
    return [
        *edge_case_realm_rows,
        make_profile(-1, None, day(2)),
        make_profile(-1, "VOID", day(-1), **dict.fromkeys(MEASURES)),
        make_profile(-1, "VOID", day(2), **dict.fromkeys(MEASURES)),
        make_profile(
            -2,
            day_id=day(1),
            avg_session_time_in_mins_30d=inf,
            rate_of_cs_inter_30d=-0.0,
        ),
        make_profile(-2, day_id=day(2), avg_session_time_in_mins_30d=nan),
        make_profile(
            -3, day_id=day(2), prop_of_mplayer_sessions_30d=-inf, tickets_7d=2**31 - 1
        ),
        make_profile(
            -4, "CN_N", day(2), rate_of_cs_inter_30d=nan, days_since_last_purchase=-2
        ),
        make_profile(
            -6,
            day_id=day(2),
            purchased_30d_amt="9999999999999999.99",
            loaded_at=at_hour(200),
        ),
        make_profile(
            -6,
            day_id=day(2),
            avg_session_time_in_mins_30d=5e-324,
            loaded_at=at_hour(200),
        ),
        make_profile(
            -6, day_id=day(1), battles_7d_cnt=-(2**31), loaded_at=at_hour(201)
        ),
    ]


def _feed_rows():
    number_strings = (
        "1e999",
        "+5",
        "5.",
        ".5",
        "0x10",
        "1d",
        "NaN",
        "\t7",
        "7\n",
        " 7 ",
        "-0",
        r"\N",
        "",
    )
    date_strings = (
        "2017-02-30",
        "2017-10-1",
        "2017-10-01T00",
        "20171001",
        " 2017-10-02 ",
    )
    return [
        *(feed_line(-10 - i, tickets_7d=text) for i, text in enumerate(number_strings)),
        *(feed_line(-30, day_id=text) for text in date_strings),
        *(
            feed_line(1, realm=realm, day_id=day(2))
            for realm in (*EDGE_CASE_REALMS, r"\N")
        ),
        feed_line(-1, "D", "VOID", day(2)),
        feed_line(-31, "D", "NOWHERE"),
        feed_line(-32, "u"),
        feed_line(None),
        raw_line(-33, None),
        raw_line(-33, "|" * 24),
    ]


def _account_rows():
    referrers = {-1: -2, -2: -3, -3: -1, -4: -3, -5: -4, -6: -6, -7: -999, -8: -6}
    return [
        {
            "spa_key": key,
            "realm_code": "EU" if key % 2 else None,
            "registered_at": at_hour(key * 20),
        }
        | {"referrer_key": referrer}
        for key, referrer in referrers.items()
    ]


def _purchase_rows():
    return [
        make_purchase(-1, at_hour(0), 5),
        make_purchase(-1, at_hour(0) - _MICROSECOND, 7),
        make_purchase(-1, at_hour(24), 11, received_at=at_hour(500)),
        make_purchase(-1, at_hour(24) + _MICROSECOND, 13),
        make_purchase(-1, at_hour(12), -4),
        make_purchase(-2, at_hour(-30), None),
        make_purchase(-5, at_hour(-30), "9999999999999999.99", realm_code=""),
        make_purchase(-5, at_hour(-31), "9999999999999999.99", realm_code=""),
        make_purchase(-4, _BEFORE_DST_CHANGE - timedelta(hours=21, minutes=30), 3),
    ]


def _session_rows():
    return [
        session(-1, at_hour(1), ended_at=at_hour(2) - _MICROSECOND, title=" Ärger "),
        session(-1, at_hour(2), ended_at=at_hour(1), title="äRGER", battles=2**31 - 1),
        session(-1, at_hour(3), title="  ", battles=2**31 - 1, received_at=at_hour(51)),
        session(
            -1,
            at_hour(3),
            title="\t",
            mplayer_battles=-1,
            received_at=at_hour(51) + _MICROSECOND,
        ),
        session(-2, at_hour(9000), received_at=at_hour(-500)),
        session(
            -3, _BEFORE_DST_CHANGE, ended_at=_BEFORE_DST_CHANGE + timedelta(hours=2)
        ),
    ]


def _ticket_rows():
    return [
        make_ticket(
            -1,
            at_hour(24),
            reply_times=[at_hour(30), None, at_hour(23), at_hour(24), at_hour(24)],
            closed_at=at_hour(72),
        ),
        make_ticket(None, at_hour(5), reply_times=[], closed_at=at_hour(4)),
        make_ticket(
            1,
            at_hour(72) - _MICROSECOND,
            realm_code="",
            closed_at=at_hour(72) + _MICROSECOND,
        ),
        make_ticket(2, at_hour(72), realm_code="007"),
        make_ticket(
            2, at_hour(3) + _MICROSECOND, realm_code="007", closed_at=at_hour(4)
        ),
        make_ticket(
            -4, _BEFORE_DST_CHANGE + timedelta(hours=3), reply_times=[at_hour(0)]
        ),
    ]
