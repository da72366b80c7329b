"""Parsers for the raw line formats, as column expressions.

Feeds: Apache combined access logs, tab-separated mobile traffic records,
tab-separated search logs, comma-separated typed records and free-text
messages. A parser never fails on a bad line; it returns a flag saying
whether the line fits, so callers choose to drop or quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.text import field, fields, is_integer_text

# Apache combined log: ip ident user [time zone] "request" status bytes "referrer" "agent",
# with anything allowed after the agent.
ACCESS_LOG_PATTERN = (r'^([0-9.]+) (\S+) (\S+) \[(.*?) ([+-][0-9]{4})\] "(.*?)" '
                      r'([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"')

# User fields that mean an anonymous request.
ANONYMOUS_USERS = ("-", '"-"')


def access_fields(line: str | Column) -> dict[str, Column]:
    """Readability flag and named fields of an access-log line."""
    c = F.col(line) if isinstance(line, str) else line
    ok = F.coalesce(c.rlike(ACCESS_LOG_PATTERN), F.lit(False))

    def grp(i: int) -> Column:
        return F.when(ok, F.regexp_extract(c, ACCESS_LOG_PATTERN, i))

    raw_bytes = grp(8)
    return {
        "ok": ok,
        "ip": grp(1),
        "ident": grp(2),
        "user": grp(3),
        "time": grp(4),
        "zone": grp(5),
        "request": grp(6),
        "status": grp(7).try_cast("int"),
        "bytes": F.when(raw_bytes == "-", F.lit(0)).otherwise(raw_bytes.try_cast("bigint")),
        "referrer": grp(9),
        "agent": grp(10),
    }


def traffic_fields(line: str | Column) -> dict[str, Column]:
    """Fields of a mobile traffic record; trailing tabs are dropped first.

    The phone is field 1; upload and download bytes are third and second
    from the end, because some records lack the host and category fields.
    """
    c = F.col(line) if isinstance(line, str) else line
    arr = fields(F.regexp_replace(c, "\t+$", ""), "\t")
    up, down = field(arr, -3), field(arr, -2)
    counted = (F.size(arr) >= 6) & is_integer_text(up) & is_integer_text(down)
    return {
        "arr": arr,
        "counted": counted,
        "ok": counted & is_integer_text(field(arr, 0)),
        "time_ms": field(arr, 0),
        "phone": field(arr, 1),
        "up": up.try_cast("bigint"),
        "down": down.try_cast("bigint"),
    }


def search_fields(line: str | Column) -> dict[str, Column]:
    """Fields of a search-log line: time, user hash, [query], 'rank click', url."""
    c = F.col(line) if isinstance(line, str) else line
    arr = fields(c, "\t")
    q, rc = field(arr, 2), field(arr, 3)
    ok = ((F.size(arr) == 5)
          & F.coalesce(q.startswith("[") & q.endswith("]"), F.lit(False))
          & F.coalesce(rc.rlike(r"^-?[0-9]+ -?[0-9]+$"), F.lit(False)))
    return {
        "arr": arr,
        "ok": ok,
        "time": field(arr, 0),
        "user_hash": field(arr, 1),
        "query": q,
        "rank_click": rc,
        "url": field(arr, 4),
    }


def record_fields(line: str | Column) -> dict[str, Column]:
    """Fields of a typed record 'type,seq,yyyyMMdd,value'."""
    c = F.col(line) if isinstance(line, str) else line
    arr = fields(c, ",")
    kind, seq, day, value = (field(arr, i) for i in range(4))
    parsed_day = F.try_to_timestamp(day, F.lit("yyyyMMdd"))
    valid_day = F.coalesce(day.rlike("^[0-9]{8}$")
                           & (F.date_format(parsed_day, "yyyyMMdd") == day), F.lit(False))
    ok = ((F.size(arr) == 4) & F.coalesce(kind.isin("D", "H", "T"), F.lit(False))
          & is_integer_text(seq) & is_integer_text(value) & valid_day)
    return {
        "arr": arr,
        "ok": ok,
        "kind": kind,
        "seq": seq.try_cast("bigint"),
        "day": F.to_date(parsed_day),
        "value": value.try_cast("bigint"),
    }
