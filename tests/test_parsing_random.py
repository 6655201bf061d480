"""Parsers against plain-Python statements of the same rules, on generated dirty values."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from visitflow.functions.parsing import has_bad_token, parse_date, parse_id_list, parse_time

TOKENS = ["1", "12", "0", "-3", "+4", " 7", "8 ", "", "x", "3.0", "-", "+", "null", "٣",
          "99999999999999999999", "9223372036854775807", "-9223372036854775808",
          "9223372036854775808", "\t5", "1e3", "0x1f"]


def python_ids(text):
    if text is None:
        return None
    out = []
    for token in text.split(","):
        t = token.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) and -(2**63) <= int(t) < 2**63:
            out.append(int(t))
    return out


def python_bad(text):
    """Some token of the list is dropped (an empty list text has one empty token)."""
    return text is not None and len(python_ids(text)) != len(text.split(","))


def python_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}", text, flags=re.ASCII):
        return None
    day, clock = text.split(" ")
    h, m, s = (int(x) for x in clock.split(":"))
    try:
        return dt.datetime.combine(dt.date.fromisoformat(day), dt.time(h, m, s))
    except ValueError:
        return None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text, flags=re.ASCII):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_id_lists(spark):
    rng = random.Random(17)
    lists = [None, ""] + [",".join(rng.choice(TOKENS) for _ in range(rng.randint(1, 6))) for _ in range(2000)]
    df = spark.createDataFrame([(s,) for s in lists], "s string")
    rows = df.select("s", parse_id_list("s").alias("ids"), has_bad_token("s").alias("bad")).collect()
    for r in rows:
        assert r["ids"] == python_ids(r["s"]), r["s"]
        assert r["bad"] == python_bad(r["s"]), r["s"]


def test_times_and_dates(spark):
    rng = random.Random(23)

    def part(width, hi):
        v = rng.randint(0, hi)
        return str(v) if rng.random() < 0.2 else str(v).zfill(width)

    texts = []
    for _ in range(3000):
        day = f"{rng.choice(['2024', '2023', '2025', '0999'])}-{part(2, 13)}-{part(2, 32)}"
        clock = f"{part(2, 25)}:{part(2, 61)}:{part(2, 61)}"
        texts.append(rng.choice([f"{day} {clock}", day, f"{day}T{clock}", f"{day}  {clock}"]))
    df = spark.createDataFrame([(t,) for t in texts + [None, "", "n/a"]], "t string")
    rows = df.select("t", parse_time("t").alias("ts"), parse_date(F.col("t")).alias("d")).collect()
    for r in rows:
        assert r["ts"] == python_time(r["t"]), r["t"]
        assert r["d"] == python_date(r["t"]), r["t"]
