"""Landed-line scan, quarantine and field inventory against an independent Python line parser."""

import datetime as dt
import json
import math
import os
import re

import pytest

FIELDS = ["transaction_id", "customer_id", "product_id", "amount", "quantity",
          "transaction_date", "discount_code", "payment_method"]
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


class Num(str):
    """A JSON number kept as its source text."""


class Const(str):
    """NaN, Infinity or -Infinity as written."""


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(line):
    t = line[1:] if line.startswith("﻿") else line
    t = t.strip(" \t\r\n")
    if t == "":
        return "blank", None
    try:
        obj, end = json.JSONDecoder(
            object_pairs_hook=_pairs, parse_int=Num, parse_float=Num, parse_constant=Const
        ).raw_decode(t)
    except ValueError:
        return "malformed", None
    if end != len(t) or not isinstance(obj, dict):
        return "malformed", None
    return "object", obj


def _is_num(v):
    return isinstance(v, (Num, Const))


def _int32(v):
    return isinstance(v, Num) and re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31


def _real_time(s):
    if not TIME.fullmatch(s):
        return False
    try:
        dt.datetime(int(s[0:4]), int(s[5:7]), int(s[8:10]), int(s[11:13]), int(s[14:16]), int(s[17:19]))
    except ValueError:
        return False
    return True


def reason(line):
    kind, obj = decode(line)
    if kind != "object":
        return kind
    if not isinstance(obj.get("transaction_id"), str) or isinstance(obj.get("transaction_id"), Num):
        return "missing_key"
    a = obj.get("amount")
    if a is not None and (not _is_num(a) or isinstance(a, Const) or math.isinf(float(a))):
        return "bad_type"
    q = obj.get("quantity")
    if q is not None and not _int32(q):
        return "bad_type"
    d = obj.get("transaction_date")
    if d is not None and (not isinstance(d, str) or _is_num(d) or not _real_time(d)):
        return "bad_time"
    return None


def scan(line):
    kind, obj = decode(line)
    if kind == "blank":
        return None
    if kind != "object":
        return {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f == "amount":
            if isinstance(v, Const):
                out[f] = float("nan") if v == "NaN" else None
            elif isinstance(v, Num):
                x = float(v)
                out[f] = None if math.isinf(x) else x
            else:
                out[f] = None
        elif f == "quantity":
            out[f] = int(v) if _int32(v) else None
        else:
            out[f] = str(v) if isinstance(v, str) else None
    return out


def _dirs(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd"), os.path.join(data_root, "sf0.1")]


def _lines(spark, d):
    return spark.read.parquet(os.path.join(d, "landed_lines.parquet"))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_large_amounts_are_summed(spark):
    from tidemark.functions.money import revenue_sum

    df = spark.createDataFrame([(1e17,), (0.25,), (float("inf"),), (None,)], "amount double")
    assert df.select(revenue_sum("amount")).first()[0] == 1e17
