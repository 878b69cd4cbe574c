"""A plain-Python statement of how received check-exchange files read.

Used only as a brute-force model to test the Spark jobs against.
"""

from __future__ import annotations

import base64
import binascii
import re
from datetime import datetime

FIELD_COUNTS = {"01": 7, "10": 6, "20": 6, "25": 10, "50": 7, "52": 7, "70": 9, "90": 11, "99": 32}
B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def digits(s):
    return int(s) if s is not None and re.fullmatch(r"[0-9]+", s) else None


def decode(s):
    if s is None or not B64.match(s):
        return None
    try:
        return base64.b64decode(s, validate=True)
    except binascii.Error:
        return None


def records(name, content):
    out = []
    for i, raw in enumerate(content.split("\n")):
        line = raw[:-1] if raw.endswith("\r") else raw
        if line == "":
            continue
        parts = line.split(",")
        rt, fields = parts[0], parts[1:]
        valid = FIELD_COUNTS.get(rt) == len(fields)
        out.append((name, i + 1, rt, fields, valid))
    return out


def items(name, content):
    recs = [r for r in records(name, content) if r[4]]
    out = []
    letter = bundle = 0
    bundle_id = None
    for k, (_, line_no, rt, fields, _) in enumerate(recs):
        if rt == "10":
            letter += 1
            bundle = 0
            bundle_id = None
        elif rt == "20":
            bundle += 1
            bundle_id = fields[-1]
        elif rt == "25":
            front = back = None
            got_f = got_b = False
            for _, _, rt2, f2, _ in recs[k + 1:]:
                if rt2 in ("25", "20", "10", "70", "90", "99"):
                    break
                if rt2 == "50" and not got_f:
                    front, got_f = decode(f2[-1]), True
                if rt2 == "52" and not got_b:
                    back, got_b = decode(f2[-1]), True
            cents = digits(fields[5])
            if cents is not None and cents > 999_999_999_999:
                cents = None  # beyond DECIMAL(12,2)
            seq = digits(fields[6])
            if seq is not None and seq > 2_147_483_647:
                seq = None  # beyond INT
            out.append((name, line_no, letter, bundle, bundle_id if bundle else None, fields[2],
                        fields[3], fields[4], None if cents is None else cents / 100,
                        seq, front, back))
    return out


def control_units(name, content):
    recs = [r for r in records(name, content) if r[4]]
    units = {("file", None, None): {"decl": None, "items": 0, "cents": 0}}
    letter = bundle = 0
    bundle_open = letter_open = None
    for _, _, rt, f, _ in recs:
        if rt == "10":
            letter += 1
            bundle = 0
            units[("cash_letter", letter, None)] = {"decl": None, "items": 0, "cents": 0}
            letter_open = ("cash_letter", letter, None)
            bundle_open = None
        elif rt == "20":
            bundle += 1
            units[("bundle", letter, bundle)] = {"decl": None, "items": 0, "cents": 0}
            bundle_open = ("bundle", letter, bundle)
        elif rt == "25":
            c = digits(f[5]) or 0
            keys = [("file", None, None)]
            if letter:
                keys.append(("cash_letter", letter, None))
            if bundle:
                keys.append(("bundle", letter, bundle))
            for key in keys:
                units[key]["items"] += 1
                units[key]["cents"] += c
        elif rt == "70":
            if bundle_open and units[bundle_open]["decl"] is None:
                units[bundle_open]["decl"] = (digits(f[0]), digits(f[2]))
        elif rt == "90":
            if letter_open and units[letter_open]["decl"] is None:
                units[letter_open]["decl"] = (digits(f[1]), digits(f[2]))
        elif rt == "99":
            if units[("file", None, None)]["decl"] is None:
                units[("file", None, None)]["decl"] = (digits(f[2]), digits(f[3]))
            bundle_open = letter_open = None
        if rt == "99":
            bundle_open = letter_open = None
    out = []
    for (level, ln, bn), u in units.items():
        di, dc = u["decl"] or (None, None)
        status = "PASSED" if di == u["items"] and dc == u["cents"] else "FAILED"
        out.append((name, level, ln, bn, di, u["items"], dc, u["cents"], status))
    return out


def summary(name, sender, content):
    recs = records(name, content)
    valid = [r for r in recs if r[4]]
    hdr = next((r for r in valid if r[2] == "01"), None)
    hdate = None
    if hdr is not None:
        try:
            hdate = datetime.strptime(hdr[3][4], "%Y%m%d").date() if re.fullmatch(
                r"[0-9]{8}", hdr[3][4]) else None
        except ValueError:
            hdate = None
    return (name, sender, hdate, None if hdr is None else hdr[3][6] == "Y",
            sum(r[2] == "10" for r in valid), sum(r[2] == "20" for r in valid),
            sum(r[2] == "25" for r in valid),
            sum(digits(r[3][5]) or 0 for r in valid if r[2] == "25"),
            sum(not r[4] for r in recs), any(r[2] == "99" for r in valid))


def image_lengths(name, content):
    out = []
    for _, line_no, rt, f, ok in records(name, content):
        if ok and rt in ("50", "52"):
            declared = digits(f[5])
            data = decode(f[6])
            actual = None if data is None else len(data)
            if declared is None or actual is None or declared != actual:
                out.append((name, line_no, rt, declared, actual))
    return out

