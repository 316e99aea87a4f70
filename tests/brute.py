"""Plain-Python versions of the landed-file rules, used as test oracles."""

from __future__ import annotations

import csv
import datetime as dt
import re

from carteira.functions.headers import normalize_header

FLAT = re.compile(r"raw/([^/]+)/([0-9]{8})_raw_file\.csv")
PART = re.compile(r"raw/([^/]+)/([0-9]{8})_raw_file/run=([^/]+)/[^/]*\.csv")


def split_lines(body: str) -> list[str]:
    if body.startswith("\ufeff"):
        body = body[1:]
    lines = re.split(r"\r?\n", body)
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return lines


def fields(line: str) -> list[str | None]:
    return [f if f != "" else None for f in next(csv.reader([line]))] if line else [None]


def grouped_integer(v):
    if v is None:
        return None
    s = v.replace('"', "").replace(".", "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2**63) <= n < 2**63 else None


def decimal_comma(v):
    if v is None:
        return None
    s = v.replace(",", ".").strip()
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def csv_scan(objects) -> list[tuple]:
    out = []
    for o in objects:
        if not o["object_key"].endswith(".csv"):
            continue
        lines = split_lines(o["body"])
        if not lines:
            continue
        header = [h or "" for h in fields(lines[0])]
        for n, line in enumerate(lines[1:], start=1):
            f = fields(line)
            for p, name in enumerate(header, start=1):
                out.append((o["file_id"], n, p, name, f[p - 1] if p <= len(f) else None))
    return out


def detail_rows(objects) -> list[tuple]:
    lines = []
    for o in objects:
        key = o["object_key"]
        flat, part = FLAT.fullmatch(key), PART.fullmatch(key)
        if not (flat or part):
            continue
        if flat:
            index_code, day = flat.group(1), flat.group(2)
            order = (0, "", o["landed_at"], o["file_id"])
        else:
            index_code, day = part.group(1), part.group(2)
            order = (1, part.group(3), dt.datetime.min.replace(tzinfo=o["landed_at"].tzinfo), 0)
        text = split_lines(o["body"])
        if not text:
            continue
        names = [normalize_header(h or "") for h in fields(text[0])]
        if len(set(names)) < len(names):
            continue
        pos = {}
        for i, n in enumerate(names):
            pos.setdefault(n, i)

        def get(f, name):
            i = pos.get(name)
            return f[i] if i is not None and i < len(f) else None

        for line in text[1:]:
            f = fields(line)
            lines.append((index_code, day, order, get(f, "ingestion_type"), [
                get(f, "codigo"), get(f, "acao"), get(f, "tipo"),
                grouped_integer(get(f, "qtde_teorica")), decimal_comma(get(f, "percentual_participacao")),
            ]))
    best = {}
    for ic, day, order, typ, _ in lines:
        if typ is None:
            continue
        k = (ic, day, typ)
        if k not in best or order > best[k]:
            best[k] = order
    return [
        (*vals, day, typ, ic)
        for ic, day, order, typ, vals in lines
        if typ is not None and best[(ic, day, typ)] == order
    ]
