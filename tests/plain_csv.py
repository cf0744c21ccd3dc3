"""A plain-Python, line-at-a-time reading of the upload rules, used as a brute-force
check of the Spark parsers on small inputs."""

from __future__ import annotations

import re

WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip(text):
    return None if text is None else text.strip(WHITESPACE)


def split_quoted_line(line):
    """Fields of one CSV line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            j += 1
            while j < n and line[j] in WHITESPACE:
                j += 1
            if j < n and line[j] != ",":
                return None
            value = "".join(buf)
            fields.append(value if value != "" else None)
            if j >= n:
                return fields
            i = j + 1
        else:
            j = line.find(",", i)
            end = n if j < 0 else j
            value = line[i:end]
            fields.append(value if value != "" else None)
            if j < 0:
                return fields
            i = j + 1


def parse_number(text, kind):
    t = strip(text)
    if t is None or t == "":
        return True, None
    if kind in ("long", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return False, None
        v = int(t)
        limit = 2**63 if kind == "long" else 2**31
        return (-limit <= v < limit), v
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", t):
        return False, None
    return True, float(t)


def ingest_by_hand(rows, file_name, fields):
    """rows: (source_file, line_no, value); fields: [(name, kind)] -> accepted tuples."""
    files = [r for r in rows if r[0].endswith("/" + file_name)]
    headers = {r[0]: strip(r[2]) for r in files if r[1] == 1}
    out = []
    for source, line_no, value in files:
        t = strip(value)
        if t == headers.get(source) or t == "":
            continue
        parts = split_quoted_line(value)
        if parts is None:
            continue
        parts = parts + [None] * (len(fields) - len(parts))
        row, ok = [source, line_no], True
        for (name, kind), raw in zip(fields, parts):
            if kind == "text":
                row.append(raw)
                continue
            good, v = parse_number(raw, kind)
            ok = ok and good
            row.append(v)
        if ok:
            out.append(tuple(row))
    return out
