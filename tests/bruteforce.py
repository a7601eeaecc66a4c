"""Plain-Python versions of the jobs' rules, one file or line at a time, used as test oracles."""

from __future__ import annotations

import csv
import hashlib
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd

LIGATURES = {"œ": "oe", "Œ": "OE", "æ": "ae", "Æ": "AE", "ß": "ss"}
STROKES = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}


def ascii_fold(s: str) -> str:
    out = []
    for ch in s:
        if ch in LIGATURES:
            out.append(LIGATURES[ch])
        elif ch in STROKES:
            out.append(STROKES[ch])
        elif "À" <= ch <= "ɏ":
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            out.append(base if len(base) == 1 and base.isascii() else ch)
        else:
            out.append(ch)
    return "".join(out)


def normalize(s):
    if s is None:
        return None
    s = ascii_fold(s)
    s = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)
    return s.lower().replace('"', "").replace("@@", "@")


def usable(e) -> bool:
    if not e or "@" not in e or "," in e or ";" in e or len(e) > 100:
        return False
    parts = e.split("@")
    return 5 <= len(parts[1]) <= 40


def decode_file(raw: list[bytes]) -> tuple[bool, list[str]]:
    try:
        texts = [b.decode("utf-8") for b in raw]
        utf8 = True
    except UnicodeDecodeError:
        texts = [b.decode("latin-1") for b in raw]
        utf8 = False
    return utf8, [t[1:] if t.startswith("﻿") else (t[3:] if t.startswith("ï»¿") else t) for t in texts]


def front_and_groups(name: str):
    stem = name[:-4] if name.endswith(".csv") else name
    front = stem.split("[", 1)[0]
    toks = front.split("_")[:-1]
    groups = re.findall(r"\[([^\]]*)\]", stem)
    return toks, groups


def declared_columns(name: str) -> list[str]:
    toks, groups = front_and_groups(name)
    if toks and re.search(r"(?i)(?<![a-z])ok(?![a-z])", toks[0]):
        return ["mail"]
    if groups and groups[0].strip():
        return [c.strip() for c in groups[0].split(",")]
    return ["mail"]


def import_rows(root: str) -> pd.DataFrame:
    """One row per import data line: file_name, line_no, text, and the declared fields."""
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    out = []
    for name, g in lines[lines.folder == "import"].groupby("file_name"):
        if not front_and_groups(name)[0]:
            continue
        g = g.sort_values("line_no")
        _, texts = decode_file(list(g.line))
        delim = ";" if sum(t.count(";") for t in texts) > sum(t.count(",") for t in texts) else ","
        cols = declared_columns(name)
        for i, (no, text) in enumerate(zip(g.line_no, texts)):
            if text == "" or (i < 4 and "@" not in text):
                continue
            fields = next(csv.reader([text], delimiter=delim, quotechar='"'), [])
            row = {"file_name": name, "line_no": int(no), "text": text}
            for j, c in enumerate(cols):
                if c not in row:
                    v = fields[j] if j < len(fields) else None
                    row[c] = v if v != "" else None
            row["flags"] = front_and_groups(name)[1][2].split(",") if len(front_and_groups(name)[1]) > 2 else []
            out.append(row)
    df = pd.DataFrame(out)
    df["email"] = [normalize(m) if isinstance(m, str) else None for m in df.get("mail", [None] * len(df))]
    return df


def known_map(root: str) -> dict[str, int]:
    c = pd.read_parquet(f"{root}/known_contacts.parquet")
    m: dict[str, int] = {}
    for e, i in zip(c.email, c.contact_id):
        k = e.lower()
        m[k] = min(m.get(k, i), i)
    return m


def domain_match_summary(root: str) -> set[tuple]:
    rows = import_rows(root)
    known = known_map(root)
    addrs = {e for e in rows.email if isinstance(e, str) and usable(e)}
    per = defaultdict(lambda: [0, 0])
    for e in addrs:
        d = e.split("@")[1]
        per[d][0] += 1
        per[d][1] += e in known
    return {(d, u, k, u - k) for d, (u, k) in per.items()}


def propagate_ids(root: str) -> set[tuple]:
    rows = import_rows(root)
    known = known_map(root)
    top = int(pd.read_parquet(f"{root}/known_contacts.parquet").contact_id.max())
    emails = sorted({e for e in rows.email if isinstance(e, str)} - set(known), key=lambda s: s.encode())
    ids = dict(known)
    ids.update({e: top + 1 + i for i, e in enumerate(emails)})
    return {(f, n, e, ids[e]) for f, n, e in zip(rows.file_name, rows.line_no, rows.email) if isinstance(e, str)}


def keep_first(root: str) -> set[tuple]:
    rows = import_rows(root)
    rows = rows[rows.email.notna()].sort_values(["file_name", "line_no"])
    seen = set()
    out = set()
    for f, n, e in zip(rows.file_name, rows.line_no, rows.email):
        out.add((f, n, e, e not in seen))
        seen.add(e)
    return out


def match_counts(root: str) -> tuple:
    rows = import_rows(root)
    c = pd.read_parquet(f"{root}/known_contacts.parquet")
    right = Counter(e.lower() for e in c.email)
    joined = existing = new = 0
    for e in rows.email:
        k = e if isinstance(e, str) else None
        n = right.get(k, 0) if k is not None else 0
        joined += max(n, 1)
        existing += n
        new += n == 0
    return (len(rows), joined, existing, new)


def feed_filter(root: str) -> set[tuple]:
    f = pd.read_parquet(f"{root}/feed_lines.parquet")
    out = set()
    for b, n, no, line in zip(f.brand, f.file_name, f.line_no, f.line):
        e = normalize(line.split(";", 1)[0])
        if usable(e):
            out.add((b, n, int(no), e))
    return out


def feed_time(s):
    import datetime

    if s is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"):
        try:
            return datetime.datetime.strptime(s, fmt)
        except ValueError:
            pass
    return None


def load_report(root: str) -> set[tuple]:
    f = pd.read_parquet(f"{root}/feed_lines.parquet")
    f = f[f.file_name.str.startswith("desabos_NPAI_plaintes_")]
    known = known_map(root)
    acc = defaultdict(lambda: [0, 0, 0])
    for b, n, line in zip(f.brand, f.file_name, f.line):
        fields = next(csv.reader([line], delimiter=";", quotechar='"'), [])
        e = normalize(fields[0]) if fields and fields[0] != "" else None
        when = feed_time(fields[1]) if len(fields) > 1 and fields[1] != "" else None
        bad = e is None or "@" not in e or when is None
        a = acc[(b, n)]
        a[0] += 1
        a[1] += bad
        a[2] += (not bad) and e in known
    return {(b, n, r, r - bad, bad, r - bad - k, k, "OK" if bad == 0 else "PB") for (b, n), (r, bad, k) in acc.items()}


def duplicate_report(root: str) -> set[tuple]:
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    out = set()
    for name, g in lines[lines.folder == "complaints"].groupby("file_name"):
        addrs = [b.decode("latin-1").split(",", 1)[0].strip().lower() for b in g.line]
        d = len({a for a in addrs if a})
        out.add((name, len(addrs), d, len(addrs) - d))
    return out


def email_md5(e: str) -> str:
    return hashlib.md5(e.lower().encode()).hexdigest()


def folder_texts(root: str, folder: str, force_latin1: bool = False):
    """Per file of a folder: (name, [(line_no, text)]) in line order."""
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    for name, g in lines[lines.folder == folder].groupby("file_name"):
        g = g.sort_values("line_no")
        if force_latin1:
            texts = [b.decode("latin-1") for b in g.line]
        else:
            _, texts = decode_file(list(g.line))
        yield name, list(zip((int(n) for n in g.line_no), texts))


def profile_files(root: str) -> set[tuple]:
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    out = set()
    for (folder, name), g in lines.groupby(["folder", "file_name"]):
        utf8, texts = decode_file(list(g.line))
        delim = ";" if sum(t.count(";") for t in texts) > sum(t.count(",") for t in texts) else ","
        counts = Counter(t.count(delim) for t in texts if t != "")
        expected = max(counts, key=lambda c: (counts[c], c)) if counts else None
        bad = sum(1 for t in texts if t != "" and t.count(delim) != expected)
        out.add((folder, name, utf8, len(texts), delim, expected, None if expected is None else expected + 1, bad))
    return out


def status_group_names(name: str):
    groups = front_and_groups(name)[1]
    if len(groups) < 2:
        return None
    return [re.split(r"[:-]", t.strip(), maxsplit=1)[0] for t in groups[1].split(",")]


def suppressed(root: str, names=("plainte", "npai", "desabo")) -> set[str]:
    out = set()
    for name, rows in folder_texts(root, "suppress"):
        st = status_group_names(name)
        if st is not None and not any(s in names for s in st):
            continue
        for i, (_, t) in enumerate(rows):
            if i == 0 and t.strip().lower() == "mail":
                continue
            e = normalize(t)
            if e:
                out.add(e)
    return out


def export_lines(root: str):
    for name, rows in folder_texts(root, "exports"):
        for no, t in rows:
            fields = t.split(",")
            if fields[0].strip().lower() == "mail":
                continue
            yield name, no, fields


def suppress(root: str) -> set[tuple]:
    blocked = suppressed(root)
    return {(n, no, normalize(f[0])) for n, no, f in export_lines(root) if normalize(f[0]) not in blocked}


def union_blocklists(root: str) -> set[tuple]:
    return {(e, True) for e in suppressed(root, ("plainte",))}


def export_audience(root: str) -> set[tuple]:
    import datetime

    blocked = suppressed(root)
    out = set()
    for n, no, f in export_lines(root):
        cells = [None if (v == "" or v in ("NULL", "NaN", "nan", "NaT", "None")) else v.replace("\\", "") for v in (f + [None] * 9)[:9]]
        mail = normalize(cells[0]) if cells[0] is not None else None
        if mail in blocked:
            continue
        birth = None
        if cells[4] is not None and re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", cells[4]):
            try:
                d = datetime.date(*map(int, cells[4].split("-")))
                shift = -100 if d.year > 2000 else (100 if d.year < 1900 else 0)
                if shift:
                    try:
                        d = d.replace(year=d.year + shift)
                    except ValueError:
                        d = d.replace(year=d.year + shift, day=28)
                birth = d
            except ValueError:
                birth = None
        out.add((n, no, mail, cells[1], cells[2], cells[3], birth, cells[5], cells[6], cells[7], cells[8]))
    return out


def resolve_hashes(root: str) -> set[tuple]:
    h = pd.read_parquet(f"{root}/known_hashes.parquet")
    owner: dict[str, int] = {}
    for m, c in zip(h.md5, h.contact_id):
        owner[m] = min(owner.get(m, c), c)
    c = pd.read_parquet(f"{root}/known_contacts.parquet")
    email = dict(zip(c.contact_id, c.email))
    out = set()
    for name, rows in folder_texts(root, "hashes"):
        for no, t in rows:
            m = t.strip().lower()
            if m in ("", "md5"):
                continue
            cid = owner.get(m)
            out.add((name, no, m, cid, email.get(cid) if cid is not None else None))
    return out


def feed_rows(root: str):
    f = pd.read_parquet(f"{root}/feed_lines.parquet")
    for b, n, at, no, line in zip(f.brand, f.file_name, f.landed_at, f.line_no, f.line):
        fields = next(csv.reader([line], delimiter=";", quotechar='"'), [])
        fields = [v if v != "" else None for v in fields] + [None] * 7
        yield b, n, at.to_pydatetime(), int(no), fields


def optins(root: str) -> dict[str, int]:
    d = pd.read_parquet(f"{root}/dimension_codes.parquet")
    d = d[d.kind == "optin"]
    return {c: int(i) for c, i in zip(d.code, d.dim_id)}


def campaign_openers(root: str) -> set[tuple]:
    known = known_map(root)
    opt = optins(root)
    acc = Counter()
    for b, n, _, _, f in feed_rows(root):
        if not n.startswith("ouvreurs_"):
            continue
        e = normalize(f[0]) if f[0] is not None else None
        try:
            ext = int(f[2]) if f[2] is not None and re.fullmatch(r"[+-]?\d+", f[2].strip()) else None
        except ValueError:
            ext = None
        if ext is None or e not in known:
            continue
        acc[(opt.get(b[:3]), ext, known[e])] += 1
    return {(o, x, c, k) for (o, x, c), k in acc.items()}


def strip_marks(s: str) -> str:
    return unicodedata.normalize("NFC", "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn"))


def upsert_campaigns(root: str) -> set[tuple]:
    opt = optins(root)
    stored = pd.read_parquet(f"{root}/known_campaigns.parquet")
    have: dict = {}
    for c, o, x, nm in sorted(zip(stored.campaign_id, stored.optin_id, stored.external_id, stored.name), reverse=True):
        have[(int(o), int(x))] = (int(c), nm)
    first: dict = {}
    for b, n, at, no, f in feed_rows(root):
        if not n.startswith("ouvreurs_") or f[2] is None or not re.fullmatch(r"[+-]?\d+", f[2].strip()):
            continue
        o = opt.get(b[:3])
        if o is None:
            continue
        key = (o, int(f[2]))
        cand = ((at, n, no), strip_marks(f[3]) if f[3] is not None else None)
        if key not in first or cand[0] < first[key][0]:
            first[key] = cand
    top = int(stored.campaign_id.max())
    out = {(c, o, x, nm) for (o, x), (c, nm) in have.items()}
    for i, key in enumerate(sorted(k for k in first if k not in have)):
        out.add((top + 1 + i, key[0], key[1], first[key][1]))
    return out


def enroll_unknown_contacts(root: str) -> set[tuple]:
    known = known_map(root)
    opt = optins(root)
    import datetime

    first: dict = {}
    for b, n, at, no, f in feed_rows(root):
        e = normalize(f[0]) if f[0] is not None else None
        if not usable(e) or e in known:
            continue
        m = re.search(r"(\d{8})\.csv$", n)
        day = datetime.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
        cand = ((at, n, no), opt.get(b[:3]), day)
        if e not in first or cand[0] < first[e][0]:
            first[e] = cand
    top = int(pd.read_parquet(f"{root}/known_contacts.parquet").contact_id.max())
    return {
        (e, top + 1 + i, email_md5(e), first[e][1], first[e][2])
        for i, e in enumerate(sorted(first, key=lambda s: s.encode()))
    }


def feed_lateness_report(root: str) -> set[tuple]:
    import datetime

    acc: dict = {}
    for b, n, at, no, f in feed_rows(root):
        m = re.search(r"(\d{8})\.csv$", n)
        day = datetime.datetime.strptime(m.group(1), "%Y%m%d").date()
        a = acc.setdefault((b, n), [day, at, 0, 0, 0])
        a[1] = min(a[1], at)
        a[2] += 1
        t = feed_time(f[1])
        a[3] += t is not None and t.date() < day
        a[4] += t is None
    return {(b, n, d, at, (at.date() - d).days - 1, k, early, bad) for (b, n), (d, at, k, early, bad) in acc.items()}


def import_complaints(root: str) -> set[tuple]:
    c = pd.read_parquet(f"{root}/known_contacts.parquet")
    flag = {}
    for e, i, ok in zip(c.email, c.contact_id, c.ok_plainte):
        k = e.lower()
        if k not in flag or i < flag[k][0]:
            flag[k] = (int(i), bool(ok))
    addrs = set()
    for _, rows in folder_texts(root, "complaints", force_latin1=True):
        for _, t in rows:
            a = t.split(",", 1)[0].strip().lower()
            if "@" in a and ";" not in a:
                addrs.add(a[:100])
    top = int(c.contact_id.max())
    new = sorted((a for a in addrs if a not in flag), key=lambda s: s.encode())
    out = {(a, top + 1 + i, "new") for i, a in enumerate(new)}
    out |= {(a, flag[a][0], "first" if flag[a][1] else "already") for a in addrs if a in flag}
    return out


def attach_previous_export(root: str) -> set[tuple]:
    first: dict = {}
    for n, no, f in export_lines(root):
        e = normalize(f[0])
        prov = f[8] if len(f) > 8 and f[8] != "" else None
        if e not in first or (n, no) < first[e][0]:
            first[e] = ((n, no), prov)
    c = pd.read_parquet(f"{root}/known_contacts.parquet")
    return {(int(i), first[e.lower()][1] if e.lower() in first else None) for i, e in zip(c.contact_id, c.email)}


def insert_new_contacts(root: str) -> set[tuple]:
    rows = import_rows(root)
    known = known_map(root)
    flags: dict = defaultdict(set)
    for e, fl in zip(rows["email"], rows["flags"]):
        if isinstance(e, str) and usable(e) and e not in known:
            flags[e] |= set(fl)
    top = int(pd.read_parquet(f"{root}/known_contacts.parquet").contact_id.max())
    return {
        (top + 1 + i, e, e.split("@")[1], True, True, 0, True if "b2c" in flags[e] else None, True if "b2b" in flags[e] else None)
        for i, e in enumerate(sorted(flags, key=lambda s: s.encode()))
    }


CONTACT_COLUMNS = [
    "mail", "prenom", "nom", "civilite", "birth", "cp", "ville", "ip", "provenance",
    "date", "port", "tel", "tel1", "tel2", "score",
]


def read_contact_files(root: str) -> set[tuple]:
    rows = import_rows(root)
    out = set()
    for r in rows.to_dict("records"):
        out.add((r["file_name"], r["line_no"], *[r.get(c) if isinstance(r.get(c), str) else None for c in CONTACT_COLUMNS]))
    return out


def decode_lines(root: str) -> set[tuple]:
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    out = set()
    for (folder, name), g in lines.groupby(["folder", "file_name"]):
        utf8, texts = decode_file(list(g.line))
        for no, t in zip(g.line_no, texts):
            out.add((folder, name, int(no), t, "utf-8" if utf8 else "latin-1"))
    return out


def unescape(t: str) -> str:
    for pat, rep in ((r"&e(?:acute|grave);?", "e"), (r"&agrave;?", "a"), (r"&amp;?", "&")):
        t = re.sub(pat, rep, t)
    return re.sub(r"[&;]", "", t) if "&" in t else t


def unescape_html(root: str) -> set[tuple]:
    return {(f, n, no, unescape(t)) for f, n, no, t, _ in decode_lines(root) if "&" in t}


def repair_ragged_lines(root: str) -> set[tuple]:
    lines = pd.read_parquet(f"{root}/list_lines.parquet")
    out = set()
    for (folder, name), g in lines.groupby(["folder", "file_name"]):
        _, texts = decode_file(list(g.line))
        delim = ";" if sum(t.count(";") for t in texts) > sum(t.count(",") for t in texts) else ","
        counts = Counter(t.count(delim) for t in texts if t != "")
        if not counts:
            continue
        expected = max(counts, key=lambda c: (counts[c], c))
        for no, t in zip(g.line_no, texts):
            if t == "":
                continue
            new = t
            if t.count(delim) != expected:
                new = unescape(t)
                n = new.count(delim)
                parts = new.split(delim)
                if n > expected:
                    new = delim.join(parts[:expected] + ["".join(parts[expected:])])
                elif n < expected:
                    if n > 0:
                        new = delim.join(parts[:-1]) + delim * (expected - n) + delim + parts[-1]
                    else:
                        new = new + delim * (expected - n)
            out.add((folder, name, int(no), new, new != t))
    return out
