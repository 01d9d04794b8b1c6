"""Plain-Python statements of the month and timeline rules, for checking."""

import datetime as dt
from collections import Counter, defaultdict

DAY = dt.timedelta(days=1)


def month_start(t) -> dt.date:
    return dt.date(t.year, t.month, 1)


def next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def touched_months(start, end):
    m, last = month_start(start), month_start(end)
    while m <= last:
        yield m
        m = next_month(m)


def rollup(subs, users, dims=("university_id", "program_year", "transaction_type")):
    """subs: (id, user_id, start, end, type); users: {id: (university_id, program_year)}."""
    out = Counter()
    for sid, uid, s, e, typ in subs:
        if uid is None or uid not in users:
            continue
        uni, year = users[uid]
        values = {"university_id": uni, "program_year": year, "transaction_type": typ}
        for m in touched_months(s, e):
            out[tuple(values[d] for d in dims) + (m,)] += 1
    return out


def overlaps(subs):
    terms = [r for r in subs if r[1] is not None and r[2] <= r[3]]
    by_user = defaultdict(list)
    for r in terms:
        by_user[r[1]].append(r)
    out = {}
    for rows in by_user.values():
        for a in rows:
            n = sum(1 for b in rows if b[0] != a[0] and b[2] <= a[3] and a[2] <= b[3])
            if n:
                out[a[0]] = (a[1], n)
    return out


def chains(subs, gap=DAY):
    terms = sorted((r for r in subs if r[1] is not None and r[2] <= r[3]),
                   key=lambda r: (r[1], r[2], r[0]))
    out = []
    current, user = None, None
    for sid, uid, s, e, typ in terms:
        if current is None or uid != user or s > current[1] + gap:
            if current is not None:
                out.append((user, *current))
            current, user = [s, e, 0, 0], uid
        current[1] = max(current[1], e)
        current[2] += 1
        current[3] += typ == "PAID"
    if current is not None:
        out.append((user, *current))
    return sorted(tuple(x) for x in out)


def lapsed(subs):
    active = defaultdict(set)
    for sid, uid, s, e, typ in subs:
        if uid is None:
            continue
        for m in touched_months(s, e):
            active[m].add(uid)
    out = {}
    for m, users in active.items():
        following = next_month(m)
        out[following] = len(users - active.get(following, set()))
    return out
