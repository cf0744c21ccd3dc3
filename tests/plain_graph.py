"""Plain-Python breadth-first search and union-find over seating rows, used as a
brute-force check of the Spark graph jobs on small inputs."""

from __future__ import annotations

from collections import defaultdict, deque

from tests.plain_csv import strip


def _edges(seating_rows):
    people, tables = defaultdict(set), defaultdict(set)
    for pid, _name, table in seating_rows:
        pid, table = strip(pid), strip(table)
        people[pid].add(table)
        tables[table].add(pid)
    return people, tables


def contact_counts(seating_rows):
    people, tables = _edges(seating_rows)
    out = []
    for pid, ts in people.items():
        met = set().union(*(tables[t] for t in ts)) - {pid}
        out.append((pid, len(ts), len(met)))
    return out


def hop_distances(seating_rows, report_ids):
    people, tables = _edges(seating_rows)
    sources = {strip(r) for r in report_ids if r is not None} & set(people)
    dist = {p: 0 for p in sources}
    queue = deque(sources)
    while queue:
        p = queue.popleft()
        for t in people[p]:
            for q in tables[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    return [(p, d) for p, d in dist.items() if d > 0]


def components(seating_rows):
    people, tables = _edges(seating_rows)
    parent = {p: p for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in tables.values():
        members = sorted(members)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in people:
        groups[find(p)].append(p)
    out = []
    for members in groups.values():
        smallest = min(members)
        out.extend((p, smallest, len(members)) for p in members)
    return out
