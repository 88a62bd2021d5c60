"""A plain one-request-at-a-time replay of enrollment requests, used as the
independent reference for the distributed engine."""

from __future__ import annotations

from decimal import Decimal


def replay(state_rows, request_rows, student_ids, course_ids, next_id=None, ops=None, request_ids=False):
    """Apply requests in request_id order; return (outcomes, state, audit).

    state_rows: (enrollment_id, student_id, course_id, semester, grade)
    request_rows: (request_id, ts, op, student_id, course_id, semester, grade)
    """
    rows = {r[0]: list(r) for r in state_rows}
    by_triple = {}
    for eid, s, c, sem, _ in rows.values():
        by_triple.setdefault((s, c, sem), set()).add(eid)
    if next_id is None:
        next_id = max(rows, default=0) + 1
    seen = {}
    for r in request_rows:
        seen.setdefault(r[0], r)
    outcomes, audit = {}, []
    for rid in sorted(seen):
        _, ts, op, s, c, sem, grade = seen[rid]
        op = op.strip().upper() if op is not None else None
        if ops is not None and op not in ops:
            continue
        triple = (s, c, sem)
        present = sorted(by_triple.get(triple, ()))
        if op not in ("ADD", "REMOVE", "UPDATE"):
            reason = "BAD_OP"
        elif sem is None or not 1 <= sem <= 4:
            reason = "BAD_SEMESTER"
        elif s is None or s not in student_ids:
            reason = "UNKNOWN_STUDENT"
        elif c is None or c not in course_ids:
            reason = "UNKNOWN_COURSE"
        elif op == "ADD" and present:
            reason = "ALREADY_ENROLLED"
        elif op != "ADD" and not present:
            reason = "NOT_ENROLLED"
        elif op == "UPDATE" and (grade is None or not Decimal(0) <= grade <= Decimal(100)):
            reason = "BAD_GRADE"
        else:
            reason = None
        if reason is not None:
            outcomes[rid] = (rid, False, reason, None)
            continue
        if op == "ADD":
            eid = next_id
            next_id += 1
            rows[eid] = [eid, s, c, sem, None]
            by_triple.setdefault(triple, set()).add(eid)
            audit.append((rid, ts, "INSERT", eid, s, c, sem, None, None))
            outcomes[rid] = (rid, True, None, eid)
        elif op == "REMOVE":
            for eid in present:
                audit.append((rid, ts, "DELETE", eid, s, c, sem, rows[eid][4], None))
                del rows[eid]
            by_triple[triple] = set()
            outcomes[rid] = (rid, True, None, present[0])
        else:
            for eid in present:
                old = rows[eid][4]
                if old != grade:
                    audit.append((rid, ts, "UPDATE", eid, s, c, sem, old, grade))
                rows[eid][4] = grade
            outcomes[rid] = (rid, True, None, present[0])
    audit.sort(key=lambda a: (a[0], a[3]))
    numbered = [(i, *a[0 if request_ids else 1 :]) for i, a in enumerate(audit, start=1)]
    state = sorted(tuple(r) for r in rows.values())
    return sorted(outcomes.values()), state, numbered
