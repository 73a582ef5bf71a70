"""A plain-Python, one-line-at-a-time model of the Type 2 merge rules.

Tests compare the Spark merge with it; it is deliberately naive.
"""

from __future__ import annotations

import datetime as dt

OPEN_END = dt.date(9999, 12, 31)
TRACKED = ("city", "study_hours_per_week", "parent_education")


class Conflict(Exception):
    pass


def apply_lines(versions: list[dict], lines: list[dict], fail_on_conflict: bool = True):
    """Apply lines (already in delivery order) to a list of version dicts.

    Returns (versions, actions). New versions get keys above the maximum, in order.
    """
    versions = [dict(v) for v in versions]
    next_sk = max([v["student_sk"] for v in versions], default=0)
    actions = []
    for line in lines:
        code = line["student_code"]
        cur = [v for v in versions if v["student_code"] == code and v["is_current"] is True]
        cur = max(cur, key=lambda v: (v["valid_from"] is not None, v["valid_from"] or dt.date.min,
                                      v["student_sk"]), default=None)
        d = line["snapshot_date"]
        if cur is None:
            action = "new"
        elif all(line[t] == cur[t] for t in TRACKED):
            action = "unchanged"
        elif cur["valid_from"] is not None and d < cur["valid_from"]:
            hit = any(v["student_code"] == code and all(v[t] == line[t] for t in TRACKED)
                      and v["valid_from"] is not None and v["valid_to"] is not None
                      and v["valid_from"] <= d < v["valid_to"] for v in versions)
            action = "replayed" if hit else "conflict"
            if action == "conflict" and fail_on_conflict:
                raise Conflict(line)
        else:
            action = "changed"
        actions.append(action)
        if action in ("new", "changed"):
            if action == "changed":
                cur["valid_to"] = d
                cur["is_current"] = False
            next_sk += 1
            versions.append({
                "student_sk": next_sk, "student_code": code,
                "first_name": line["first_name"], "last_name": line["last_name"],
                "gender": line["gender"], "birth_date": line["birth_date"],
                "city": line["city"], "study_hours_per_week": line["study_hours_per_week"],
                "parent_education": line["parent_education"],
                "valid_from": d, "valid_to": OPEN_END, "is_current": True,
            })
    return versions, actions
