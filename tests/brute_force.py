"""Brute-force versions of the jobs for tests: every pair compared, plain Python.

Keys come from the plain-SQL statement of cleaning (checked separately against
the Spark job); everything after that is written from the rules directly,
without Spark, so the Spark plans can be checked against it on small tables.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from compare import duckdb_rows

from patlink.plans.flow_sql import FORM_PATTERN_CTE, clean_key_sql


def levenshtein(a: str, b: str) -> int:
    """Edit distance in code points."""
    if len(a) < len(b):
        a, b = b, a
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def passes(a: str, b: str, t: int) -> tuple[bool, int, float]:
    """(passes threshold t, distance, score) under 100*d <= (100-t)*L."""
    L = max(len(a), len(b))
    if 100 * min(len(a), len(b)) < t * L:
        return False, -1, 0.0
    d = levenshtein(a, b)
    return 100 * d <= (100 - t) * L, d, 100.0 * (L - d) / L


def keyed(tables_dir: str, table: str, column: str) -> dict:
    """Raw value -> (key or None, rows) for every distinct raw value of a column."""
    sql = (f"WITH {FORM_PATTERN_CTE} SELECT name, {clean_key_sql('name')} AS key, count(*) "
           f"FROM (SELECT {column} AS name FROM {table}) t GROUP BY name")
    _, rows = duckdb_rows(tables_dir, sql)
    return {name: (key, n) for name, key, n in rows}


def pair_id(source: str, target: str) -> str:
    return "p" + hashlib.md5((source + "\x1f" + target).encode("utf-8")).hexdigest()


def fuzzy_pairs(sources: set, targets: set, t: int) -> dict:
    """(source_key, target_key) -> (distance, score) for every pair passing threshold t."""
    out = {}
    for s in sources:
        for g in targets:
            ok, d, score = passes(s, g, t)
            if ok:
                out[(s, g)] = (d, score)
    return out


def best_of(pairs: dict) -> dict:
    """Pairs holding the top score of their source key."""
    top = {}
    for (s, _), (_, score) in pairs.items():
        top[s] = max(top.get(s, -1.0), score)
    return {k: v for k, v in pairs.items() if v[1] == top[k[0]]}


def link(src_names: dict, tgt_names: dict, tiers) -> list[tuple]:
    """Stage-1 style pairs: strict on equal keys, then the best fuzzy pairs of each tier."""
    key_rows = defaultdict(int)
    for key, n in src_names.values():
        if key is not None:
            key_rows[key] += n
    tgt_keys = {k for k, _ in tgt_names.values() if k is not None}

    def tier_of(n):
        for label, min_records, thr in tiers:
            if n >= min_records:
                return label, thr
        raise AssertionError("no tier")

    key_pairs = {}
    for key, n in key_rows.items():
        label, thr = tier_of(n)
        if key in tgt_keys:
            key_pairs[(key, key)] = ("strict", label, 100.0)
        elif thr is not None:
            for (s, g), (_, score) in best_of(fuzzy_pairs({key}, tgt_keys, thr)).items():
                key_pairs[(s, g)] = ("fuzzy", label, score)
    by_tkey = defaultdict(list)
    for name, (key, _) in tgt_names.items():
        if key is not None:
            by_tkey[key].append(name)
    rows = []
    for sname, (skey, n) in src_names.items():
        if skey is None:
            continue
        for (s, g), (mtype, label, score) in key_pairs.items():
            if s == skey:
                for tname in by_tkey[g]:
                    rows.append([pair_id(sname, tname), sname, tname, mtype, label, score, n])
    n_targets = defaultdict(int)
    for r in rows:
        n_targets[r[1]] += 1
    return [tuple(r + [n_targets[r[1]] > 1]) for r in rows]


def match_stage(tables_dir: str, tiers=(("Tier 1", 1, 90),)) -> list[tuple]:
    """Stage-1 pairs with route, from the raw tables."""
    pairs = link(keyed(tables_dir, "patents", "assignee_name"), keyed(tables_dir, "acquirors", "acquiror_name"),
                 tiers)
    return [p + ("auto" if p[3] == "strict" and not p[7] else "review",) for p in pairs]


def registry_match_stage(tables_dir: str, threshold: int = 90) -> list[tuple]:
    return link(keyed(tables_dir, "acquirors", "acquiror_name"), keyed(tables_dir, "registry", "conm"),
                (("Tier 1", 1, threshold),))


def latest_decisions(tables_dir: str, stage: str) -> dict:
    """pair_id -> keep of the latest non-null decision of a stage."""
    _, rows = duckdb_rows(tables_dir, "SELECT review_id, stage, pair_id, source_name, target_name, keep, "
                                      "decided_at FROM review_verdicts WHERE keep IS NOT NULL")
    best = {}
    for rid, st, pid, s, t, keep, at in rows:
        if st != stage:
            continue
        pid = pid or pair_id(s, t)
        if pid not in best or (at, rid) > best[pid][0]:
            best[pid] = ((at, rid), keep)
    return {k: v[1] for k, v in best.items()}


def dictionary(stage1: list[tuple], decisions: dict) -> dict:
    """alias -> (acquiror, match_type, origin, score, batch_seq) under the fixed precedence."""
    mappings = [(p[1], p[2], p[3], "review", p[5], 1) for p in stage1
                if p[8] == "review" and decisions.get(p[0]) is True]
    mappings += [(p[1], p[2], p[3], "auto", p[5], 2) for p in stage1 if p[8] == "auto"]
    out = {}
    for alias, acq, mtype, origin, score, seq in mappings:
        rank = (seq, -score, acq)
        if alias not in out or rank < out[alias][0]:
            out[alias] = (rank, (acq, mtype, origin, score, seq))
    return {k: v[1] for k, v in out.items()}


def typed_year(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[0-9]+(\.0)?", t):
        return int(t.split(".")[0])
    return None


def aggregate(tables_dir: str, dictionary_map: dict, years=range(1993, 1998)) -> dict:
    """row_id -> (counts..., aliases tuple) for every deal row, from a given alias -> acquiror map."""
    _, patents = duckdb_rows(tables_dir, "SELECT patent_id, assignee_name, patent_year, inventor_count FROM patents")
    _, deals = duckdb_rows(tables_dir, "SELECT row_id, acquiror_name FROM acquirors")
    years = list(years)
    inv = {}
    alias_rows = defaultdict(lambda: defaultdict(int))
    for pid, name, year_text, n_inv in patents:
        y = typed_year(year_text)
        if pid is None or pid.strip(" ") == "" or y is None or y not in years or name not in dictionary_map:
            continue
        acq = dictionary_map[name]
        key = (acq, y, pid)
        inv[key] = max(inv.get(key, 0), n_inv or 0)
        alias_rows[acq][name] += 1
    n_pat = defaultdict(int)
    n_inv = defaultdict(int)
    for (acq, y, _), v in inv.items():
        n_pat[(acq, y)] += 1
        n_inv[(acq, y)] += v
    aliases = {acq: tuple(n for n, _ in sorted(c.items(), key=lambda kv: (-kv[1], kv[0])))
               for acq, c in alias_rows.items()}
    out = {}
    for row_id, acq in deals:
        out[row_id] = (tuple(n_pat[(acq, y)] for y in years) + tuple(n_inv[(acq, y)] for y in years),
                       aliases.get(acq, ()))
    return out
