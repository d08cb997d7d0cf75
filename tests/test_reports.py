"""Derived reports against plain-Python recomputation from checked inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute_force as ref
from compare import data_dir, duckdb_rows

from patlink.plans import dictionary_jobs, matching_jobs, panel_jobs, review_jobs

ODD = data_dir("odd")


def _stage1():
    return ref.match_stage(ODD)


def _dictionary():
    return {a: v[0] for a, v in ref.dictionary(_stage1(), ref.latest_decisions(ODD, "match")).items()}


def _patent_rows():
    _, rows = duckdb_rows(ODD, "SELECT patent_id, assignee_name, patent_year, inventor_count, inventor_ids FROM patents")
    return rows


def test_match_rates(spark):
    src = ref.keyed(ODD, "patents", "assignee_name")
    key_rows = defaultdict(int)
    for key, n in src.values():
        if key is not None:
            key_rows[key] += n
    kind = {}
    for p in _stage1():
        kind[src[p[1]][0]] = p[3]
    by = defaultdict(lambda: [0, 0])
    for key, n in key_rows.items():
        by[kind.get(key, "none")][0] += 1
        by[kind.get(key, "none")][1] += n
    total_k, total_r = len(key_rows), sum(key_rows.values())
    expected = {("Tier 1", t): (k, r, k / total_k, r / total_r) for t, (k, r) in by.items()}
    expected[("Tier 1", None)] = (total_k, total_r, 1.0, 1.0)
    got = {(r.tier, r.match_type): (r.n_keys, r.n_records, round(r.key_share, 9), round(r.record_share, 9))
           for r in matching_jobs.match_rates(spark, ODD).collect()}
    assert got == {k: (a, b, round(c, 9), round(d, 9)) for k, (a, b, c, d) in expected.items()}


def test_unmatched_assignees_top(spark):
    src = ref.keyed(ODD, "patents", "assignee_name")
    matched = {src[p[1]][0] for p in _stage1()}
    rows = defaultdict(int)
    spellings = defaultdict(list)
    for name, (key, n) in src.items():
        if key is not None and key not in matched:
            rows[key] += n
            spellings[key].append((-n, name))
    ranked = sorted(rows.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    expected = [(i + 1, k, n, min(spellings[k])[1]) for i, (k, n) in enumerate(ranked)]
    got = sorted(tuple(r) for r in matching_jobs.unmatched_assignees_top(spark, ODD).collect())
    assert got == expected


def test_resolution_rate_and_portfolio(spark):
    dictionary = _dictionary()
    per_year = defaultdict(set)
    resolved = defaultdict(set)
    portfolio = defaultdict(dict)
    years = defaultdict(list)
    for pid, name, year_text, n_inv, _ in _patent_rows():
        y = ref.typed_year(year_text)
        if pid.strip(" ") == "" or y is None:
            continue
        per_year[y].add(pid)
        if name in dictionary:
            resolved[y].add(pid)
            acq = dictionary[name]
            portfolio[acq][pid] = max(portfolio[acq].get(pid, 0), n_inv or 0)
            years[acq].append(y)
    got = {r.patent_year: (r.n_patents, r.n_resolved) for r in panel_jobs.resolution_rate_by_year(spark, ODD).collect()}
    assert got == {y: (len(p), len(resolved[y])) for y, p in per_year.items()}
    totals = {r.acquiror_name: (r.n_patents, r.n_inventors, r.first_year, r.last_year)
              for r in panel_jobs.acquiror_portfolio_totals(spark, ODD).collect()}
    assert totals == {a: (len(p), sum(p.values()), min(years[a]), max(years[a])) for a, p in portfolio.items()}
    all_resolved = len({pid for s in resolved.values() for pid in s})
    top = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    got_top = [(r.rank, r.acquiror_name, r.n_patents, round(r.share, 9))
               for r in sorted(panel_jobs.top_acquirors_by_patents(spark, ODD).collect(), key=lambda r: r.rank)]
    assert got_top == [(i + 1, a, v[0], round(v[0] / all_resolved, 9)) for i, (a, v) in enumerate(top)]


def test_distinct_inventors_exact_and_estimated(spark):
    dictionary = _dictionary()
    people_of = defaultdict(set)
    keys = set()
    for pid, name, year_text, _, ids in _patent_rows():
        people_of[pid] |= {p for p in (ids or []) if p is not None}
    for pid, name, year_text, _, _ in _patent_rows():
        y = ref.typed_year(year_text)
        if pid.strip(" ") != "" and y is not None and 1993 <= y <= 1997 and name in dictionary:
            keys.add((dictionary[name], y, pid))
    people = defaultdict(set)
    groups = set()
    for acq, y, pid in keys:
        groups.add((acq, y))
        people[(acq, y)] |= people_of[pid]
    exact = {g: len(people[g]) for g in groups}
    got = {(r.acquiror_name, r.patent_year): r.n_people for r in panel_jobs.yearly_distinct_inventors(spark, ODD).collect()}
    assert got == exact
    for r in panel_jobs.approx_distinct_inventors(spark, ODD).collect():
        n = exact[(r.acquiror_name, r.patent_year)]
        assert abs(r.est_people - n) <= (2 if n < 40 else 0.05 * n)


def test_deal_coverage(spark):
    dictionary = _dictionary()
    covered = set()
    for pid, name, year_text, _, _ in _patent_rows():
        y = ref.typed_year(year_text)
        if pid.strip(" ") != "" and y is not None and 1993 <= y <= 1997 and name in dictionary:
            covered.add(dictionary[name])
    _, deals = duckdb_rows(ODD, "SELECT year(announce_date), acquiror_name FROM acquirors")
    by = defaultdict(lambda: [0, 0])
    for y, acq in deals:
        by[y][0] += 1
        by[y][1] += acq in covered
    got = {r.announce_year: (r.n_deals, r.n_covered) for r in panel_jobs.deal_patent_coverage(spark, ODD).collect()}
    assert got == {y: tuple(v) for y, v in by.items()}


def test_review_outcomes_partition_the_queue(spark):
    queue = [p for p in _stage1() if p[8] == "review"]
    decisions = ref.latest_decisions(ODD, "match")
    expected = Counter("accepted" if decisions.get(p[0]) is True else
                       "rejected" if decisions.get(p[0]) is False else "undecided" for p in queue)
    got = Counter(r.outcome for r in review_jobs.apply_review(spark, ODD).collect())
    assert got == expected
    progress = {(r.stage, r.match_type): r for r in review_jobs.review_progress(spark, ODD).collect()}
    for r in progress.values():
        assert r.n_accepted + r.n_rejected + r.n_undecided == r.n_queue
    assert sum(r.n_queue for (stage, _), r in progress.items() if stage == "match") == len(queue)


def test_ambiguous_matches(spark):
    targets = defaultdict(set)
    best = {}
    rows = {}
    for p in _stage1():
        if p[7]:
            targets[p[1]].add(p[2])
            best[p[1]] = max(best.get(p[1], 0.0), p[5])
            rows[p[1]] = p[6]
    got = {r.source_name: (r.n_targets, tuple(r.targets), r.score, r.n_records)
           for r in matching_jobs.ambiguous_matches(spark, ODD).collect()}
    assert got == {s: (len(t), tuple(sorted(t)), best[s], rows[s]) for s, t in targets.items()}


def test_dictionary_view_positions(spark):
    view = dictionary_jobs.dictionary_view(spark, ODD).collect()
    ordered = sorted(view, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(view) + 1))
    assert [(r.acquiror_name, r.alias) for r in ordered] == sorted((r.acquiror_name, r.alias) for r in view)
    counts = Counter(r.acquiror_name for r in view)
    assert all(r.n_aliases == counts[r.acquiror_name] for r in view)


def test_registry_match_rates(spark):
    src = ref.keyed(ODD, "acquirors", "acquiror_name")
    key_rows = defaultdict(int)
    for key, n in src.values():
        if key is not None:
            key_rows[key] += n
    kind = {src[p[1]][0]: p[3] for p in ref.registry_match_stage(ODD)}
    by = defaultdict(lambda: [0, 0])
    for key, n in key_rows.items():
        by[kind.get(key, "none")][0] += 1
        by[kind.get(key, "none")][1] += n
    total_k, total_r = len(key_rows), sum(key_rows.values())
    expected = {("Tier 1", t): (k, r, round(k / total_k, 9), round(r / total_r, 9)) for t, (k, r) in by.items()}
    expected[("Tier 1", None)] = (total_k, total_r, 1.0, 1.0)
    got = {(r.tier, r.match_type): (r.n_keys, r.n_records, round(r.key_share, 9), round(r.record_share, 9))
           for r in matching_jobs.registry_match_rates(spark, ODD).collect()}
    assert got == expected


def test_alias_drift(spark):
    dictionary = _dictionary()
    first = {}
    for pid, name, year_text, _, _ in _patent_rows():
        y = ref.typed_year(year_text)
        if pid.strip(" ") == "" or y is None or name not in dictionary:
            continue
        key = (dictionary[name], name)
        first.setdefault(key, defaultdict(int))[y] += 1
    rows = {k: (min(c), c[min(c)]) for k, c in first.items()}
    before = {k: sum(1 for k2, v2 in rows.items() if k2[0] == k[0] and v2[0] < v[0]) for k, v in rows.items()}
    got = {(r.acquiror_name, r.assignee_name): (r.first_year, r.n_records, r.n_known_before)
           for r in panel_jobs.alias_drift(spark, ODD).collect()}
    assert got == {k: (v[0], v[1], before[k]) for k, v in rows.items()}


def test_registry_coverage_by_year(spark):
    from patlink.plans import registry_jobs

    filled = {r.row_id: (r.gvkey or "").strip(" ") for r in registry_jobs.identifier_fill_stage(spark, ODD).collect()}
    _, deals = duckdb_rows(ODD, "SELECT row_id, year(announce_date) FROM acquirors")
    _, reg = duckdb_rows(ODD, "SELECT DISTINCT gvkey, record_year FROM registry")
    listed = set(reg)
    by = defaultdict(lambda: [0, 0])
    for row_id, y in deals:
        g = filled[row_id]
        if g:
            by[y][0] += 1
            by[y][1] += (g, y) in listed
    got = {r.announce_year: (r.n_with_gvkey, r.n_listed) for r in registry_jobs.registry_coverage_by_year(spark, ODD).collect()}
    assert got == {y: tuple(v) for y, v in by.items()}


def test_match_types_without_keys_get_no_row(spark):
    keys = spark.createDataFrame([("A", 3), ("B", 1)], "key string, n_records long")
    types = spark.createDataFrame([("A", "strict")], "key string, match_type string")
    rates = lambda keys: {tuple(r) for r in matching_jobs.rates_by_type(keys, types, [("Tier 1", 1, 90)]).collect()}
    assert rates(keys) == {("Tier 1", "strict", 1, 3, 0.5, 0.75), ("Tier 1", "none", 1, 1, 0.5, 0.25), ("Tier 1", None, 2, 4, 1.0, 1.0)}
    assert rates(keys.limit(0)) == set()
