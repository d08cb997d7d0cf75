"""DuckDB SQL fragments that restate the flow's shared rules in plain SQL.

The SQL statements beside the jobs say in plain SQL what each job returns,
over views named after the input tables; tests run them with DuckDB and
compare.  They share these pieces: the legal-form pattern, the match key,
the typed year and the pair id.
"""

from __future__ import annotations


def normalise_sql(expr: str) -> str:
    """Upper-case, drop . ' and ’, '&' to ' AND ', separator runs to one space, trim."""
    return ("trim(regexp_replace(regexp_replace(regexp_replace(upper(" + expr + "), '[.''’]', '', 'g'), "
            "'&', ' AND ', 'g'), '[^\\p{L}\\p{M}\\p{N}]+', ' ', 'g'))")


# CTE "form_pattern" (one row, column p): the trailing legal-form pattern built
# from the legal_forms table, each form normalised like a name.
FORM_PATTERN_CTE = (
    "form_words AS (SELECT DISTINCT " + normalise_sql("form") + " AS w FROM legal_forms), "
    "form_pattern AS (SELECT '^(.+?)(?:(?: AND)? (?:' || string_agg(w, '|' ORDER BY length(w) DESC, w) "
    "|| '))+$' AS p FROM form_words WHERE w <> '')"
)


def clean_key_sql(expr: str) -> str:
    """The match key of a raw name; needs FORM_PATTERN_CTE in the query's WITH list."""
    return ("nullif(regexp_replace(" + normalise_sql(expr) + ", (SELECT p FROM form_pattern), '\\1'), '')")


def typed_year_sql(expr: str) -> str:
    """Year text trimmed, as an integer when it is digits with an optional '.0', else null."""
    return ("CASE WHEN regexp_full_match(trim(" + expr + "), '[0-9]+(\\.0)?') "
            "THEN TRY_CAST(regexp_extract(trim(" + expr + "), '^([0-9]+)', 1) AS INTEGER) END")


def pair_id_sql(source: str, target: str) -> str:
    """'p' followed by the lower-case hex MD5 of source, U+001F, target."""
    return "('p' || md5(" + source + " || chr(31) || " + target + "))"


def blank_sql(expr: str) -> str:
    """True when the text is null or only spaces."""
    return "(" + expr + " IS NULL OR trim(" + expr + ") = '')"


# CTEs "per_name" (raw assignee name, rows), "keyed" (with key), "freq" (per
# non-null key: n_records, n_spellings) and "deal_keys" (distinct raw acquiror
# names with keys).  Needs nothing else in the WITH list.
PATENT_KEYS_CTE = (
    f"{FORM_PATTERN_CTE}, "
    f"per_name AS (SELECT assignee_name AS name, count(*) AS n FROM patents GROUP BY assignee_name), "
    f"keyed AS (SELECT name, n, {clean_key_sql('name')} AS key FROM per_name), "
    f"freq AS (SELECT key, CAST(sum(n) AS BIGINT) AS n_records, CAST(count(name) AS BIGINT) AS n_spellings "
    f"FROM keyed WHERE key IS NOT NULL GROUP BY key), "
    f"deal_keys AS (SELECT DISTINCT acquiror_name AS name, {clean_key_sql('acquiror_name')} AS key "
    f"FROM acquirors)"
)

