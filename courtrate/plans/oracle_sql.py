"""Shared fragments for the DuckDB reference SQL of the queries.

Each query module keeps its own reference SQL as a top-level constant built
from these common table expressions, over views named ``season_files``,
``season_lines`` and ``rating_categories``.  The SQL restates each query's
definition independently of the Spark code (window functions where Spark uses
grouped joins, two ``replace`` passes where Spark uses a lookahead), so tests
that compare the two check the definition, not one implementation against itself.
"""

from __future__ import annotations

from courtrate.schema import DOUBLE_FIELDS, DOUBLE_FIRST_POSITION, INT_FIELDS, STRING_FIELDS

_NUMERIC = list(INT_FIELDS) + [(n, DOUBLE_FIRST_POSITION + i) for i, n in enumerate(DOUBLE_FIELDS)]
_INTS = {n for n, _ in INT_FIELDS}


def _q(name: str) -> str:
    return '"' + name + '"'


def _trim(pos: int) -> str:
    return f"regexp_replace(f[{pos + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _ok(name: str, pos: int) -> str:
    t = _trim(pos)
    if name in _INTS:
        return f"coalesce(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL, false)"
    return f"coalesce(regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)"


_FIRST_BAD = "CASE " + " ".join(f"WHEN NOT {_ok(n, p)} THEN '{n}'" for n, p in _NUMERIC) + " END"
_BAD_VALUE = "CASE bad " + " ".join(f"WHEN '{n}' THEN f[{p + 1}]" for n, p in _NUMERIC) + " END"
_TYPED = ",\n    ".join(
    [f"f[{p + 1}] AS {_q(n)}" for n, p in STRING_FIELDS]
    + [
        f"CAST({_trim(p)} AS {'INTEGER' if n in _INTS else 'DOUBLE'}) AS {_q(n)}"
        for n, p in _NUMERIC
    ]
)
_PARSED_ORDER = ", ".join(
    _q(c)
    for c in ["line_id", "league", "year", "name", "position", "age", "team", "GP", "GS", *DOUBLE_FIELDS]
)


def parsed_cte(name: str, judged: str) -> str:
    """``name``: typed rows of the valid lines of ``judged``, which has ``f`` and ``bad``."""
    return f"""
{name} AS (
  SELECT {_PARSED_ORDER} FROM (
    SELECT line_id, league, year,
    {_TYPED}
    FROM {judged} WHERE bad IS NULL
  )
)
"""


# Current delivery of every file name, its lines, the staged lines, the
# judged lines (first failing field) and the parsed rows.
BASE_CTES = f"""
cur AS (
  SELECT delivery_id, file_name, league,
         TRY_CAST(substr(file_name, length(league) + 10, 4) AS INTEGER) AS year
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn
        FROM season_files)
  WHERE rn = 1
),
cur_lines AS (
  SELECT l.line_id, l.delivery_id, c.file_name, l.league, c.year, l.line_no, l.line
  FROM season_lines l JOIN cur c ON l.delivery_id = c.delivery_id
),
staged AS (
  SELECT line_id, league, year,
         CAST(year AS VARCHAR) || ',' ||
         replace(replace(replace(line, '*', ''), ',,', ',0,'), ',,', ',0,') AS line
  FROM cur_lines
  WHERE regexp_matches(line, '[^\\x00-\\x20]') AND NOT starts_with(line, 'Rk')
),
judged AS (
  SELECT *, len(f) AS n_fields,
         CASE WHEN len(f) < 31 THEN 'too_few_fields' ELSE {_FIRST_BAD} END AS bad
  FROM (SELECT *, string_split(replace(line, '"', ''), ',') AS f FROM staged)
),
{parsed_cte("parsed", "judged")}
"""

REJECTS_SELECT = f"""
SELECT line_id, league, year, line,
       CASE WHEN bad = 'too_few_fields' THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
       CASE WHEN bad <> 'too_few_fields' THEN bad END AS field,
       CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN bad <> 'too_few_fields' THEN {_BAD_VALUE} END AS value
FROM judged WHERE bad IS NOT NULL
"""


def _nz(x: str) -> str:
    return f"NULLIF({x}, 0)"


# Rated rows over ``parsed``: two passes of season statistics, then scores,
# totals and experience.  ``scored`` keeps the impacts fgw and ftw.
RATED_CTES = f"""
mom AS (
  SELECT league, year,
    avg(FGP) fgp_avg, avg(FTP) ftp_avg, avg("3P") tp_avg, avg(TRB) trb_avg, avg(AST) ast_avg,
    avg(STL) stl_avg, avg(BLK) blk_avg, avg(TOV) tov_avg, avg(PTS) pts_avg,
    stddev_samp("3P") tp_sd, stddev_samp(TRB) trb_sd, stddev_samp(AST) ast_sd, stddev_samp(STL) stl_sd,
    stddev_samp(BLK) blk_sd, stddev_samp(TOV) tov_sd, stddev_samp(PTS) pts_sd
  FROM parsed GROUP BY league, year
),
first AS (
  SELECT p.*,
    (p.FGP - m.fgp_avg) * p.FGA AS fgw,
    (p.FTP - m.ftp_avg) * p.FTA AS ftw,
    (p."3P" - m.tp_avg) / {_nz('m.tp_sd')} AS z3P,
    (p.TRB - m.trb_avg) / {_nz('m.trb_sd')} AS zTRB,
    (p.AST - m.ast_avg) / {_nz('m.ast_sd')} AS zAST,
    (p.STL - m.stl_avg) / {_nz('m.stl_sd')} AS zSTL,
    (p.BLK - m.blk_avg) / {_nz('m.blk_sd')} AS zBLK,
    -((p.TOV - m.tov_avg) / {_nz('m.tov_sd')}) AS zTOV,
    (p.PTS - m.pts_avg) / {_nz('m.pts_sd')} AS zPTS
  FROM parsed p JOIN mom m ON p.league = m.league AND p.year = m.year
),
second AS (
  SELECT *,
    (fgw - avg(fgw) OVER s) / {_nz('stddev_samp(fgw) OVER s')} AS zFG,
    (ftw - avg(ftw) OVER s) / {_nz('stddev_samp(ftw) OVER s')} AS zFT
  FROM first WINDOW s AS (PARTITION BY league, year)
),
scored AS (
  SELECT *,
    zFG / {_nz('max(abs(zFG)) OVER s')} AS nFG,
    zFT / {_nz('max(abs(zFT)) OVER s')} AS nFT,
    z3P / {_nz('max(abs(z3P)) OVER s')} AS n3P,
    zTRB / {_nz('max(abs(zTRB)) OVER s')} AS nTRB,
    zAST / {_nz('max(abs(zAST)) OVER s')} AS nAST,
    zSTL / {_nz('max(abs(zSTL)) OVER s')} AS nSTL,
    zBLK / {_nz('max(abs(zBLK)) OVER s')} AS nBLK,
    zTOV / {_nz('max(abs(zTOV)) OVER s')} AS nTOV,
    zPTS / {_nz('max(abs(zPTS)) OVER s')} AS nPTS,
    fgw + ftw + z3P + zTRB + zAST + zSTL + zBLK + zTOV + zPTS AS zTOT,
    age - min(age) OVER (PARTITION BY league, name) AS experience
  FROM second WINDOW s AS (PARTITION BY league, year)
),
rated AS (
  SELECT {_PARSED_ORDER}, experience,
    zFG, zFT, z3P, zTRB, zAST, zSTL, zBLK, zTOV, zPTS, zTOT,
    nFG, nFT, n3P, nTRB, nAST, nSTL, nBLK, nTOV, nPTS,
    nFG + nFT + n3P + nTRB + nAST + nSTL + nBLK + nTOV + nPTS AS nTOT
  FROM scored
)
"""

CAREER_CTES = """
deltas AS (
  SELECT line_id, league, name, year, age, experience, zTOT, nTOT,
    zTOT - lag(zTOT) OVER c AS deltaZ,
    nTOT - lag(nTOT) OVER c AS deltaN,
    row_number() OVER c AS career_row
  FROM rated
  WINDOW c AS (PARTITION BY league, name
               ORDER BY experience ASC NULLS FIRST, year ASC NULLS FIRST, team ASC NULLS FIRST,
                        zTOT ASC NULLS FIRST, nTOT ASC NULLS FIRST, line_id ASC NULLS FIRST)
)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


TREND_STATS_SQL = ",\n  ".join(
    f"count({c}) AS {m}_count, avg({c}) AS {m}_mean, stddev_samp({c}) AS {m}_stddev, "
    f"max({c}) AS {m}_max, min({c}) AS {m}_min"
    for m, c in (("valueZ", "zTOT"), ("valueN", "nTOT"), ("deltaZ", "deltaZ"), ("deltaN", "deltaN"))
)


def judged_cte(name: str, source: str) -> str:
    """``name``: rows of ``source`` (which has a staged ``line``) with ``bad``, the first failure."""
    return f"""
{name} AS (
  SELECT *, CASE WHEN len(f) < 31 THEN 'too_few_fields' ELSE {_FIRST_BAD} END AS bad
  FROM (SELECT *, string_split(replace(line, '"', ''), ',') AS f FROM {source})
)
"""


STAGE_EXPR = (
    "CAST(year AS VARCHAR) || ',' || replace(replace(replace(raw, '*', ''), ',,', ',0,'), ',,', ',0,')"
)
KEPT_EXPR = "(regexp_matches(raw, '[^\\x00-\\x20]') AND NOT starts_with(raw, 'Rk'))"
