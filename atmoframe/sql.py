"""DuckDB SQL that states what some jobs return, for checking them on the same tables.

Each constant is a query over views named after the tables (``column_train``,
``column_score``, ``target_template``, ``epoch_log``).  The SQL is built from
the layout's names, so a column list never has to be spelled out twice.  Where
a job takes a parameter, a function builds the SQL for other values and the
constant holds the default.
"""

from __future__ import annotations

from atmoframe.layout import DEFAULT_LAYOUT as L
from atmoframe.operators.scaling import DEFAULT_HOLDOUT


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _list(cols: list[str], nan_for_null: bool = True) -> str:
    if nan_for_null:
        return "[" + ", ".join(f"coalesce({_q(c)}::DOUBLE, 'NaN'::DOUBLE)" for c in cols) + "]"
    return "[" + ", ".join(f"{_q(c)}::DOUBLE" for c in cols) + "]"


def _str_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


WEIGHT_VECTOR = f"""
WITH w AS (SELECT * FROM target_template ORDER BY row_no LIMIT 1)
SELECT unnest(range({L.n_targets}))::INTEGER AS pos,
       unnest({_str_list(L.target_names)}) AS name,
       unnest({_list(L.target_names, nan_for_null=False)}) AS weight
FROM w
"""


def _expected_rows() -> str:
    rows = []
    for table, cols in (
        ("column_train", [("row_no", "BIGINT"), ("sample_id", "VARCHAR"), ("grid_cell", "INTEGER")]
         + [(n, "DOUBLE") for n in L.names]),
        ("column_score", [("row_no", "BIGINT"), ("sample_id", "VARCHAR"), ("grid_cell", "INTEGER")]
         + [(n, "DOUBLE") for n in L.input_names]),
        ("target_template", [("row_no", "BIGINT"), ("sample_id", "VARCHAR")] + [(n, "DOUBLE") for n in L.target_names]),
    ):
        rows.extend(f"('{table}', '{c}', '{t}')" for c, t in cols)
    return ",\n".join(rows)


LAYOUT_CHECK = f"""
WITH expected(tbl, col, typ) AS (VALUES {_expected_rows()}),
present AS (
  SELECT table_name AS tbl, column_name AS col, data_type AS typ FROM information_schema.columns
  WHERE table_name IN ('column_train', 'column_score', 'target_template')
)
SELECT e.tbl AS "table", e.col AS "column", 'missing' AS problem, NULL::VARCHAR AS found
FROM expected e LEFT JOIN present p ON e.tbl = p.tbl AND e.col = p.col WHERE p.col IS NULL
UNION ALL
SELECT p.tbl, p.col, 'unexpected', NULL FROM present p LEFT JOIN expected e ON e.tbl = p.tbl AND e.col = p.col
WHERE e.col IS NULL
UNION ALL
SELECT e.tbl, e.col, 'type', lower(p.typ) FROM expected e JOIN present p ON e.tbl = p.tbl AND e.col = p.col
WHERE e.typ <> p.typ
"""

BEST_MODEL = """
SELECT run, preset, epoch, val_loss, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run ORDER BY val_loss, logged_at) AS rn
  FROM epoch_log WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)
) WHERE rn = 1
"""

EPOCH_LOSS_CURVE = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, epoch, logged_at) AS rn FROM epoch_log) WHERE rn = 1
),
r AS (SELECT *, row_number() OVER (PARTITION BY run, epoch ORDER BY logged_at DESC) AS k,
             count(*) OVER (PARTITION BY run, epoch) AS times FROM d)
SELECT run, epoch, preset, loss, val_loss, learning_rate, logged_at, times::INTEGER AS times FROM r WHERE k = 1
"""

RESUME_STATE = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY logged_at DESC) AS k FROM epoch_log),
t AS (SELECT run, preset, (CASE WHEN val_loss IS NULL THEN epoch - 1 ELSE epoch END)::INTEGER AS trained_epochs
      FROM r WHERE k = 1)
SELECT run, preset, trained_epochs, (50 - trained_epochs)::INTEGER AS remaining, trained_epochs / 50.0 AS progress
FROM t
"""

ROW_ORDINAL = """
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS ordinal FROM column_train
"""


def chunk_rows_sql(n: int = DEFAULT_HOLDOUT) -> str:
    return f"""
SELECT row_no, ((row_number() OVER (ORDER BY row_no) - 1) // {n})::INTEGER AS chunk FROM column_train
"""


def round_robin_shard_sql(n: int = DEFAULT_HOLDOUT) -> str:
    return f"""
WITH o AS (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS i FROM column_train),
s AS (SELECT row_no, (10 * (i // {n}) + (i % {n}) % 10)::INTEGER AS shard FROM o)
SELECT row_no, shard, row_number() OVER (PARTITION BY shard ORDER BY row_no) - 1 AS position FROM s
"""


def shard_sizes_sql(n: int = DEFAULT_HOLDOUT) -> str:
    return f"""
WITH o AS (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS i FROM column_train)
SELECT (10 * (i // {n}) + (i % {n}) % 10)::INTEGER AS shard, count(*) AS rows,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM o GROUP BY 1
"""


def holdout_filter_sql(n: int = DEFAULT_HOLDOUT) -> str:
    return f"""
SELECT row_no, sample_id, grid_cell FROM (
  SELECT row_no, sample_id, grid_cell, row_number() OVER (ORDER BY row_no) - 1 AS i FROM column_train
) WHERE i >= {n}
"""


CHUNK_ROWS = chunk_rows_sql()
ROUND_ROBIN_SHARD = round_robin_shard_sql()
SHARD_SIZES = shard_sizes_sql()
HOLDOUT_FILTER = holdout_filter_sql()

ALIGN_PREDICTIONS = """
SELECT t.row_no, t.sample_id, s.row_no AS score_row_no, coalesce(s.row_no = t.row_no, false) AS same_position
FROM target_template t LEFT JOIN column_score s ON s.sample_id = t.sample_id
"""

SCORING_MISSING_REPORT = f"""
WITH m AS (
  SELECT row_no, sample_id,
         list_transform({_list(L.input_names, nan_for_null=False)}, lambda v: v IS NULL OR isnan(v)) AS flags
  FROM column_score
)
SELECT row_no, sample_id, len(list_filter(flags, lambda f: f))::INTEGER AS n_missing,
       {_str_list(L.input_names)}[list_position(flags, true)] AS first_missing
FROM m WHERE list_contains(flags, true)
"""

CAST_FEATURES = f"""
SELECT row_no, sample_id, {_list(L.input_names)} AS x FROM column_score
"""

COLUMN_GROUPS = f"""
SELECT row_no, unnest(range({len(L.groups)}))::INTEGER AS grp,
       unnest([{", ".join(_list(L.names[a:b], nan_for_null=False) for a, b in L.groups)}]) AS group_values
FROM column_train
"""

STITCH_GROUPS = f"""
SELECT row_no, {_list(L.names, nan_for_null=False)} AS v FROM column_train
"""

SPLIT_XY = f"""
SELECT row_no, {_list(L.input_names, nan_for_null=False)} AS x, {_list(L.target_names, nan_for_null=False)} AS y
FROM column_train
"""

_TARGET_INFO = L.position_info[L.n_inputs:]

UNPACK_LEVELS = f"""
SELECT row_no,
       unnest({_str_list([i["name"] for i in _TARGET_INFO])}) AS name,
       unnest({_str_list([i["variable"] for i in _TARGET_INFO])}) AS variable,
       unnest([{", ".join("NULL" if i["level"] is None else str(i["level"]) for i in _TARGET_INFO)}])::INTEGER AS level,
       unnest({_list(L.target_names)}) AS value
FROM column_train
"""

_STARTS = [L.input_position(v, 0) for v in L.level_sequence_channels]
_SCALARS_AT = L.input_names.index(L.input_scalars[0])

TO_LEVEL_SEQUENCE = f"""
WITH s AS (SELECT row_no, {_list(L.input_names)} AS x FROM column_score)
SELECT row_no,
       list_transform(range({L.levels}),
                      lambda l: [{", ".join(f"x[{s + 1} + l]" for s in _STARTS)}] || x[{_SCALARS_AT + 1}:{_SCALARS_AT + len(L.input_scalars)}])
       AS seq
FROM s
"""

WEIGHT_TARGETS = f"""
WITH w AS (SELECT {_list(L.target_names, nan_for_null=False)} AS w FROM target_template ORDER BY row_no LIMIT 1)
SELECT row_no, list_transform(range({L.n_targets}), lambda j: ({_list(L.target_names)})[j + 1] * w.w[j + 1]) AS y
FROM column_train, w
"""


def _values_sql(n_holdout: int) -> str:
    """Exploded weighted measures ``(pos, v)`` of the rows outside the hold-out, NaN/null as NULL."""
    return f"""
w AS (SELECT {_list(L.target_names, nan_for_null=False)} AS w FROM target_template ORDER BY row_no LIMIT 1),
r AS (
  SELECT {_list(L.input_names)} || list_transform(range({L.n_targets}),
           lambda j: ({_list(L.target_names)})[j + 1] * w.w[j + 1]) AS v
  FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS i FROM column_train) t, w
  WHERE i >= {n_holdout}
),
e AS (SELECT unnest(range({L.width})) AS pos, unnest(v) AS v FROM r),
u AS (SELECT pos, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM e),
a AS (SELECT pos, count(v) AS n, avg(v) AS m, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi,
             max(abs(v)) AS amax FROM u GROUP BY pos),
p AS (SELECT unnest(range({L.width})) AS pos, unnest({_str_list(L.names)}) AS name),
c AS (
  SELECT p.pos::INTEGER AS pos, p.name, coalesce(a.n, 0) AS n,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 'NaN'::DOUBLE
              WHEN a.n >= 2 AND a.lo = a.hi AND a.amax < 'Infinity'::DOUBLE THEN a.lo ELSE a.m END AS mean,
         CASE WHEN coalesce(a.n, 0) < 2 OR a.amax = 'Infinity'::DOUBLE THEN 'NaN'::DOUBLE
              WHEN a.lo = a.hi THEN 0.0 ELSE a.s END AS std,
         a.lo AS min, a.hi AS max
  FROM p LEFT JOIN a ON a.pos = p.pos
)"""


def _scale_case() -> str:
    floors = dict(L.group_floors)
    floor_ranges = []
    for grp, (start, end) in enumerate(L.groups):
        if grp in floors:
            floor_ranges.append(f"WHEN pos BETWEEN {start} AND {end - 1} THEN greatest(std, {floors[grp]!r})")
    lo, hi = min(L.scale_override_positions), max(L.scale_override_positions)
    return (f"CASE WHEN pos BETWEEN {lo} AND {hi} THEN {L.scale_override_value!r} "
            f"WHEN isnan(std) THEN 'NaN'::DOUBLE {' '.join(floor_ranges)} ELSE std END")


def _group_case() -> str:
    return "CASE " + " ".join(f"WHEN pos BETWEEN {a} AND {b - 1} THEN {g}" for g, (a, b) in enumerate(L.groups)) + " END"


def column_stats_sql(n_holdout: int = DEFAULT_HOLDOUT) -> str:
    return f"WITH {_values_sql(n_holdout)}\nSELECT pos, name, n, mean, std, min, max FROM c"


def scale_policy_sql(n_holdout: int = DEFAULT_HOLDOUT) -> str:
    return (f"WITH {_values_sql(n_holdout)}\n"
            f"SELECT pos, ({_group_case()})::INTEGER AS grp, std, {_scale_case()} AS scale FROM c")


def stats_table_sql(n_holdout: int = DEFAULT_HOLDOUT) -> str:
    levels = "[" + ", ".join("NULL" if i["level"] is None else str(i["level"]) for i in L.position_info) + "]"
    return (f"WITH {_values_sql(n_holdout)}\n"
            f"SELECT pos, name, CASE WHEN pos < {L.n_inputs} THEN 'input' ELSE 'target' END AS role, "
            f"({_group_case()})::INTEGER AS grp, ({levels})[pos + 1]::INTEGER AS level, n, mean, std, "
            f"{_scale_case()} AS scale FROM c")


COLUMN_STATS = column_stats_sql()
SCALE_POLICY = scale_policy_sql()
STATS_TABLE = stats_table_sql()
