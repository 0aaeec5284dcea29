"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the source tables registered
as views under their own names.  They are written independently of the
Spark plans: scores from explicitly centred sums, quantiles with
``quantile_cont``, latest versions with ``row_number``, so tests can check
the jobs against a second engine.  Jobs whose result depends on a sketch, a
fitted model or a stream have no entry.
"""

from __future__ import annotations

from panelspark import schema as S

_SPACE = r"'^[\s\x{00A0}\x{3000}]+|[\s\x{00A0}\x{3000}]+$'"


def _norm(col: str) -> str:
    return f"upper(regexp_replace({col}, {_SPACE}, '', 'g'))"


def _finite(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col} END"


_DOUBLES = ", ".join(f"{_finite(c)} AS {c}" for c in S.DOUBLE_COLUMNS)
_FACTORS = ", ".join(S.FACTORS)
_FACTOR_LIST = ", ".join(f"'{f}'" for f in S.FACTORS)


def _clean_panel(where: str = "TRUE") -> str:
    return f"""clean_panel AS (
    SELECT datetime, _code AS instrument,
           nullif(regexp_replace(industry_name, {_SPACE}, '', 'g'), '') AS industry_name,
           {_DOUBLES}, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime, _code ORDER BY loaded_at DESC) AS _rn
        FROM (SELECT *, {_norm('instrument')} AS _code FROM factor_panel WHERE {where})
        WHERE datetime IS NOT NULL AND _code IS NOT NULL AND _code <> ''
          AND _code IN (SELECT {_norm('instrument')} FROM instruments)
    )
    WHERE _rn = 1
)"""


CLEAN_PANEL_CTE = _clean_panel()

CLEAN_FORECASTS_CTE = f"""_latest_fc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, datetime, instrument
                                     ORDER BY created_at DESC, forecast_id DESC) AS _rn
        FROM (SELECT forecast_id, run_id, datetime, {_norm('instrument')} AS instrument,
                     {_finite('y_pred')} AS y_pred, created_at FROM forecasts)
    ) WHERE _rn = 1
),
clean_forecasts AS (
    SELECT f.forecast_id, f.run_id, f.datetime, f.instrument, f.y_pred, f.created_at
    FROM _latest_fc f
    JOIN model_runs r ON r.run_id = f.run_id
    JOIN clean_panel p ON p.datetime = f.datetime AND p.instrument = f.instrument
    WHERE year(f.datetime) >= r.test_start_year AND year(f.datetime) < r.test_start_year + r.test_year_span
),
pairs AS (
    SELECT f.run_id, r.model, r.horizon, f.datetime, f.instrument,
           CASE r.horizon WHEN '1M' THEN p.ret_1m WHEN '3M' THEN p.ret_3m
                          WHEN '5M' THEN p.ret_5m WHEN '10M' THEN p.ret_10m END AS y,
           f.y_pred AS p, p.market_value AS w
    FROM clean_forecasts f
    JOIN model_runs r ON r.run_id = f.run_id
    JOIN clean_panel p ON p.datetime = f.datetime AND p.instrument = f.instrument
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_PAIRS = _with(CLEAN_PANEL_CTE, CLEAN_FORECASTS_CTE)


def _scored(source: str, group: str, name: str = "scored", weighted: bool = False) -> str:
    """Per-set scores from explicitly centred values; NULL-propagating."""
    w = "w * " if weighted else ""
    complete = "count(y) = count(*) AND count(p) = count(*)" + (" AND count(w) = count(*)" if weighted else "")
    return f"""{name}_c AS (
    SELECT *, y - avg(y) OVER (PARTITION BY {group}) AS yc, p - avg(p) OVER (PARTITION BY {group}) AS pc FROM {source}
),
{name} AS (
    SELECT {group}, count(*) AS n_pairs,
           CASE WHEN {complete} THEN sum({w}(yc - pc) * (yc - pc)) / count(*) END AS msfe,
           CASE WHEN {complete} AND min(y) < max(y) THEN 1 - sum({w}(yc - pc) * (yc - pc)) / nullif(sum({w}yc * yc), 0) END AS r2cs,
           CASE WHEN {complete} AND min(p) < max(p) THEN sum({w}yc * pc) / nullif(sum({w}pc * pc), 0) END AS biascs
    FROM {name}_c GROUP BY {group}
)"""


_POOLED = _PAIRS.rstrip() + ",\n" + _scored("pairs", "run_id", "pooled") + "\n"
_PER_DATE = _PAIRS.rstrip() + ",\n" + _scored("pairs", "run_id, datetime", "per_date") + "\n"
_COMPLETE_PAIRS = "complete_pairs AS (SELECT * FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL)"
_PER_DATE_SKIP = _PAIRS.rstrip() + ",\n" + _COMPLETE_PAIRS + ",\n" + _scored("complete_pairs", "run_id, datetime", "per_date") + "\n"

MSFE_POOLED_SQL = _POOLED + "SELECT run_id, msfe FROM pooled"
R2CS_POOLED_SQL = _POOLED + "SELECT run_id, r2cs FROM pooled"
BIASCS_POOLED_SQL = _POOLED + "SELECT run_id, biascs FROM pooled"
EVALUATE_ALL_SQL = _POOLED + "SELECT run_id, n_pairs, msfe, r2cs, biascs FROM pooled"
SCORES_PER_DATE_TABLE_SQL = _PER_DATE + "SELECT run_id, datetime, n_pairs, msfe, r2cs, biascs FROM per_date"
SCORES_BY_DATE_SQL = _PER_DATE + """SELECT run_id, count(*) AS n_dates,
       CASE WHEN count(msfe) = count(*) THEN avg(msfe) END AS msfe,
       CASE WHEN count(r2cs) = count(*) THEN avg(r2cs) END AS r2cs,
       CASE WHEN count(biascs) = count(*) THEN avg(biascs) END AS biascs
FROM per_date GROUP BY run_id"""
EVALUATE_SQL = _PER_DATE + "SELECT run_id, CASE WHEN count(msfe) = count(*) THEN avg(msfe) END AS msfe FROM per_date GROUP BY run_id"
SCORES_WEIGHTED_SQL = (
    _PAIRS.rstrip()
    + ",\n"
    + _scored("pairs", "run_id, datetime", "per_date", weighted=True)
    + """
SELECT run_id,
       CASE WHEN count(msfe) = count(*) THEN avg(msfe) END AS msfe,
       CASE WHEN count(r2cs) = count(*) THEN avg(r2cs) END AS r2cs,
       CASE WHEN count(biascs) = count(*) THEN avg(biascs) END AS biascs
FROM per_date GROUP BY run_id"""
)
SCORES_MISSING_SKIP_SQL = _PER_DATE_SKIP + """SELECT run_id, sum(n_pairs) AS n_pairs,
       count(msfe) AS n_dates_msfe, count(r2cs) AS n_dates_r2cs, count(biascs) AS n_dates_biascs,
       avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
FROM per_date GROUP BY run_id"""
SCORES_BY_YEAR_SQL = _PER_DATE_SKIP + """SELECT run_id, CAST(year(datetime) AS INTEGER) AS year, count(*) AS n_dates,
       avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
FROM per_date GROUP BY run_id, year(datetime)"""
MODEL_SCOREBOARD_SQL = (
    _PAIRS.rstrip()
    + ",\n"
    + _COMPLETE_PAIRS
    + ",\n"
    + _scored("complete_pairs", "run_id, datetime", "per_date")
    + ",\n"
    + _scored("complete_pairs", "run_id", "pooled")
    + """
SELECT r.run_id, r.model, r.horizon, r.test_start_year,
       coalesce(pl.n_pairs, 0) AS n_pairs, coalesce(d.n_dates, 0) AS n_dates,
       d.msfe AS msfe_date_mean, d.r2cs AS r2cs_date_mean, d.biascs AS biascs_date_mean,
       pl.msfe AS msfe_pooled, pl.r2cs AS r2cs_pooled, pl.biascs AS biascs_pooled
FROM model_runs r
LEFT JOIN (SELECT run_id, count(*) AS n_dates, avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
           FROM per_date GROUP BY run_id) d ON d.run_id = r.run_id
LEFT JOIN pooled pl ON pl.run_id = r.run_id"""
)
HORIZON_SCORES_SQL = (
    _PAIRS.rstrip()
    + ",\n"
    + _COMPLETE_PAIRS
    + ",\n"
    + _scored("complete_pairs", "model, horizon, datetime", "per_date")
    + """
SELECT model, horizon, count(*) AS n_dates, avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
FROM per_date GROUP BY model, horizon"""
)

ENTRY_MONTHLY_SUPPLIER_SCORES_SQL = (
    """WITH pairs AS (
    SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS datetime, l_suppkey AS instrument,
           CAST(sum(CAST(l_extendedprice AS DECIMAL(18, 2))) AS DOUBLE) / 1000 AS y,
           2 * sum(l_quantity) AS p
    FROM lineitem GROUP BY 1, 2
),
"""
    + _scored("pairs", "datetime", "per_date")
    + ",\n"
    + _scored("(SELECT *, 0 AS g FROM pairs)", "g", "pooled")
    + """
SELECT 'date_mean' AS scope, count(*) AS n,
       CASE WHEN count(msfe) = count(*) THEN avg(msfe) END AS msfe,
       CASE WHEN count(r2cs) = count(*) THEN avg(r2cs) END AS r2cs,
       CASE WHEN count(biascs) = count(*) THEN avg(biascs) END AS biascs
FROM per_date
UNION ALL
SELECT 'pooled', n_pairs, msfe, r2cs, biascs FROM pooled"""
)

FORECAST_COVERAGE_SQL = (
    _PAIRS
    + """SELECT r.run_id, d.datetime, d.panel_rows,
       coalesce(f.forecast_rows, 0) AS forecast_rows, coalesce(f.null_forecasts, 0) AS null_forecasts,
       coalesce(f.forecast_rows, 0) / d.panel_rows AS coverage
FROM (SELECT datetime, count(*) AS panel_rows FROM clean_panel GROUP BY datetime) d
JOIN model_runs r ON year(d.datetime) >= r.test_start_year AND year(d.datetime) < r.test_start_year + r.test_year_span
LEFT JOIN (SELECT run_id, datetime, count(*) AS forecast_rows, count(*) - count(y_pred) AS null_forecasts
           FROM clean_forecasts GROUP BY run_id, datetime) f ON f.run_id = r.run_id AND f.datetime = d.datetime"""
)

_PANEL_COLS = ", ".join(S.PANEL_COLUMNS)
PANEL_INGEST_SQL = _with(CLEAN_PANEL_CTE) + f"SELECT {_PANEL_COLS} FROM clean_panel"
PANEL_UPSERT_SQL = PANEL_INGEST_SQL
PANEL_AS_OF_SQL = _with(_clean_panel("loaded_at <= TIMESTAMPTZ '2015-06-30 23:59:59+00'")) + f"SELECT {_PANEL_COLS} FROM clean_panel"
PANEL_HISTORY_SQL = f"""WITH versions AS (
    SELECT DISTINCT ON (datetime, _code, loaded_at) * FROM (SELECT *, {_norm('instrument')} AS _code FROM factor_panel)
    WHERE datetime IS NOT NULL AND _code <> '' AND _code IN (SELECT {_norm('instrument')} FROM instruments)
)
SELECT datetime, _code AS instrument, nullif(regexp_replace(industry_name, {_SPACE}, '', 'g'), '') AS industry_name,
       {_DOUBLES}, loaded_at, lead(loaded_at) OVER (PARTITION BY datetime, _code ORDER BY loaded_at) AS valid_to
FROM versions"""
FORECAST_ENSEMBLE_SQL = _PAIRS + """SELECT horizon, datetime, instrument, count(*) AS n_runs, avg(d) AS y_pred, max(d) - min(d) AS spread
FROM (SELECT *, p - avg(p) OVER (PARTITION BY run_id, datetime) AS d FROM pairs WHERE p IS NOT NULL)
GROUP BY horizon, datetime, instrument"""
FORECAST_INGEST_SQL = _PAIRS + "SELECT forecast_id, run_id, datetime, instrument, y_pred, created_at FROM clean_forecasts"

INSTRUMENT_MASTER_LOAD_SQL = f"""SELECT {_norm('i.instrument')} AS instrument,
       regexp_replace(i.name, {_SPACE}, '', 'g') AS name, i.exchange, i.board, i.industry_code,
       d.industry_name, d.sector, i.list_date, i.delist_date
FROM instruments i LEFT JOIN industries d ON d.industry_code = i.industry_code"""


def _split_sql(label: str) -> str:
    return _with(CLEAN_PANEL_CTE) + f"SELECT datetime, instrument, {label} AS split FROM clean_panel"


SPLIT_EXPANDING_SQL = _split_sql(
    "CASE WHEN datetime < DATE '2018-01-01' THEN 'train' WHEN datetime < DATE '2020-01-01' THEN 'valid' "
    "WHEN datetime < DATE '2022-01-01' THEN 'test' END"
)
SPLIT_ROLLING_SQL = _split_sql(
    "CASE WHEN datetime >= DATE '2013-01-01' AND datetime < DATE '2018-01-01' THEN 'train' "
    "WHEN datetime >= DATE '2018-01-01' AND datetime < DATE '2020-01-01' THEN 'valid' "
    "WHEN datetime >= DATE '2020-01-01' AND datetime < DATE '2022-01-01' THEN 'test' END"
)
SPLIT_NO_VALIDATION_SQL = _split_sql(
    "CASE WHEN datetime < DATE '2020-01-01' THEN 'train' WHEN datetime < DATE '2022-01-01' THEN 'test' END"
)
SPLIT_SUMMARY_SQL = (
    _with(CLEAN_PANEL_CTE)
    + """, spans AS (
    SELECT run_id,
           CASE WHEN train_year_span > 0
                THEN make_date(test_start_year - greatest(coalesce(valid_year_span, 0), 0) - least(train_year_span, 16), 1, 1) END AS t0,
           make_date(test_start_year - greatest(coalesce(valid_year_span, 0), 0), 1, 1) AS v0,
           make_date(test_start_year, 1, 1) AS s0,
           make_date(test_start_year + test_year_span, 1, 1) AS s1
    FROM model_runs
), labelled AS (
    SELECT s.run_id, p.datetime,
           CASE WHEN (s.t0 IS NULL OR p.datetime >= s.t0) AND p.datetime < s.v0 THEN 'train'
                WHEN p.datetime >= s.v0 AND p.datetime < s.s0 THEN 'valid'
                WHEN p.datetime >= s.s0 AND p.datetime < s.s1 THEN 'test' END AS split
    FROM clean_panel p CROSS JOIN spans s
)
SELECT run_id, split, count(*) AS rows, count(DISTINCT datetime) AS dates, min(datetime) AS first_date, max(datetime) AS last_date
FROM labelled WHERE split IS NOT NULL GROUP BY run_id, split"""
)
ORDERS_YEAR_SPLIT_COUNTS_SQL = """SELECT s.split, count(o.o_orderkey) AS rows
FROM (VALUES ('train'), ('valid'), ('test')) s(split)
LEFT JOIN orders o ON s.split = CASE
    WHEN CAST(o.o_orderdate AS DATE) < DATE '1998-01-01' THEN 'train'
    WHEN CAST(o.o_orderdate AS DATE) < DATE '2000-01-01' THEN 'valid'
    WHEN CAST(o.o_orderdate AS DATE) < DATE '2002-01-01' THEN 'test' END
GROUP BY s.split"""

_LONG = f"""panel_long AS (
    SELECT datetime, instrument, factor, value
    FROM (UNPIVOT (SELECT datetime, instrument, {_FACTORS} FROM clean_panel) ON {_FACTORS} INTO NAME factor VALUE value)
), factor_names AS (SELECT unnest([{_FACTOR_LIST}]) AS factor)"""


def _bounds_cte(name: str, method: str, source: str = "panel_long") -> str:
    if method == "percentile_05":
        agg = "quantile_cont(value, 0.05) AS lower, quantile_cont(value, 0.95) AS upper"
        return f"{name} AS (SELECT n.factor, {agg} FROM factor_names n LEFT JOIN {source} l USING (factor) GROUP BY n.factor)"
    if method == "Percentile":
        agg = "quantile_cont(value, 0.1) AS lower, quantile_cont(value, 0.9) AS upper"
        return f"{name} AS (SELECT n.factor, {agg} FROM factor_names n LEFT JOIN {source} l USING (factor) GROUP BY n.factor)"
    if method == "Sigma":
        agg = "avg(value) - 3 * stddev_samp(value) AS lower, avg(value) + 3 * stddev_samp(value) AS upper"
        return f"{name} AS (SELECT n.factor, {agg} FROM factor_names n LEFT JOIN {source} l USING (factor) GROUP BY n.factor)"
    if method == "MAD":
        return f"""{name}_m AS (SELECT n.factor, quantile_cont(value, 0.5) AS m FROM factor_names n LEFT JOIN {source} l USING (factor) GROUP BY n.factor),
{name} AS (
    SELECT m.factor, m.m - 5 * quantile_cont(abs(l.value - m.m), 0.5) AS lower, m.m + 5 * quantile_cont(abs(l.value - m.m), 0.5) AS upper
    FROM {name}_m m LEFT JOIN {source} l USING (factor) GROUP BY m.factor, m.m
)"""
    raise ValueError(method)


_BOUNDS_BASE = _with(CLEAN_PANEL_CTE, _LONG)
BOUNDS_PERCENTILE_SQL = _BOUNDS_BASE.rstrip() + ",\n" + _bounds_cte("b", "percentile_05") + "\nSELECT factor, lower, upper FROM b"
BOUNDS_MAD_SQL = _BOUNDS_BASE.rstrip() + ",\n" + _bounds_cte("b", "MAD") + "\nSELECT factor, lower, upper FROM b"
SAVE_RESULT_SQL = BOUNDS_MAD_SQL
BOUNDS_SIGMA_SQL = _BOUNDS_BASE.rstrip() + ",\n" + _bounds_cte("b", "Sigma") + "\nSELECT factor, lower, upper FROM b"
_ALL_BOUNDS = (
    _BOUNDS_BASE.rstrip()
    + ",\n"
    + ",\n".join(_bounds_cte(f"b_{m}", m) for m in ("Percentile", "MAD", "Sigma"))
    + """,
all_bounds AS (
    SELECT factor, 'Percentile' AS method, lower, upper FROM b_Percentile
    UNION ALL SELECT factor, 'MAD', lower, upper FROM b_MAD
    UNION ALL SELECT factor, 'Sigma', lower, upper FROM b_Sigma
)
"""
)
BOUNDS_ALL_METHODS_SQL = _ALL_BOUNDS + "SELECT factor, method, lower, upper FROM all_bounds"
TRIM_COUNTS_SQL = _ALL_BOUNDS + """SELECT b.factor, b.method, count(l.value) AS values,
       CASE WHEN b.lower IS NULL OR b.upper IS NULL THEN 0 ELSE count(*) FILTER (WHERE l.value > b.lower AND l.value < b.upper) END AS kept,
       CASE WHEN b.lower IS NULL OR b.upper IS NULL THEN 0 ELSE count(*) FILTER (WHERE l.value <= b.lower) END AS below,
       CASE WHEN b.lower IS NULL OR b.upper IS NULL THEN 0 ELSE count(*) FILTER (WHERE l.value >= b.upper AND NOT l.value <= b.lower) END AS above
FROM all_bounds b LEFT JOIN panel_long l USING (factor)
GROUP BY b.factor, b.method, b.lower, b.upper"""


def _clip(col: str, bounds: str) -> str:
    lo = f"(SELECT lower FROM {bounds} WHERE factor = '{col}')"
    hi = f"(SELECT upper FROM {bounds} WHERE factor = '{col}')"
    return f"CASE WHEN {col} < {lo} THEN {lo} WHEN {col} > {hi} THEN {hi} ELSE {col} END AS {col}"


_CLIPPED = ", ".join(_clip(f, "b") for f in S.FACTORS)
OUTLIERS_CLIP_SQL = _BOUNDS_BASE.rstrip() + ",\n" + _bounds_cte("b", "Percentile") + f"\nSELECT datetime, instrument, {_CLIPPED} FROM clean_panel"
OUTLIERS_TRIM_SQL = (
    _BOUNDS_BASE.rstrip()
    + ",\n"
    + _bounds_cte("b", "Percentile")
    + "\nSELECT l.datetime, l.instrument, l.factor, l.value FROM panel_long l JOIN b USING (factor) WHERE l.value > b.lower AND l.value < b.upper"
)
_TRAIN_LONG = "train_long AS (SELECT * FROM panel_long WHERE datetime < DATE '2018-01-01')"
OUTLIERS_FIT_APPLY_SQL = (
    _BOUNDS_BASE.rstrip()
    + ",\n"
    + _TRAIN_LONG
    + ",\n"
    + _bounds_cte("b", "MAD", "train_long")
    + f"\nSELECT datetime, instrument, {_CLIPPED} FROM clean_panel WHERE datetime >= DATE '2018-01-01'"
)
OUTLIERS_WITH_BOUNDS_SQL = (
    _BOUNDS_BASE.rstrip()
    + ",\n"
    + _bounds_cte("b", "Sigma")
    + f""",
with_nulls AS (
    SELECT datetime, instrument, factor, value
    FROM (SELECT datetime, instrument, {_FACTORS} FROM clean_panel) UNPIVOT INCLUDE NULLS (value FOR factor IN ({_FACTORS}))
)
SELECT l.datetime, l.instrument, l.factor, l.value, b.lower, b.upper,
       CASE WHEN l.value < b.lower THEN b.lower WHEN l.value > b.upper THEN b.upper ELSE l.value END AS clipped
FROM with_nulls l JOIN b USING (factor)"""
)
LOAD_RESULT_SQL = (
    _with(
        _clean_panel("loaded_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'"),
        _LONG,
    ).rstrip()
    + ",\n"
    + _bounds_cte("b", "MAD")
    + ",\n"
    + CLEAN_PANEL_CTE.replace("clean_panel AS", "full_panel AS", 1)
    + f"\nSELECT datetime, instrument, {_CLIPPED} FROM full_panel WHERE loaded_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00'"
)
_PREP_LONG = "train_long AS (SELECT * FROM panel_long WHERE datetime < DATE '2018-01-01')"
FACTOR_PREP_JOB_SQL = (
    _BOUNDS_BASE.rstrip()
    + ",\n"
    + _PREP_LONG
    + ",\n"
    + _bounds_cte("b", "Percentile", "train_long")
    + f"""
SELECT datetime, instrument,
       CASE WHEN datetime < DATE '2018-01-01' THEN 'train' WHEN datetime < DATE '2020-01-01' THEN 'valid' ELSE 'test' END AS split,
       {_CLIPPED}, ret_1m, ret_3m, ret_5m, ret_10m
FROM clean_panel WHERE datetime < DATE '2022-01-01'"""
)

_D = "datetime"
MONTH_LABELS_SQL = f"""SELECT DISTINCT {_D}, strftime({_D}, '%Y-%m') AS month,
       strftime({_D} - INTERVAL 1 MONTH, '%Y-%m') AS prev_month, strftime({_D} + INTERVAL 1 MONTH, '%Y-%m') AS next_month
FROM factor_panel WHERE {_D} IS NOT NULL"""
MONTH_BOUNDS_SQL = f"""SELECT DISTINCT {_D}, CAST(date_trunc('month', {_D}) AS DATE) AS month_start, last_day({_D}) AS month_end
FROM factor_panel WHERE {_D} IS NOT NULL"""
ADJACENT_MONTH_BOUNDS_SQL = f"""SELECT DISTINCT {_D},
       CAST(date_trunc('month', {_D}) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
       CAST(date_trunc('month', {_D}) - INTERVAL 1 DAY AS DATE) AS prev_month_end,
       CAST(date_trunc('month', {_D}) + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       last_day(CAST(date_trunc('month', {_D}) + INTERVAL 1 MONTH AS DATE)) AS next_month_end
FROM factor_panel WHERE {_D} IS NOT NULL"""
PANEL_MONTH_CALENDAR_SQL = (
    _with(CLEAN_PANEL_CTE)
    + """, months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM (SELECT min(date_trunc('month', datetime)) AS lo, max(date_trunc('month', datetime)) AS hi FROM clean_panel),
         generate_series(lo, hi, INTERVAL 1 MONTH) t(m)
)
SELECT strftime(m.month_start, '%Y-%m') AS month, m.month_start, last_day(m.month_start) AS month_end,
       max(p.datetime) AS trading_end, count(p.datetime) AS rows, count(DISTINCT p.instrument) AS instruments
FROM months m LEFT JOIN clean_panel p ON CAST(date_trunc('month', p.datetime) AS DATE) = m.month_start
GROUP BY m.month_start"""
)
PANEL_MONTH_GAPS_SQL = (
    _with(CLEAN_PANEL_CTE)
    + """, d AS (SELECT datetime, row_number() OVER (ORDER BY datetime) AS idx FROM (SELECT DISTINCT datetime FROM clean_panel)),
obs AS (SELECT p.instrument, d.idx FROM clean_panel p JOIN d USING (datetime)),
steps AS (SELECT instrument, idx, lag(idx) OVER (PARTITION BY instrument ORDER BY idx) AS prev FROM obs),
gaps AS (SELECT instrument, prev, idx, CAST(idx - prev - 1 AS INTEGER) AS gap_length FROM steps WHERE idx - prev > 1)
SELECT g.instrument, d.datetime AS missing_datetime, g.gap_length
FROM gaps g JOIN d ON d.idx > g.prev AND d.idx < g.idx"""
)
PANEL_SELECT_SQL = _with(CLEAN_PANEL_CTE) + f"SELECT datetime, instrument, industry_name, ret_1m AS target, {_FACTORS} FROM clean_panel"
STACK_HORIZONS_SQL = (
    _with(CLEAN_PANEL_CTE)
    + """SELECT datetime, instrument, h.horizon,
       CASE h.horizon WHEN '1M' THEN ret_1m WHEN '3M' THEN ret_3m WHEN '5M' THEN ret_5m ELSE ret_10m END AS y_true
FROM clean_panel CROSS JOIN (VALUES ('1M'), ('3M'), ('5M'), ('10M')) h(horizon)"""
)

PANEL_QUALITY_REPORT_SQL = f"""SELECT datetime, "column", count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       count(*) FILTER (WHERE isinf(value)) AS infinities
FROM (SELECT datetime, {", ".join(S.DOUBLE_COLUMNS)} FROM factor_panel)
     UNPIVOT INCLUDE NULLS (value FOR "column" IN ({", ".join(S.DOUBLE_COLUMNS)}))
GROUP BY datetime, "column\""""

_CMP = [S.INDUSTRY, *S.DOUBLE_COLUMNS]
_CHANGED = " + ".join(
    f"CASE WHEN f.{c} IS NOT DISTINCT FROM l.{c} OR (isnan(f.{c}) AND isnan(l.{c})) THEN 0 ELSE 1 END"
    if c != S.INDUSTRY
    else f"CASE WHEN f.{c} IS NOT DISTINCT FROM l.{c} THEN 0 ELSE 1 END"
    for c in _CMP
)
PANEL_DUPLICATE_KEYS_SQL = f"""WITH raw AS (SELECT *, {_norm('instrument')} AS _code FROM factor_panel),
keys AS (
    SELECT datetime, _code, count(*) AS records, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM raw GROUP BY datetime, _code HAVING count(*) >= 2
),
versions AS (SELECT datetime, _code, count(*) AS versions FROM (SELECT DISTINCT * FROM raw) GROUP BY datetime, _code),
firsts AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.datetime, r._code ORDER BY r.loaded_at) AS rn FROM raw r) WHERE rn = 1),
lasts AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.datetime, r._code ORDER BY r.loaded_at DESC) AS rn FROM raw r) WHERE rn = 1)
SELECT k.datetime, k._code AS instrument, k.records, v.versions, k.first_loaded_at, k.last_loaded_at,
       CASE WHEN k.first_loaded_at = k.last_loaded_at THEN 0 ELSE {_CHANGED} END AS changed_columns
FROM keys k JOIN versions v USING (datetime, _code)
JOIN firsts f USING (datetime, _code) JOIN lasts l USING (datetime, _code)"""

_DECILES = (
    _PAIRS.rstrip()
    + """,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, datetime ORDER BY p) AS rk, count(*) OVER (PARTITION BY run_id, datetime) AS n
    FROM pairs WHERE p IS NOT NULL
),
deciles AS (SELECT *, CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile FROM ranked),
ls AS (
    SELECT g.run_id, g.datetime,
           avg(d.y) FILTER (WHERE d.decile = 10) - avg(d.y) FILTER (WHERE d.decile = 1) AS long_short
    FROM (SELECT DISTINCT run_id, datetime FROM pairs) g
    LEFT JOIN deciles d ON d.run_id = g.run_id AND d.datetime = g.datetime
    GROUP BY g.run_id, g.datetime
),
wealth AS (
    SELECT run_id, datetime, long_short,
           product(1 + long_short) OVER (PARTITION BY run_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
    FROM ls WHERE long_short IS NOT NULL
),
dd AS (
    SELECT run_id, datetime,
           wealth / greatest(1, max(wealth) OVER (PARTITION BY run_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
    FROM wealth
)
"""
)
QUANTILE_PORTFOLIO_RETURNS_SQL = _DECILES + "SELECT run_id, datetime, decile, count(*) AS n, avg(y) AS ret FROM deciles GROUP BY run_id, datetime, decile"
LONG_SHORT_RETURNS_SQL = _DECILES + "SELECT run_id, datetime, long_short FROM ls"
CUMULATIVE_RETURN_SERIES_SQL = _DECILES + "SELECT run_id, datetime, wealth, wealth - 1 AS cumulative FROM wealth"
DRAWDOWN_SERIES_SQL = _DECILES + "SELECT run_id, datetime, drawdown FROM dd"
BACKTEST_INDICATORS_SQL = _DECILES + """SELECT w.run_id, count(*) AS n_periods,
       CASE WHEN count(*) >= 2 THEN product(1 + long_short) - 1 END AS cumulative_return,
       CASE WHEN count(*) >= 2 THEN stddev_samp(long_short) * sqrt(12) END AS volatility_ann,
       CASE WHEN count(*) >= 2 AND stddev_samp(long_short) > 0 THEN avg(long_short) / stddev_samp(long_short) * sqrt(12) END AS sharpe,
       CASE WHEN count(*) >= 2 THEN min(m.max_dd) END AS max_drawdown,
       CASE WHEN count(*) >= 2 AND avg(least(long_short, 0) ^ 2) > 0 THEN avg(long_short) / sqrt(avg(least(long_short, 0) ^ 2)) * sqrt(12) END AS sortino,
       CASE WHEN count(*) >= 2 AND sum(greatest(-long_short, 0)) > 0 THEN sum(greatest(long_short, 0)) / sum(greatest(-long_short, 0)) END AS omega
FROM wealth w JOIN (SELECT run_id, min(drawdown) AS max_dd FROM dd GROUP BY run_id) m USING (run_id)
GROUP BY w.run_id"""

DECILE_TURNOVER_SQL = (
    _DECILES.rstrip()
    + """,
run_dates AS (
    SELECT run_id, datetime, row_number() OVER (PARTITION BY run_id ORDER BY datetime) AS idx
    FROM (SELECT DISTINCT run_id, datetime FROM deciles)
),
members AS (
    SELECT d.run_id, d.datetime, d.instrument, d.decile, t.idx
    FROM deciles d JOIN run_dates t ON t.run_id = d.run_id AND t.datetime = d.datetime
    WHERE d.decile IN (1, 10)
),
legs AS (
    SELECT m.run_id, m.datetime, m.decile, count(*) AS members, count(q.instrument) AS kept
    FROM members m
    LEFT JOIN members q ON q.run_id = m.run_id AND q.idx = m.idx - 1 AND q.decile = m.decile AND q.instrument = m.instrument
    GROUP BY m.run_id, m.datetime, m.decile
)
SELECT t.run_id, t.datetime,
       max(1 - l.kept / l.members) FILTER (WHERE l.decile = 10) AS top_turnover,
       max(1 - l.kept / l.members) FILTER (WHERE l.decile = 1) AS bottom_turnover
FROM run_dates t LEFT JOIN legs l ON l.run_id = t.run_id AND l.datetime = t.datetime
WHERE t.idx > 1
GROUP BY t.run_id, t.datetime"""
)

_NEUTRAL = ", ".join(
    f"CASE WHEN industry_name IS NOT NULL THEN {f} - avg({f}) OVER (PARTITION BY datetime, industry_name) END AS {f}" for f in S.FACTORS
)
INDUSTRY_NEUTRALIZE_SQL = _with(CLEAN_PANEL_CTE) + f"SELECT datetime, instrument, industry_name, {_NEUTRAL} FROM clean_panel"

_SIZE_FACTORS = [f for f in S.FACTORS if f != S.MARKET_VALUE]
_SIZE_LIST = ", ".join(_SIZE_FACTORS)
MARKET_VALUE_NEUTRALIZE_SQL = (
    _with(CLEAN_PANEL_CTE)
    + f""", long AS (
    SELECT datetime, instrument, industry_name, ln(market_value) AS x, factor, value
    FROM (UNPIVOT (SELECT datetime, instrument, industry_name, market_value, {_SIZE_LIST} FROM clean_panel
                   WHERE industry_name IS NOT NULL AND market_value > 0)
          ON {_SIZE_LIST} INTO NAME factor VALUE value)
), centred AS (
    SELECT datetime, instrument, factor,
           value - avg(value) OVER (PARTITION BY datetime, industry_name, factor) AS fc,
           x - avg(x) OVER (PARTITION BY datetime, industry_name, factor) AS xc
    FROM long
), slopes AS (
    SELECT datetime, factor, coalesce(sum(fc * xc) / nullif(sum(xc * xc), 0), 0) AS b FROM centred GROUP BY datetime, factor
), resid AS (
    SELECT c.datetime, c.instrument, c.factor, c.fc - s.b * c.xc AS r FROM centred c JOIN slopes s USING (datetime, factor)
)
SELECT p.datetime, p.instrument, p.industry_name,
       {", ".join(f"max(r.r) FILTER (WHERE r.factor = '{f}') AS {f}" for f in _SIZE_FACTORS)},
       p.market_value
FROM clean_panel p LEFT JOIN resid r ON r.datetime = p.datetime AND r.instrument = p.instrument
GROUP BY p.datetime, p.instrument, p.industry_name, p.market_value"""
)

WALK_FORWARD_EVALUATION_SQL = (
    _PAIRS.rstrip()
    + """,
spans AS (
    SELECT run_id, horizon,
           CASE WHEN train_year_span > 0
                THEN make_date(test_start_year - greatest(coalesce(valid_year_span, 0), 0) - least(train_year_span, 16), 1, 1) END AS t0,
           make_date(test_start_year - greatest(coalesce(valid_year_span, 0), 0), 1, 1) AS v0
    FROM model_runs
),
run_bounds AS (
    SELECT s.run_id,
           quantile_cont(CASE s.horizon WHEN '1M' THEN p.ret_1m WHEN '3M' THEN p.ret_3m WHEN '5M' THEN p.ret_5m ELSE p.ret_10m END, 0.1) AS lower,
           quantile_cont(CASE s.horizon WHEN '1M' THEN p.ret_1m WHEN '3M' THEN p.ret_3m WHEN '5M' THEN p.ret_5m ELSE p.ret_10m END, 0.9) AS upper
    FROM spans s LEFT JOIN clean_panel p ON (s.t0 IS NULL OR p.datetime >= s.t0) AND p.datetime < s.v0
    GROUP BY s.run_id
),
clipped AS (
    SELECT x.run_id, x.datetime,
           CASE WHEN x.y < b.lower THEN b.lower WHEN x.y > b.upper THEN b.upper ELSE x.y END AS y, x.p
    FROM pairs x JOIN run_bounds b USING (run_id)
    WHERE x.y IS NOT NULL AND x.p IS NOT NULL
),
"""
    + _scored("clipped", "run_id, datetime", "per_date")
    + """
SELECT b.run_id, b.lower, b.upper, d.msfe, d.r2cs, d.biascs
FROM run_bounds b LEFT JOIN (SELECT run_id, avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs FROM per_date GROUP BY run_id) d
USING (run_id)"""
)


FACTOR_IC_SERIES_SQL = (
    _with(CLEAN_PANEL_CTE)
    + f"""SELECT datetime, factor, count(*) AS n,
       CASE WHEN var_pop(value) > 0 AND var_pop(ret_1m) > 0 THEN corr(value, ret_1m) END AS ic
FROM (SELECT datetime, ret_1m, factor, value
      FROM (SELECT datetime, ret_1m, {_FACTORS} FROM clean_panel) UNPIVOT (value FOR factor IN ({_FACTORS})))
WHERE ret_1m IS NOT NULL
GROUP BY datetime, factor"""
)


PRICE_HISTORY_FACTORS_SQL = (
    _with(CLEAN_PANEL_CTE)
    + """, dates AS (
    SELECT datetime, row_number() OVER (ORDER BY datetime) AS t, m
    FROM (SELECT datetime, avg(price_change_pct / 100) AS m FROM clean_panel GROUP BY datetime)
),
r AS (SELECT datetime, instrument, price_change_pct / 100 AS r, t, m FROM clean_panel JOIN dates USING (datetime)),
pairs AS (
    SELECT a.datetime, a.instrument, a.t - b.t AS ago, b.r, b.m
    FROM r a LEFT JOIN r b ON b.instrument = a.instrument AND b.t BETWEEN a.t - 35 AND a.t AND b.r IS NOT NULL
)
SELECT datetime, instrument,
       CASE WHEN count(*) FILTER (ago BETWEEN 1 AND 11) >= 9 THEN product(1 + r) FILTER (ago BETWEEN 1 AND 11) - 1 END AS momentum,
       CASE WHEN count(*) FILTER (ago <= 11) >= 9 THEN stddev_samp(r) FILTER (ago <= 11) END AS volatility,
       CASE WHEN count(ago) >= 27 AND min(m) < max(m) THEN regr_slope(r, m) END AS beta
FROM pairs GROUP BY datetime, instrument"""
)


def _scorecard_sql() -> str:
    """Bins by rank for the numeric features, by value for the others."""
    numbers = ["age", "employment_years", "annual_income", "amount", "term_months", "open_accounts", "credit_used", "late_payments", "inquiries"]
    texts = ["employment", "education", "housing", "purpose"]
    cells = [
        f"""SELECT '{f}' AS feature, defaulted, CASE WHEN v IS NULL THEN ''
            ELSE CAST(10 * (rank() OVER (PARTITION BY v IS NULL ORDER BY v) - 1) // count(v) OVER () + 1 AS VARCHAR) END AS bin
        FROM (SELECT defaulted, {_finite(f'CAST({f} AS DOUBLE)')} AS v FROM known)"""
        for f in numbers
    ] + [f"SELECT '{f}' AS feature, defaulted, coalesce(lower(trim({f})), '') AS bin FROM known" for f in texts]
    return (
        "WITH known AS (SELECT * FROM loan_applications WHERE applied_on < DATE '2020-01-01' AND defaulted IS NOT NULL),\ncells AS ("
        + "\nUNION ALL ".join(cells)
        + """),
counts AS (SELECT feature, bin, count(*) AS n, count(*) FILTER (defaulted) AS defaults FROM cells GROUP BY feature, bin),
shares AS (
    SELECT *, (n - defaults) / (SELECT count(*) FROM known WHERE NOT defaulted) AS g,
           defaults / (SELECT count(*) FROM known WHERE defaulted) AS b
    FROM counts
),
woes AS (SELECT *, CASE WHEN g > 0 AND b > 0 THEN ln(g / b) END AS woe FROM shares)
SELECT feature, bin, n, defaults, woe, sum((g - b) * woe) OVER (PARTITION BY feature) AS iv FROM woes"""
    )


CREDIT_SCORECARD_BINS_SQL = _scorecard_sql()


OVERDUE_DELIVERIES_SQL = f"""WITH listed AS (SELECT DISTINCT {_norm('instrument')} AS instrument, list_date, delist_date FROM instruments),
delivered AS (
    SELECT date_trunc('month', datetime)::DATE AS month, {_norm('instrument')} AS instrument, loaded_at
    FROM factor_panel WHERE {_norm('instrument')} IN (SELECT instrument FROM listed)
),
months AS (SELECT DISTINCT month, (month + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AS due_at FROM delivered WHERE month IS NOT NULL)
SELECT DISTINCT instrument, month, due_at
FROM months JOIN listed ON list_date <= last_day(month) AND (delist_date IS NULL OR delist_date > last_day(month))
WHERE due_at <= (SELECT max(loaded_at::TIMESTAMP) FROM delivered WHERE month IS NOT NULL)
  AND NOT EXISTS (FROM delivered d WHERE d.month = months.month AND d.instrument = listed.instrument AND d.loaded_at::TIMESTAMP < due_at)"""

USER_SESSIONS_SQL = """WITH own AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
begun AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM own
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM begun)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (lower(trim(event_type)) = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, session"""


MODEL_DIFFERENCE_TESTS_SQL = (
    _PAIRS.rstrip()
    + ",\n"
    + _COMPLETE_PAIRS
    + """,
diffs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, CAST(rtrim(a.horizon, 'M') AS INTEGER) AS h, datetime,
           var_pop(a.y - a.p) - var_pop(b.y - b.p) AS diff
    FROM complete_pairs a JOIN complete_pairs b USING (datetime, instrument)
    WHERE a.horizon = b.horizon AND a.run_id < b.run_id
    GROUP BY ALL HAVING count(*) >= 2
),
centred AS (
    SELECT *, diff - avg(diff) OVER runs AS c, row_number() OVER (runs ORDER BY datetime) AS t FROM diffs WINDOW runs AS (PARTITION BY run_a, run_b)
),
sums AS (
    SELECT a.run_a, a.run_b, sum(a.c * b.c) AS s
    FROM centred a JOIN centred b ON b.run_a = a.run_a AND b.run_b = a.run_b AND abs(a.t - b.t) < a.h GROUP BY a.run_a, a.run_b
),
tests AS (SELECT run_a, run_b, count(*) AS n, avg(diff) AS d, any_value(s) / count(*) AS v FROM centred JOIN sums USING (run_a, run_b) GROUP BY run_a, run_b)
SELECT run_a, run_b, n AS n_dates, d AS mean_diff, CASE WHEN n >= 2 AND v > 0 THEN sqrt(v / n) END AS std_error,
       CASE WHEN n >= 2 AND v > 0 THEN d / sqrt(v / n) END AS t_stat
FROM tests"""
)


def _gap_fill_sql() -> str:
    """Medians by industry and date, then by date."""
    near = ", ".join(f"CASE WHEN industry_name IS NOT NULL THEN median({f}) OVER (PARTITION BY datetime, industry_name) END AS near_{f}" for f in S.FACTORS)
    far = ", ".join(f"median({f}) OVER (PARTITION BY datetime) AS far_{f}" for f in S.FACTORS)
    filled = ", ".join(f"coalesce({f}, near_{f}, far_{f}) AS {f}" for f in S.FACTORS)
    count = " + ".join(f"({f} IS NULL AND coalesce(near_{f}, far_{f}) IS NOT NULL)::INT" for f in S.FACTORS)
    return _with(CLEAN_PANEL_CTE) + f""", medians AS (SELECT *, {near}, {far} FROM clean_panel)
SELECT datetime, instrument, industry_name, {", ".join(S.TARGETS)}, {filled}, ({count})::INT AS n_filled FROM medians"""


FACTOR_GAP_FILL_SQL = _gap_fill_sql()


def _drift_sql() -> str:
    """Bins of the scorecard's base, and where later applications fall among them."""
    numbers = ["age", "employment_years", "annual_income", "amount", "term_months", "open_accounts", "credit_used", "late_payments", "inquiries"]
    texts = ["employment", "education", "housing", "purpose"]
    cells = [
        f"""SELECT '{f}' AS feature, quarter, base, CASE WHEN v IS NULL THEN '' WHEN k = 0 THEN '1'
            ELSE CAST(least(10 * smaller // k + 1, 10) AS VARCHAR) END AS bin
        FROM (SELECT quarter, base, v, count(v) FILTER (base) OVER () AS k,
                     coalesce(count(v) FILTER (base) OVER (ORDER BY v RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS smaller
              FROM (SELECT quarter, base, {_finite(f'CAST({f} AS DOUBLE)')} AS v FROM rows))"""
        for f in numbers
    ] + [f"SELECT '{f}' AS feature, quarter, base, coalesce(lower(trim({f})), '') AS bin FROM rows" for f in texts]
    return (
        """WITH rows AS (
    SELECT *, date_trunc('quarter', applied_on)::DATE AS quarter, applied_on < DATE '2020-01-01' AS base FROM loan_applications
    WHERE applied_on >= DATE '2020-01-01' OR defaulted IS NOT NULL
),
cells AS ("""
        + "\nUNION ALL ".join(cells)
        + """),
p AS (SELECT feature, bin, count(*) AS p FROM cells WHERE base GROUP BY ALL),
q AS (SELECT feature, quarter, bin, count(*) AS q FROM cells WHERE NOT base GROUP BY ALL),
held AS (SELECT feature, quarter, bin FROM q UNION SELECT feature, quarter, bin FROM p JOIN (SELECT DISTINCT quarter FROM q) ON TRUE),
counts AS (
    SELECT feature, quarter, coalesce(p, 0) AS p, coalesce(q, 0) AS q, count(*) OVER own AS m, sum(coalesce(p, 0)) OVER own AS np, sum(coalesce(q, 0)) OVER own AS nq
    FROM held LEFT JOIN p USING (feature, bin) LEFT JOIN q USING (feature, quarter, bin) WINDOW own AS (PARTITION BY feature, quarter)
),
shares AS (SELECT feature, quarter, q AS n, (p + 0.5) / (np + 0.5 * m) AS p, (q + 0.5) / (nq + 0.5 * m) AS q FROM counts)
SELECT feature, quarter, sum(n)::BIGINT AS n, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY feature, quarter"""
    )


APPLICANT_DRIFT_SQL = _drift_sql()


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
