"""Cleaning raw deliveries: panel records, forecasts, the security master, phrases.

Every cleaner returns the kept rows and a quarantine of rejected rows with a
``reason``.  Deduplication keeps the latest version of each key with a
partially aggregated ``max`` over a struct, so repeated or hot keys are
combined in every task before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S
from panelspark.functions.cleaning import blank_to_null, finite_or_null, normalize_code, strip_spaces
from panelspark.sources.store import latest_per_key


def _quarantine(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*columns, "reason")


def clean_panel(
    raw: DataFrame, instruments: DataFrame, columns: list[str] | None = None, all_versions: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The clean panel (one row per date and normalised code) and the quarantine.

    Codes are trimmed and upper-cased; records with a NULL date or code, or a
    code missing from the security master, are quarantined.  Per key the
    record with the greatest ``loaded_at`` wins, even where it blanks a value.
    The kept record's industry name is trimmed (empty becomes NULL) and NaN or
    infinite doubles become NULL.

    With ``columns``, the clean panel holds only these besides its key and
    ``loaded_at``, and no others are read or shuffled.  Deliveries that agree in
    all three are copies, so the same one wins whatever the columns.  With
    ``all_versions``, every delivery is kept, once per ``loaded_at``.
    """
    wanted = [c for c in S.PANEL_COLUMNS if columns is None or c in (*S.KEY, S.LOADED_AT, *columns)]
    codes = instruments.select(normalize_code(F.col("instrument")).alias("_code"), F.lit(True).alias("_known"))
    tagged = raw.withColumn("_raw_instrument", F.col(S.INSTRUMENT)).withColumn(
        S.INSTRUMENT, normalize_code(F.col(S.INSTRUMENT))
    )
    tagged = tagged.join(codes, tagged[S.INSTRUMENT] == codes["_code"], "left")
    reason = (
        F.when(F.col(S.DATE).isNull(), F.lit("null datetime"))
        .when(F.col(S.INSTRUMENT).isNull() | (F.col(S.INSTRUMENT) == ""), F.lit("null instrument"))
        .when(F.col("_known").isNull(), F.lit("unknown instrument"))
    )
    tagged = tagged.withColumn("reason", reason)
    quarantine = _quarantine(tagged.withColumn(S.INSTRUMENT, F.col("_raw_instrument")), S.PANEL_COLUMNS)
    valid = tagged.where(F.col("reason").isNull()).select(*wanted)
    keys, order = ([*S.KEY, S.LOADED_AT], []) if all_versions else (S.KEY, [S.LOADED_AT])
    latest = latest_per_key(valid, keys, order)
    clean = latest.select(
        S.DATE,
        S.INSTRUMENT,
        *[blank_to_null(F.col(c)).alias(c) for c in wanted if c == S.INDUSTRY],
        *[finite_or_null(F.col(c)).alias(c) for c in S.DOUBLE_COLUMNS if c in wanted],
        S.LOADED_AT,
    )
    return clean, quarantine


def horizon_target(horizon_col: str = "horizon"):
    """The target column a run forecasts, chosen by its horizon label."""
    expr = None
    for label, col in S.HORIZONS.items():
        cond = F.col(horizon_col) == label
        expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr


def match_forecasts(raw: DataFrame, runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Latest forecast per (run, date, code), matched to its run and panel row.

    Codes are normalised and a NaN or infinite ``y_pred`` becomes NULL.  Per
    key the greatest ``created_at`` wins, ties to the larger ``forecast_id``.
    The result carries the run's model and horizon, the panel row's target
    ``y`` for that horizon and its ``market_value``, and a ``reason`` that is
    NULL for kept rows: rows outside their run's test years or without a
    panel row are rejected.
    """
    norm = raw.select(
        "forecast_id",
        "run_id",
        S.DATE,
        normalize_code(F.col(S.INSTRUMENT)).alias(S.INSTRUMENT),
        finite_or_null(F.col("y_pred")).alias("y_pred"),
        "created_at",
    )
    latest = latest_per_key(norm, ["run_id", S.DATE, S.INSTRUMENT], ["created_at", "forecast_id"])
    run_info = runs.select("run_id", "model", "horizon", "test_start_year", "test_year_span")
    with_run = latest.join(run_info, "run_id", "left")
    panel_cols = panel.select(S.DATE, S.INSTRUMENT, *S.TARGETS, S.MARKET_VALUE, F.lit(True).alias("_in_panel"))
    j = with_run.join(panel_cols, [S.DATE, S.INSTRUMENT], "left")
    year = F.year(S.DATE)
    reason = (
        F.when(F.col("test_start_year").isNull(), F.lit("unknown run"))
        .when(
            ~((year >= F.col("test_start_year")) & (year < F.col("test_start_year") + F.col("test_year_span"))),
            F.lit("outside test years"),
        )
        .when(F.col("_in_panel").isNull(), F.lit("no panel row"))
    )
    return j.select(
        "forecast_id",
        "run_id",
        S.DATE,
        S.INSTRUMENT,
        "y_pred",
        "created_at",
        "model",
        "horizon",
        horizon_target().alias("y"),
        F.col(S.MARKET_VALUE).alias("weight"),
        reason.alias("reason"),
    )


FORECAST_COLUMNS = S.FORECAST_SCHEMA.fieldNames()


def clean_forecasts(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("reason").isNull()).select(*FORECAST_COLUMNS)


def forecast_quarantine(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("reason").isNotNull()).select(*FORECAST_COLUMNS, "reason")


def forecast_pairs(matched: DataFrame) -> DataFrame:
    """Scored pairs: ``run_id, model, horizon, datetime, instrument, y, p, weight``."""
    return matched.where(F.col("reason").isNull()).select(
        "run_id", "model", "horizon", S.DATE, S.INSTRUMENT, "y", F.col("y_pred").alias("p"), "weight"
    )


def instrument_master(instruments: DataFrame, industries: DataFrame) -> DataFrame:
    """Security master with trimmed codes and names and its industry name and sector."""
    ind = industries.select("industry_code", "industry_name", "sector")
    return instruments.select(
        normalize_code(F.col("instrument")).alias("instrument"),
        strip_spaces(F.col("name")).alias("name"),
        "exchange",
        "board",
        "industry_code",
        "list_date",
        "delist_date",
    ).join(ind, "industry_code", "left").select(
        "instrument", "name", "exchange", "board", "industry_code", "industry_name", "sector", "list_date", "delist_date"
    )


@F.pandas_udf(T.StringType())
def normalize_sentence(s: pd.Series) -> pd.Series:
    """NFKC form with every run of white space collapsed to one space and the ends trimmed."""
    return s.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFKC", t).split()))


_LABEL_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def parse_phrases(raw: DataFrame) -> DataFrame:
    """Split ``sentence@label`` lines at the last ``@`` and check them.

    Output: ``phrase_id, agreement, line, sentence, label, reason``, with
    ``reason`` NULL for valid lines.
    """
    has_sep = F.instr(F.col("line"), "@") > 0
    label = F.lower(F.regexp_replace(F.regexp_extract(F.col("line"), r"(?s)^.*@([^@]*)$", 1), _LABEL_SPACE, ""))
    sentence = normalize_sentence(F.regexp_extract(F.col("line"), r"(?s)^(.*)@[^@]*$", 1))
    parsed = raw.select("phrase_id", "agreement", "line", sentence.alias("sentence"), label.alias("label"))
    reason = (
        F.when(~has_sep, F.lit("no label separator"))
        .when(~F.col("label").isin(*S.SENTIMENT_LABELS), F.lit("unknown label"))
        .when(F.col("sentence").isNull() | (F.col("sentence") == ""), F.lit("empty sentence"))
    )
    return parsed.withColumn("reason", F.when(has_sep, reason).otherwise(F.lit("no label separator")))


def clean_phrases(parsed: DataFrame) -> DataFrame:
    """One row per distinct sentence: greatest agreement, its most frequent label, line count.

    ``first_phrase_id`` (the least id among its valid lines) identifies the
    sentence for content-blind sampling.
    """
    valid = parsed.where(F.col("reason").isNull())
    counted = valid.groupBy("sentence", "agreement", "label").agg(
        F.count(F.lit(1)).alias("_c"), F.min("phrase_id").alias("_id")
    )
    best = F.min(F.struct((-F.col("agreement")).alias("_na"), (-F.col("_c")).alias("_nc"), F.col("label").alias("_l")))
    out = counted.groupBy("sentence").agg(best.alias("_b"), F.sum("_c").alias("n_lines"), F.min("_id").alias("first_phrase_id"))
    return out.select(
        "sentence",
        F.col("_b._l").alias("label"),
        (-F.col("_b._na")).cast("int").alias("agreement"),
        F.col("n_lines").cast("long"),
        "first_phrase_id",
    )


def label_conflicts(parsed: DataFrame) -> DataFrame:
    """Sentences whose valid lines carry two or more distinct labels."""
    valid = parsed.where(F.col("reason").isNull())
    counted = valid.groupBy("sentence", "label").agg(F.count(F.lit(1)).alias("_c"), F.max("agreement").alias("_a"))
    out = counted.groupBy("sentence").agg(
        F.array_sort(F.collect_list("label")).alias("labels"),
        F.sum("_c").cast("long").alias("n_lines"),
        F.max("_a").cast("int").alias("max_agreement"),
    )
    return out.where(F.size("labels") >= 2)
