import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import ingest
from panelspark.sources import store

T0 = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)


def _record(code, loaded, pb=1.0, industry="电子", date=dt.date(2020, 1, 31)):
    values = {c: 0.5 for c in S.DOUBLE_COLUMNS}
    values["pb"] = pb
    return (date, code, industry, *[values[c] for c in S.DOUBLE_COLUMNS], loaded)


@pytest.fixture()
def instruments(spark):
    return spark.createDataFrame([("600001.SH",), ("000002.SZ",)], "instrument string")


def test_clean_panel_rules(spark, instruments):
    raw = spark.createDataFrame(
        [
            _record(" 600001.sh", T0, pb=1.0),
            _record("600001.SH", T1, pb=float("nan"), industry="电子 "),  # later restatement blanks pb
            _record("600001.SH", T1, pb=float("nan"), industry="电子 "),  # exact repeat
            _record("000002.SZ", T0, pb=float("inf"), industry="  "),
            _record("999999.SH", T0),
            _record(None, T0),
            _record("000002.SZ", T0, date=None),
        ],
        S.PANEL_SCHEMA,
    )
    clean, quarantine = ingest.clean_panel(raw, instruments)
    rows = {r["instrument"]: r for r in clean.collect()}
    assert set(rows) == {"600001.SH", "000002.SZ"}
    assert rows["600001.SH"]["pb"] is None and rows["600001.SH"]["loaded_at"] == T1.replace(tzinfo=None)
    assert rows["600001.SH"]["industry_name"] == "电子"
    assert rows["000002.SZ"]["pb"] is None and rows["000002.SZ"]["industry_name"] is None
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["null datetime", "null instrument", "unknown instrument"]
    shuffled, _ = ingest.clean_panel(raw.orderBy(F.rand(1)).repartition(3), instruments)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, clean.collect()))


def test_upsert_replay_and_order(spark, instruments, scratch_dir):
    table = f"{scratch_dir}/panel"
    first = spark.createDataFrame([_record("600001.SH", T1, pb=2.0)], S.PANEL_SCHEMA)
    older = spark.createDataFrame([_record("600001.SH", T0, pb=1.0), _record("000002.SZ", T0, pb=3.0)], S.PANEL_SCHEMA)
    for token, batch in [("a", first), ("b", older), ("b", older), ("a", first)]:
        clean, _ = ingest.clean_panel(batch, instruments)
        store.upsert_latest(spark, table, clean, S.KEY, [S.LOADED_AT], S.DATE, S.PANEL_SCHEMA, token)
    rows = {r["instrument"]: r["pb"] for r in store.read_at(spark, table, S.PANEL_SCHEMA).collect()}
    assert rows == {"600001.SH": 2.0, "000002.SZ": 3.0}


def test_phrase_parsing(spark):
    # Made-up phrase lines for the test.
    lines = [
        (1, 100, "Profit rose @ 5%@positive"),
        (2, 50, "Profit  rose @ 5%@ Positive\r"),
        (3, 66, "Sales fell@negative"),
        (4, 66, "Sales fell@neutral"),
        (5, 50, "no label here"),
        (6, 50, "Empty label@"),
        (7, 50, "   @neutral"),
        (8, 75, "Sales fell@negative"),
    ]
    parsed = ingest.parse_phrases(spark.createDataFrame(lines, S.PHRASE_SCHEMA))
    reasons = {r["phrase_id"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "no label separator", 6: "unknown label", 7: "empty sentence", 8: None}
    clean = {r["sentence"]: r for r in ingest.clean_phrases(parsed).collect()}
    assert clean["Profit rose @ 5%"]["label"] == "positive" and clean["Profit rose @ 5%"]["n_lines"] == 2
    assert clean["Sales fell"]["agreement"] == 75 and clean["Sales fell"]["label"] == "negative"
    conflicts = ingest.label_conflicts(parsed).collect()
    assert [(r["sentence"], r["labels"]) for r in conflicts] == [("Sales fell", ["negative", "neutral"])]


def test_as_of_after_last_delivery_is_the_clean_panel(spark, data_dir):
    from panelspark.plans import ingest_jobs
    from panelspark.plans.common import clean_panel

    source = f"{data_dir}/sf0.001"
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    as_of = ingest_jobs.panel_as_of(spark, source, late)
    clean = clean_panel(spark, source)
    assert as_of.exceptAll(clean).count() == 0 and clean.exceptAll(as_of).count() == 0
    early = ingest_jobs.panel_as_of(spark, source, dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc))
    assert early.where(F.col(S.LOADED_AT) > F.lit(dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc))).count() == 0
