import datetime as dt

from chronolink.functions.dates import millis_to_date, revision_calendar, timestamp_to_millis


def test_timestamp_to_millis(spark):
    cases = [
        ("2008-04-25T15:49:58Z", 1209138598000),
        (" 2008-04-25T15:49:58Z", 1209138598000),
        ("\t2008-04-25T15:49:58Z", 1209138598000),
        ("2008-04-25T15:49:58Z (imported)", 1209138598000),
        (None, 0),
        ("", 0),
        ("junk", 0),
        ("2008-13-01T00:00:00Z", 0),
        ("2008-04-32T00:00:00Z", 0),
        ("2008-02-30T00:00:00Z", 0),
        ("2008-04-25T15:49:58", 0),
        ("2008-04-25 15:49:58Z", 0),
        ("2008-04-25T15:49:58.5Z", 0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts string")
    got = [r[0] for r in df.select(timestamp_to_millis("ts")).collect()]
    assert got == [c[1] for c in cases]


def test_calendar_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = spark.createDataFrame([("2008-12-31T23:30:00Z",), ("bad",)], "ts string")
        inst, date, year = revision_calendar("ts")
        rows = df.select(date.alias("d"), year.alias("y"), millis_to_date(timestamp_to_millis("ts")).alias("m")).collect()
        assert rows[0]["d"] == dt.date(2008, 12, 31) and rows[0]["y"] == 2008
        assert rows[0]["m"] == dt.date(2008, 12, 31)
        assert rows[1]["d"] is None and rows[1]["y"] is None
        assert rows[1]["m"] == dt.date(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
