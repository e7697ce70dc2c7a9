"""Raw feed handling: validation, parsing, file selection, the raw zone and manifests."""

import io
import zipfile

from pyspark.sql import functions as F

from fixtures import event_line, mention_line
from sectorwatch.sinks import lake as lake_sink
from sectorwatch.sources import archives, feed, manifest, raw

LINES_SCHEMA = "file_name string, line_no long, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_malformed_lines_drop_whatever_columns_are_read(spark):
    # Made-up feed lines, some deliberately malformed.
    good = event_line("1")
    short = "\t".join(good.split("\t")[:30])
    long = event_line("3", extra=["surplus"])
    text_score = event_line("4", score="abc")
    empty_fields = event_line("5", score="", actor="")
    lines = lines_df(spark, [("20200701000000.export.CSV", i + 1, line)
                             for i, line in enumerate([good, short, long, text_score, empty_fields])])
    parsed = feed.parse_events(lines)
    assert sorted(r[0] for r in parsed.select("GLOBALEVENTID").collect()) == ["1", "5"]
    assert parsed.select("GoldsteinScale").count() == 2
    assert parsed.count() == 2
    row5 = parsed.where(F.col("GLOBALEVENTID") == "5").first()
    assert row5["GoldsteinScale"] is None and row5["Actor1Code"] is None
    verdicts = {r["line_no"]: r["verdict"] for r in feed.line_verdicts(lines).collect()}
    assert verdicts == {1: "ok", 2: "field_count", 3: "field_count", 4: "bad_number", 5: "ok"}


def test_stray_quote_is_an_ordinary_character(spark):
    line = event_line("7", actor='"USABUS')
    parsed = feed.parse_events(lines_df(spark, [("20200701000000.export.csv", 1, line)])).first()
    assert parsed["Actor1Code"] == '"USABUS'


def test_trailing_carriage_return_and_mention_confidence(spark):
    rows = [("20200701000000.mentions.CSV", 1, mention_line("1", confidence="50") + "\r"),
            ("20200701000000.mentions.CSV", 2, mention_line("2", confidence="5.5")),
            ("20200701000000.mentions.CSV", 3, mention_line("3", confidence="")),
            ("20200701000000.gkg.csv", 1, "whatever")]
    lines = lines_df(spark, rows)
    parsed = {r["GLOBALEVENTID"]: r for r in feed.parse_mentions(lines).collect()}
    assert set(parsed) == {"1", "3"}
    assert parsed["1"]["Confidence"] == 50 and parsed["1"]["Extras"] is None
    assert parsed["3"]["Confidence"] is None
    verdict = {(r["file_name"], r["line_no"]): r["verdict"] for r in feed.line_verdicts(lines).collect()}
    assert verdict[("20200701000000.gkg.csv", 1)] == "unknown_file"
    assert verdict[("20200701000000.mentions.CSV", 2)] == "bad_number"


def test_month_prefix_is_zero_padded(spark):
    rows = [(f"{stamp}.export.CSV", 1, event_line()) for stamp in
            ("20200115000000", "20200701000000", "20201001000000", "20201115000000")]
    lines = lines_df(spark, rows)
    jan = [r["file_name"] for r in feed.lines_of_month(lines, "202001").collect()]
    assert jan == ["20200115000000.export.CSV"]
    jul = [r["file_name"] for r in feed.lines_of_month(lines, "202007").collect()]
    assert jul == ["20200701000000.export.CSV"]


def test_suffix_case_and_whole_file_line_numbers(spark, scratch):
    folder = scratch / "feed"
    folder.mkdir()
    (folder / "20200701000000.export.CSV").write_text(event_line("1") + "\n" + event_line("2") + "\n")
    (folder / "20200701001500.export.csv").write_text(event_line("3") + "\n\n" + event_line("4"))
    (folder / "20200701001500.gkg.csv").write_text("ignored\n")
    lines = raw.read_feed_files(spark, str(folder), "export")
    got = sorted((r["file_name"], r["line_no"]) for r in lines.collect())
    assert got == [("20200701000000.export.CSV", 1), ("20200701000000.export.CSV", 2),
                   ("20200701001500.export.csv", 1), ("20200701001500.export.csv", 2),
                   ("20200701001500.export.csv", 3)]
    assert feed.parse_events(lines).count() == 4


def test_raw_zone_round_trip_and_month_read(spark, scratch):
    rows = [("20200115000000.export.CSV", 1, "a\tb"), ("20200115000000.export.CSV", 2, ""),
            ("20200115000000.export.CSV", 3, "c\r"), ("20201001000000.mentions.csv", 1, "d"),
            ("20200115000000.gkg.csv", 1, "skip")]
    zone = str(scratch / "zone")
    lake_sink.write_raw_zone(lake_sink.raw_zone_rows(lines_df(spark, rows)), zone)
    back = sorted(tuple(r) for r in raw.read_raw_zone(spark, zone).collect())
    assert back == [("export", "20200115000000", 1, "a\tb"), ("export", "20200115000000", 2, ""),
                    ("export", "20200115000000", 3, "c\r"), ("mentions", "20201001000000", 1, "d")]
    jan = raw.read_raw_zone(spark, zone, stamp_prefix="202001").collect()
    assert {r["stamp"] for r in jan} == {"20200115000000"}


def test_manifest_selection(spark):
    # Made-up manifest lines (sizes, checksums and urls are invented for the test).
    lines = ["10 aa http://x/v2/20190615000000.export.CSV.zip",
             "11 bb http://x/v2/20190701000000.export.CSV.zip",
             "12 cc http://x/v2/20190701000000.mentions.CSV.zip  ",
             "13 dd http://x/v2/20190701000000.gkg.CSV.zip",
             "",
             "# comment line without any number",
             "14 ee http://x/v2/20190801000000.mentions.CSV.zip",
             "11 bb http://x/v2/20190701000000.export.CSV.zip"]
    m = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")
    parsed = {r["line_no"]: (r["stamp"], r["month"]) for r in manifest.parse_manifest(m).collect()}
    assert set(parsed) == {1, 2, 3, 4, 7, 8}
    assert parsed[3] == ("20190701000000", 201907)
    chosen = sorted(tuple(r) for r in manifest.select_files(m, 201907).collect())
    assert chosen == [
        ("export", "20190701000000", 201907, "20190701000000.export.CSV.zip", "20190701000000.export.CSV"),
        ("mentions", "20190701000000", 201907, "20190701000000.mentions.CSV.zip", "20190701000000.mentions.CSV"),
        ("mentions", "20190801000000", 201908, "20190801000000.mentions.CSV.zip", "20190801000000.mentions.CSV"),
    ]
    assert manifest.select_files(m, 201907, end_month=201907).count() == 2


def _zip(member, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(member, text)
    return buf.getvalue()


def test_archives_unpack_and_report_bad_ones(spark):
    # Made-up archives; the last one is deliberately cut in half to corrupt it.
    good = _zip("20200701000000.export.CSV", "l1\nl2\n")
    other = _zip("20200701000000.mentions.CSV", "m1\nm2\nm3")
    wrong_member = _zip("20200701001500.export.txt", "x\n")
    rows = [("file:/a/20200701000000.export.CSV.zip", good),
            ("file:/a/20200701000000.mentions.CSV.zip", other),
            ("file:/a/20200701001500.export.CSV.zip", wrong_member),
            ("file:/a/20200701003000.export.CSV.zip", good[: len(good) // 2])]
    df = spark.createDataFrame(rows, "path string, content binary")
    unpacked = archives.unpack(df)
    lines = sorted(tuple(r) for r in archives.member_lines(unpacked).collect())
    assert lines == [("file:/a/20200701000000.export.CSV.zip", 1, "l1", "export", "20200701000000"),
                     ("file:/a/20200701000000.export.CSV.zip", 2, "l2", "export", "20200701000000"),
                     ("file:/a/20200701000000.mentions.CSV.zip", 1, "m1", "mentions", "20200701000000"),
                     ("file:/a/20200701000000.mentions.CSV.zip", 2, "m2", "mentions", "20200701000000"),
                     ("file:/a/20200701000000.mentions.CSV.zip", 3, "m3", "mentions", "20200701000000")]
    bad = dict(tuple(r) for r in archives.bad_archives(unpacked).collect())
    assert bad == {"file:/a/20200701001500.export.CSV.zip": "missing_member",
                   "file:/a/20200701003000.export.CSV.zip": "unreadable"}
    assert dict(tuple(r) for r in archives.inspect(df).collect()) == bad


def test_feed_files_of_one_month(spark, scratch):
    folder = scratch / "feed"
    folder.mkdir()
    for stamp in ("20200115000000", "20200701000000", "20201001000000", "20201201000000"):
        (folder / f"{stamp}.export.CSV").write_text(event_line(stamp) + "\n")
    names = {r["file_name"] for r in raw.read_feed_files(spark, str(folder), "export", month="202001").collect()}
    assert names == {"20200115000000.export.CSV"}
    names = {r["file_name"] for r in raw.read_feed_files(spark, str(folder), month="202010").collect()}
    assert names == {"20201001000000.export.CSV"}
