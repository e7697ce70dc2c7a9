"""Label tables, the served form of a computed summary, and reading fetched archives from a folder."""

import io
import zipfile

from compare import assert_same_rows, rows_of
from sectorwatch.operators import summary
from sectorwatch.plans import summaries
from sectorwatch.sources import archives, dimensions, tables


def test_sector_labels(spark):
    rows = {r["code"]: r["label"] for r in dimensions.sector_labels(spark).collect()}
    assert len(rows) == 8 and "COP" not in rows and "DEV" not in rows
    assert rows["BUS"] == "IT-Business" and rows["NGO"] == "Non-profits NGO"
    assert rows["ENV"] == "Environment Sector" and rows["MED"] == "Media Sector"


def test_state_labels(spark):
    rows = {r["code"]: r["label"] for r in dimensions.state_labels(spark).collect()}
    assert len(rows) == 51 and rows["DC"] == "District of Columbia"
    assert rows["NH"] == "New Hampshire" and rows["WV"] == "West Virginia" and rows["CA"] == "California"
    assert all(len(c) == 2 and c.isupper() for c in rows)


def test_served_form_of_the_computed_summary(spark, data_dir):
    root = str(data_dir / "sf0.001")
    computed = summary.to_served_form(summaries.sector_summary(spark, root))
    served = summaries.backfill(tables.events(spark, root), tables.mentions(spark, root))
    cols = computed.columns
    assert computed.schema == served.select(*cols).schema
    assert_same_rows(rows_of(computed.toPandas(), cols), rows_of(served.select(*cols).toPandas(), cols),
                     "served form")


def test_fetched_archives_read_from_a_folder(spark, scratch):
    folder = scratch / "archives"
    folder.mkdir()
    for name, member, text in (("20200701000000.export.CSV.zip", "20200701000000.export.CSV", "a\nb\n"),
                               ("20200701000000.mentions.CSV.zip", "wrong.CSV", "c\n")):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(member, text)
        (folder / name).write_bytes(buf.getvalue())
    (folder / "notes.txt").write_text("not an archive")
    fetched = archives.read_archive_files(spark, str(folder))
    assert fetched.count() == 2
    unpacked = archives.unpack(fetched)
    assert sorted(r["line"] for r in archives.member_lines(unpacked).collect()) == ["a", "b"]
    assert [r["reason"] for r in archives.bad_archives(unpacked).collect()] == ["missing_member"]
