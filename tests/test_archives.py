"""Zip deliveries: members land byte for byte, bad archives are reported, reruns are
idempotent, and landed CSV exports read back as tables.

The archives and CSV text below are made up for the tests; one archive is deliberately
cut short.
"""

from __future__ import annotations

import io
import os
import zipfile

from claimslake.sources import archives
from claimslake.sources.csv import scan_csv, scan_csv_multiline

CLAIMS_CSV = "Claim_Number,Policy_Number,Amount_Claimed\r\nCLM-1,Policy-1,10.50\r\nCLM-2,Policy-2,-3.00\r\n"
PROVIDER_CSV = 'Provider_ID,Provider_Name,Phone\nProvider_1,"Care,\nCentre",0123456789\n'


def make_zip(members: dict[str, bytes], folders=(), compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as bundle:
        for folder in folders:
            bundle.writestr(zipfile.ZipInfo(folder), b"")
        for name, data in members.items():
            bundle.writestr(name, data)
    return buffer.getvalue()


def listing(spark, items):
    return spark.createDataFrame([(path, content) for path, content in items], "path string, content binary")


def test_unpack_lands_members_and_reports_bad_archives(spark, tmp_path):
    good = make_zip({"export/Claims.csv": CLAIMS_CSV.encode(), "export/Provider.csv": PROVIDER_CSV.encode()},
                    folders=["export/"])
    stored = make_zip({"Payment.csv": b"Payment_ID\nPAY-1\n", "notes/résumé.txt": "déjà".encode()},
                      compression=zipfile.ZIP_STORED)
    empty = make_zip({})
    cut = good[: len(good) // 2]
    items = [("in/a.zip", good), ("in/b.zip", stored), ("in/empty.zip", empty), ("in/cut.zip", cut),
             ("other/a.zip", good)]
    landing = str(tmp_path / "landing")
    manifest = archives.unpack_archives(listing(spark, items), landing).cache()
    landed = {(r.archive, r.member): r.n_bytes for r in archives.landed_files(manifest).collect()}
    expected = {}
    for path, content in items[:2] + items[4:]:
        with zipfile.ZipFile(io.BytesIO(content)) as bundle:
            for info in bundle.infolist():
                if not info.is_dir():
                    expected[(path, info.filename)] = info.file_size
    assert landed == expected
    bad = archives.unreadable(manifest).collect()
    assert [r.archive for r in bad] == ["in/cut.zip"]
    for row in manifest.where("landed_path IS NOT NULL").collect():
        with zipfile.ZipFile(io.BytesIO(dict(items)[row.archive])) as bundle:
            assert open(row.landed_path, "rb").read() == bundle.read(row.member)
    manifest.unpersist()
    # A rerun replaces files with identical bytes and leaves no partial files behind.
    archives.unpack_archives(listing(spark, items), landing).collect()
    names = [n for _, _, files in os.walk(landing) for n in files]
    assert len(names) == len(expected)
    assert not any(n.endswith(".part") for n in names)


def test_member_names_cannot_escape_the_landing_folder():
    names = ["../etc/passwd", "/abs/path", "export/./Claims.csv", "export/Claims.csv", "export\\Claims.csv", "a//b", "a/b"]
    paths = [archives.safe_member_path(name) for name in names]
    assert len(set(paths)) == len(names)
    assert all(not path.startswith("/") and not {"", ".", ".."} & set(path.split("/")) for path in paths)
    assert archives.archive_folder("in/a.zip") != archives.archive_folder("other/a.zip")


def test_landed_csv_reads_back(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "Claims.csv").write_bytes(CLAIMS_CSV.encode())
    (folder / "Provider.csv").write_bytes(PROVIDER_CSV.encode())
    claims = scan_csv(spark, str(folder / "Claims.csv"))
    assert [tuple(r) for r in claims.collect()] == [("CLM-1", "Policy-1", 10.5), ("CLM-2", "Policy-2", -3.0)]
    provider = scan_csv_multiline(spark, str(folder / "Provider.csv"))
    assert dict(provider.dtypes)["Phone"] == "string"
    assert [tuple(r) for r in provider.collect()] == [("Provider_1", "Care,\nCentre", "0123456789")]


def test_landed_exports_read_every_copy(spark, tmp_path):
    first = make_zip({"export/Claims.csv": CLAIMS_CSV.encode()}, folders=["export/"])
    second = make_zip({"Claims.csv": CLAIMS_CSV.replace("CLM-1", "CLM-9").encode()},
                      compression=zipfile.ZIP_STORED)
    manifest = archives.unpack_archives(listing(spark, [("a.zip", first), ("b.zip", second)]),
                                        str(tmp_path / "landing"))
    stored = spark.createDataFrame(manifest.collect(), manifest.schema)
    claims = archives.landed_exports(stored, "Claims.csv", ["Claim_Number", "Amount_Claimed", "Treatment"])
    assert sorted(map(tuple, claims.collect())) == [
        ("CLM-1", "10.50", None), ("CLM-2", "-3.00", None), ("CLM-2", "-3.00", None), ("CLM-9", "10.50", None)]


def test_columns_follow_each_header_and_bad_members_stop_nothing(spark, tmp_path):
    turned = "amount_claimed,CLAIM_NUMBER\n7.00,\"CLM-7 \"\"x\"\",\ny\"\n,CLM-8\n"
    damaged = bytearray(make_zip({"Claims.csv": b"Claim_Number\nlost\n" * 50, "Plans.csv": b"Plan_ID\nPLAN-1\n"}))
    damaged[60:64] = b"\0\0\0\0"
    encrypted = bytearray(make_zip({"Claims.csv": b"Claim_Number\nhidden\n"}))
    encrypted[6] |= 1
    encrypted[encrypted.index(b"PK\x01\x02") + 8] |= 1
    items = [("a.zip", make_zip({"export\\claims.CSV": turned.encode()})), ("b.zip", bytes(damaged)), ("c.zip", bytes(encrypted))]
    manifest = archives.unpack_archives(listing(spark, items), f"file://{tmp_path}/landing").collect()
    assert {(r.archive, r.member) for r in manifest if r.error} == {("b.zip", "Claims.csv"), ("c.zip", "Claims.csv")}
    assert {(r.archive, r.member) for r in manifest if r.landed_path} == {("a.zip", "export\\claims.CSV"), ("b.zip", "Plans.csv")}
    stored = spark.createDataFrame(manifest, archives.MANIFEST_SCHEMA)
    claims = archives.landed_exports(stored, "Claims.csv", ["Claim_Number", "Amount_Claimed"])
    assert sorted(map(tuple, claims.collect()), key=str) == [('CLM-7 "x",\ny', "7.00"), ("CLM-8", None)]


def test_ingest_archives_matches_zipfile_listing(spark):
    from deliveries import DATA_DIR

    from claimslake import jobs

    source = os.path.join(DATA_DIR, "sf0.1")
    got = {(r.archive, r.member): r.n_bytes for r in jobs.ingest_archives(spark, source, "landing_check").collect()}
    expected = {}
    for row in spark.read.parquet(os.path.join(source, "landing_archives.parquet")).collect():
        try:
            bundle = zipfile.ZipFile(io.BytesIO(row.content))
        except zipfile.BadZipFile:
            continue
        for info in bundle.infolist():
            if not info.is_dir():
                expected[(row.path, info.filename)] = info.file_size
    assert got == expected and len(got) > 0


def test_archives_listed_from_a_folder(spark, tmp_path):
    incoming = tmp_path / "incoming" / "2024"
    incoming.mkdir(parents=True)
    (incoming / "a.zip").write_bytes(make_zip({"Claims.csv": CLAIMS_CSV.encode()}))
    (incoming / "notes.txt").write_text("not an archive")
    listing_df = archives.read_archive_listing(spark, str(tmp_path / "incoming"))
    assert listing_df.columns == ["path", "modificationTime", "length", "content"]
    manifest = archives.unpack_archives(listing_df, str(tmp_path / "landing"))
    rows = archives.landed_files(manifest).collect()
    assert [(r.member, r.n_bytes) for r in rows] == [("Claims.csv", len(CLAIMS_CSV.encode()))]
    assert rows[0].archive.endswith("incoming/2024/a.zip")


def test_rerun_lands_only_new_archives(spark, tmp_path):
    import shutil

    from deliveries import DATA_DIR

    from claimslake import jobs

    source = tmp_path / "delivery"
    source.mkdir()
    shutil.copytree(os.path.join(DATA_DIR, "sf0.1", "landing_archives.parquet"),
                    source / "landing_archives.parquet") if os.path.isdir(
        os.path.join(DATA_DIR, "sf0.1", "landing_archives.parquet")) else shutil.copy(
        os.path.join(DATA_DIR, "sf0.1", "landing_archives.parquet"), source / "landing_archives.parquet")
    first = sorted(tuple(r) for r in jobs.ingest_archives(spark, str(source), "rerun_landing").collect())
    store = jobs.store_for(spark, str(source), "rerun_landing")
    landed = [r.landed_path for r in store.table("landing_manifest").where("landed_path IS NOT NULL").collect()]
    stamps = {p: os.stat(p).st_mtime_ns for p in landed}
    second = sorted(tuple(r) for r in jobs.ingest_archives(spark, str(source), "rerun_landing").collect())
    assert first == second and first
    assert {p: os.stat(p).st_mtime_ns for p in landed} == stamps
