"""Invoice archives reopen to exactly their manifest entries."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from rebatekit.sources.archives import export_invoice_archives, pack_parts


@pytest.mark.parametrize("scheme,part_bytes", [("", 20), ("file:", 60), ("file://", 1 << 20)])
def test_archives_round_trip(spark, scratch_dir, scheme, part_bytes):
    # Made-up invoices: reps with odd characters, an empty rep and a missing one.
    rows = [(f"INV-{i}", rep, f"<html>{i}</html>".encode() * (i + 1))
            for i, rep in enumerate(["Rep A", "Rep A", "", None, "Rep/B <x>", "Rep A", None])]
    invoices = spark.createDataFrame(rows, "invoice_number string, rep_name string, "
                                           "document binary").repartition(3)
    out_dir = os.path.join(scratch_dir, "archives")
    manifest = export_invoice_archives(invoices, scheme + out_dir, part_bytes).collect()
    assert sorted(m.invoice_number for m in manifest) == sorted(r[0] for r in rows)
    by_archive = {}
    for m in manifest:
        by_archive.setdefault(m.archive, {})[m.entry_name] = m.bytes
    assert len(by_archive) == 3
    assert sorted(os.listdir(out_dir)) == sorted(os.path.basename(p) for p in by_archive)
    expected = {r[0]: r[2] for r in rows}
    for path, entries in by_archive.items():
        with zipfile.ZipFile(path.removeprefix(scheme)) as z:
            assert z.testzip() is None
            assert sorted(z.namelist()) == sorted(entries)
            for name in z.namelist():
                data = z.read(name)
                assert len(data) == entries[name]
                assert data == expected[name.rsplit("/", 1)[1][:-4]]
    folders = {m.folder for m in manifest}
    assert folders == {"Rep A", "UnknownRep", "Rep/B <x>"}
    assert {m.entry_name for m in manifest if m.invoice_number == "INV-2"} == \
        {"UnknownRep/INV-2.pdf"}


def test_several_tasks_pack_one_archive(spark, scratch_dir):
    invoices = spark.createDataFrame([(f"INV-{i}", "Rep A", bytes(100)) for i in range(50)],
                                     "invoice_number string, rep_name string, document binary")
    dealt = invoices.withColumnRenamed("rep_name", "folder").withColumn(
        "part", F.pmod(F.xxhash64("invoice_number"), F.lit(5)))
    packed = pack_parts(dealt, os.path.join(scratch_dir, "parts")).collect()
    assert len(packed) == 50 and len({r.part for r in packed}) == 5
    assert len(os.listdir(os.path.join(scratch_dir, "parts"))) == 5
