"""Compacted documents hold the kept elements of every accepted file, also by a plain XML parser."""

from __future__ import annotations

from xml.etree import ElementTree

import pytest

from frames import diff
from railspark.operators.compaction import KEPT
from railspark.plans import landing
from railspark.sources.xml_feed import read_feed_xml
from railspark.workspace import table_path

ATTRIBUTES = ["clt", "ct", "pt", "ts", "ar", "dp"]


def plain_rows(files):
    for path, content in files:
        try:
            root = ElementTree.fromstring(content or "")
        except ElementTree.ParseError:
            continue
        if root.tag != "timetable" or not path.endswith(("_timetable.xml", "_change.xml")):
            continue
        for s in root.findall("s"):
            head = (path, root.get("station", ""), s.get("id", ""))
            kept = [x for x in s if x.tag in KEPT]
            for x in kept:
                yield *head, x.tag, *(x.get(a, "") if a in KEPT[x.tag] else None for a in ATTRIBUTES)
            if not kept:
                yield *head, *[None] * 7


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("profile", ["analytic", "minimal"])
def test_documents_hold_the_kept_elements(spark, data_root, folder, profile):
    root = f"{data_root}/{folder}"
    rows = landing.compact_raw_documents(spark, root, profile).collect()
    files = spark.read.parquet(f"{root}/raw_files.parquet").select("file_path", "content").collect()
    assert rows and diff(rows, list(plain_rows(files))) == ""


def test_repeats_spaces_and_empty_documents(spark, tmp_path):
    # Made-up documents, one of them deliberately cut.
    folder = "250902_250909/2509020700"
    files = [
        (f"change/{folder}/a b_change.xml", """<timetable station=" Büro &amp; &lt;Co&gt;  "><s id="x"><conn/><conn ts="1"/>
<hd ar="2"/><ar><m id="1"/></ar><ar pt=" 3 " l="S1"/><tl c="S"/></s><s/><x><s id="deep"/></x></timetable>"""),
        (f"change/{folder}/cut_change.xml", '<timetable station="A"><s id="y"/>'),
        (f"plan/{folder}/none_timetable.xml", '<timetable station="A" eva="1"/>'),
        (f"plan/{folder}/one_timetable.xml", '<timetable station="A" eva="1"><s id="z"><dp pt="4" ppth="B|C"/></s></timetable>'),
    ]
    spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{tmp_path}/raw_files.parquet")
    rows = landing.compact_raw_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and diff(rows, list(plain_rows(files))) == ""
    corpus = f"{table_path(spark, 'compacted_documents')}/feed=plan"
    texts = spark.read.text(corpus, wholetext=True).collect()
    assert sum(t.value.count("<timetable ") for t in texts) == 2
    (stop,) = read_feed_xml(spark, corpus, "plan", glob="*.xml").collect()
    assert (stop.file_path, stop.s.dp[0].ppth) == (files[3][0], "B|C")
