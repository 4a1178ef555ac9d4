"""Document parsers: report tables, manifests and filing-index pages.

All documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.functions import manifest_xml
from ledgerflow.sources.tables import LANDED_PAGES

REPORT = """
<html><body><span style="display: none;">v1</span>
<table>
<tr><th rowspan="2">INCOME STATEMENTS - USD ($)<br>$ in Millions</th><th colspan="2">12 Months Ended</th></tr>
<tr><th>Jun. 30, 2021</th><th>Jun. 30, 2020</th></tr>
<tr><td>Revenue</td><td>$ 1,200</td><td>$ 1,000</td></tr>
<tr><td>Other income (expense), net</td><td>(20)</td><td>(10)</td></tr>
<tr><td>Basic</td><td>$ 2.24</td><td>$ 1.80</td></tr>
<tr><td>Basic</td><td>100</td><td>100</td></tr>
<tr><td>Revenue</td><td>$ 1,200</td><td>$ 1,000</td></tr>
<tr><td>Segments</td><td>3</td><td>see note</td></tr>
</table>
<div style="display: none;"><table><tr><td>hidden</td></tr></table></div>
</body></html>
"""


MANIFEST = """<?xml version="1.0" encoding="utf-8"?>
<FilingSummary><MyReports>
<Report><HtmlFileName>R2.htm</HtmlFileName><ShortName>INCOME STATEMENTS</ShortName></Report>
<Report><XmlFileName>R3.xml</XmlFileName><ShortName>BALANCE SHEETS (Parenthetical)</ShortName></Report>
<Report><ShortName>Notes</ShortName></Report>
<Report><ShortName>All Reports</ShortName></Report>
</MyReports></FilingSummary>"""


def test_manifest_entries():
    status, entries = manifest_xml.report_entries(MANIFEST)
    assert status == "ok"
    assert entries == [("INCOME STATEMENTS", "R2.htm", None),
                       ("BALANCE SHEETS (Parenthetical)", None, "R3.xml"),
                       ("Notes", None, None), ("All Reports", None, None)]
    assert manifest_xml.report_entries(MANIFEST[:200])[0] == "malformed"


def _pages(spark, rows):
    fetched = dt.datetime(2023, 1, 3, 6, 0, 0)
    return spark.createDataFrame([(u, k, c, body, fetched) for u, k, c, body in rows],
                                 LANDED_PAGES)


def index_row(form, docs, acc_text, date, number_cell):
    return (f"<tr><td nowrap>{form}</td><td>{docs}</td><td class=\"small\">Annual report<br>"
            f"{acc_text}</td><td>{date}</td><td>{number_cell}</td></tr>")


DOCS = ('<a href="/Archives/edgar/data/1000001/000100000121000007/0001000001-21-000007-index.htm" '
        'id="documentsbutton">&nbsp;Documents</a>&nbsp;<a href="/cgi-bin/viewer?action=view&amp;'
        'cik=1000001" id="interactiveDataBtn">Interactive Data</a>')

INDEX = ("<html><body><span class=\"companyName\">ACME &amp; CO <acronym title=\"x\">CIK</acronym>"
         "#: 0001000001</span><table class=\"tableFile2\" summary=\"Results\">"
         "<tr><th>Filings</th><th>Format</th><th>Description</th><th>Filing Date</th>"
         "<th>File/Film Number</th></tr>"
         + index_row("10-K", DOCS, "Acc-no: 0001000001-21-000007&nbsp;(34 Act)", "2021-07-29",
                     '<a href="/cgi-bin/browse?filenum=001-12345">001-12345</a><br>21000042')
         + index_row("10-K/A", DOCS.replace("interactiveDataBtn", "other"),
                     "Acc-no: 0001000001-21-000008&nbsp;(33 Act)", "2021-08-01",
                     '<a href="/cgi-bin/browse?filenum=001-12345">001-12345</a><br>21000043')
         + index_row("8-K", "", "Acc-no: x", "2021-09-01", "001-12345<br>21000044")
         + index_row("10-K", DOCS, "Acc-no: 0001000001-21-000009 (34 Act)", "2021-10-01",
                     '<a href="/x">001-12345</a><br>21000045')
         + "</table></body></html>")


def test_manifest_may_declare_another_encoding():
    # made up for the test
    body = "<FilingSummary><Report><ShortName>Bilan consolid\u00e9</ShortName></Report></FilingSummary>"
    for encoding in ("us-ascii", "utf-16", "iso-8859-1"):
        status, entries = manifest_xml.report_entries(f'<?xml version="1.0" encoding="{encoding}"?>{body}')
        assert status == manifest_xml.OK and entries[0][0] == "Bilan consolid\u00e9"
