import html as htmllib
import re
from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlparse

import pandas as pd
import pytest

from civicmatch.plans import register as RG
from civicmatch.sources.tables import read_table
from civicmatch.streaming.progress import StopRequested, read_progress
from civicmatch.streaming.register_refresh import PROGRESS_SCHEMA, refresh_register
from helpers import _key, _norm, assert_same_rows, check_against_sql, rows_of_spark
from tables import normal_texts, read


class _Entries(HTMLParser):
    """Independent DOM walk: h3.title headings, their first link, and the
    text of the enclosing entry block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.entries = [], []
        self.cur = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self.stack.append((tag, a))
        if tag == "div" and "entry" in (a.get("class") or "").split():
            self.block = {"text": [], "heads": []}
            self.block_depth = len(self.stack)
        if tag == "h3" and "title" in (a.get("class") or "").split():
            self.cur = {"href": None, "text": [], "in_a": False, "block": getattr(self, "block", None)}
        if tag == "a" and self.cur is not None and self.cur["href"] is None and a.get("href") is not None:
            self.cur["href"] = a["href"]
            self.cur["in_a"] = True

    def handle_endtag(self, tag):
        if tag == "a" and self.cur is not None:
            self.cur["in_a"] = False
        if tag == "h3" and self.cur is not None:
            self.entries.append(self.cur)
            self.cur = None
        if self.stack:
            self.stack.pop()

    def handle_data(self, data):
        if self.cur is not None and self.cur["in_a"]:
            self.cur["text"].append(data)
        b = getattr(self, "block", None)
        if b is not None and any(t == "div" and "entry" in (a.get("class") or "").split() for t, a in self.stack):
            b["text"].append(data)


def python_page_records(d):
    pages = read(d, "listing_pages").sort_values(["fetched_at", "page_id"])
    latest = pages.groupby("url").tail(1)
    out = []
    for p in latest.itertuples():
        seite = parse_qs(urlparse(p.url).query).get("seite", [None])[0]
        page_no = int(seite) if seite and seite.isdigit() else None
        parser = _Entries()
        parser.feed(p.html)
        seen = set()
        for e in parser.entries:
            if not e["href"]:
                continue
            absolute = urljoin(p.url, e["href"])
            u = urlparse(absolute)
            did = parse_qs(u.query).get("id", [""])[0]
            if u.path != "/org/detail.cfm" or not did or did in seen:
                continue
            seen.add(did)
            text = " ".join(" ".join(e["block"]["text"]).split()) if e["block"] else ""
            reg = re.search(r"\b[a-zäöüß]+_[0-9]+\b", text, re.I)
            date = re.search(r"\b\d{2}\.\d{2}\.\d{4}\b", text)
            out.append((p.page_id, page_no, did, " ".join("".join(e["text"]).split()),
                        reg.group(0).lower() if reg else None, date.group(0) if date else None, absolute))
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_page_records_match_dom_walk(spark, data_dir):
    got = rows_of_spark(RG.register_page_records(spark, data_dir))
    assert_same_rows(got, python_page_records(data_dir), "register_page_records")


def test_last_page(spark, data_dir):
    pages = read(data_dir, "listing_pages")
    nums = []
    for h in pages["html"]:
        for href in re.findall(r'href="([^"]*)"', h):
            v = parse_qs(urlparse(htmllib.unescape(href)).query).get("seite", [None])[0]
            if v is not None and re.fullmatch(r"[+-]?\d+", v):
                nums.append(int(v))
    row = RG.register_last_page(spark, data_dir).first()
    assert row["last_page"] == max(nums)
    assert row["pages_seen"] == pages["url"].nunique()


def test_last_page_fails_without_pager(spark):
    # Made-up page without any pager link.
    pages = spark.createDataFrame([(1, "https://x.example/list?seite=1", "<html><a href='/'>x</a></html>")],
                                  "page_id bigint, url string, html string")
    from civicmatch.sources.listing_pages import last_page
    with pytest.raises(Exception):
        last_page(pages).collect()


def test_snapshot_sql(spark, data_dir):
    check_against_sql(spark, data_dir, RG.register_snapshot, RG.REGISTER_SNAPSHOT_SQL, "register_snapshot")


def _python_reference(d):
    r = read(d, "org_register").sort_values(["crawled_at", "source_page", "name"])
    snap = r.groupby("transparenz_detail_id").tail(1)
    ref = pd.DataFrame({"entity_id_official": normal_texts(snap["empfaengerid"]), "name_official": snap["name"],
                        "name_official_normalized": normal_texts(snap["name"]),
                        "transparenz_detail_id": snap["transparenz_detail_id"]}).dropna(subset=["entity_id_official"])
    return ref.sort_values("transparenz_detail_id").groupby("entity_id_official").head(1)


def test_reference_join_and_fill(spark, data_dir):
    ref = _python_reference(data_dir)
    assert_same_rows(rows_of_spark(RG.register_reference(spark, data_dir)),
                     sorted((tuple(_norm(v) for v in r) for r in ref.itertuples(index=False)), key=_key), "ref")
    g = read(data_dir, "grants")
    g["k"] = normal_texts(g["empfaengerid"])
    m = g.merge(ref, left_on="k", right_on="entity_id_official", how="left")
    want = [(r.id, None if pd.isna(r.name) else r.name, r.k, not pd.isna(r.entity_id_official),
             None if pd.isna(r.name_official) else r.name_official,
             None if pd.isna(r.name_official_normalized) else r.name_official_normalized) for r in m.itertuples()]
    assert_same_rows(rows_of_spark(RG.grants_register_join(spark, data_dir)),
                     sorted((tuple(_norm(v) for v in r) for r in want), key=_key), "grants_register_join")
    ids = ref.dropna(subset=["name_official_normalized"]).groupby("name_official_normalized")["entity_id_official"]
    uniq = ids.agg(lambda s: sorted(set(s))[0] if s.nunique() == 1 else None).dropna()
    assert_same_rows(rows_of_spark(RG.unique_official_names(spark, data_dir)),
                     sorted(((k, v) for k, v in uniq.items()), key=_key), "unique_official_names")
    g["name_norm"] = normal_texts(g["name"])
    fill = [(r.id, r.name_norm, uniq[r.name_norm], "exact_official_name_without_id", 0.95)
            for r in g.itertuples() if r.k is None and r.name_norm in uniq.index]
    assert_same_rows(rows_of_spark(RG.exact_official_name_fill(spark, data_dir)),
                     sorted((tuple(_norm(v) for v in r) for r in fill), key=_key), "exact_official_name_fill")


def test_crawl_resumes_to_same_rows(spark, data_dir, tmp_path):
    pages = read_table(spark, data_dir, "listing_pages")
    register = read_table(spark, data_dir, "org_register")
    state = str(tmp_path / "state")
    with pytest.raises(StopRequested):
        refresh_register(spark, pages, register, state_dir=state, chunk_pages=5, stop_after_chunks=2)
    resumed = rows_of_spark(refresh_register(spark, pages, register, state_dir=state, chunk_pages=5))
    fresh = rows_of_spark(refresh_register(spark, pages, register, state_dir=str(tmp_path / "other")))
    assert_same_rows(resumed, fresh, "resume")
    # Upsert by hand: newest page entry per id replaces the stored row.
    recs = RG.register_page_records(spark, data_dir).toPandas()
    pg = read(data_dir, "listing_pages")[["page_id", "fetched_at"]]
    recs = recs.merge(pg, on="page_id").sort_values(["source_page", "page_id"]).groupby("transparenz_detail_id").tail(1)
    snap = {r[0]: r for r in rows_of_spark(RG.register_snapshot(spark, data_dir))}
    for r in recs.itertuples():
        snap[r.transparenz_detail_id] = None
    assert len(fresh) == len(snap)


def test_crawl_reads_pages_of_any_number_and_files_written_anew(spark, tmp_path):
    # Made-up pages: one numbered 0, one without a number, one far on.
    entry = lambda i, name: f'<div class="entry"><h3 class="title"><a href="/org/detail.cfm?id={i}">{name}</a></h3></div>'
    register = spark.createDataFrame([], "transparenz_detail_id string, name string, empfaengerid string, "
                                     "letzte_datenaktualisierung string, detail_url string, source_page int, crawled_at timestamp")

    def crawl(name):
        rows = [(1, "https://x.example/list?seite=0", entry(1, name) + '<a href="?seite=900">last</a>'),
                (2, "https://x.example/list", entry(2, "b")), (3, "https://x.example/list?seite=900", entry(3, "c"))]
        pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "TIMESTAMP '2024-01-01' AS fetched_at")
        pages.toPandas().to_parquet(tmp_path / "pages.parquet", coerce_timestamps="us")
        scan = spark.read.parquet(str(tmp_path / "pages.parquet"))
        return {r.transparenz_detail_id: r.name for r in refresh_register(spark, scan, register).collect()}

    assert crawl("a") == {"1": "a", "2": "b", "3": "c"}
    assert crawl("another") == {"1": "another", "2": "b", "3": "c"}


def test_crawl_of_a_long_register_takes_few_chunks(spark, tmp_path):
    # Made-up pages: 90 numbers with one entry each.
    rows = [(i, f"https://x.example/list?seite={i}", f'<h3 class="title"><a href="/org/detail.cfm?id={i}">n{i}</a></h3><a href="?seite=90">last</a>')
            for i in range(1, 91)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "TIMESTAMP '2024-01-01' AS fetched_at")
    register = spark.createDataFrame([], "transparenz_detail_id string, name string, empfaengerid string, "
                                     "letzte_datenaktualisierung string, detail_url string, source_page int, crawled_at timestamp")
    state = str(tmp_path / "state")
    got = refresh_register(spark, pages, register, state_dir=state, chunk_pages=2).collect()
    assert {r.transparenz_detail_id: r.name for r in got} == {str(i): f"n{i}" for i in range(1, 91)}
    progress = read_progress(spark, state, PROGRESS_SCHEMA)
    assert len(progress) <= 21 and [r["current_page"] for r in progress if r["complete"]] == [90]


def test_changes_between_snapshot_and_pages(spark):
    # Made-up entries: (detail id, name, registration id, date, page).
    columns = "transparenz_detail_id string, name string, empfaengerid string, letzte_datenaktualisierung string, source_page int"
    before = spark.createDataFrame([("1", "A  e.V. ", "vr_1", "d", 1), ("2", "B", None, "d", 1), ("3", "C", "vr_3", "d", 1), ("4", "D", "vr_4", "d", 7),
                                    ("5", "E", "vr_5", "d", None), ("6", "F", "vr_6", None, 2)], columns)
    after = spark.createDataFrame([("1", "A e.V.", "VR_1", "d", 1, 1), ("2", "B", "vr_2", "d", 1, 1), ("6", "F", "vr_6", "d", 2, 2),
                                   ("6", "old", "vr_6", "d", 1, 3), ("8", "H", None, None, 2, 2)], columns + ", page_id long")
    grants = spark.createDataFrame([("vr_1",), (" VR_1",), ("vr_2",), ("vr_4",), (None,)], "empfaengerid string")
    got = {r.transparenz_detail_id: (r.change, r.grant_rows) for r in RG.changes_of(before, after, grants).collect()}
    assert got == {"1": ("same", 2), "2": ("changed", 1), "3": ("gone", 0), "4": ("unread", 1), "5": ("unread", 0),
                   "6": ("updated", 0), "8": ("new", 0)}
