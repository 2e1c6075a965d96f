"""Market and audit reports against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from statistics import median

from listinglens.operators import reports
from listinglens.plans import common, report_jobs


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        price = re.sub(r"\s", "", r.price or "")
        info = r.property_info or {}
        if m := re.fullmatch(r"\$([0-9][0-9,]*)(/.*)?", price):
            rent, currency = float(m[1].replace(",", "")), "USD"
        elif m := re.fullmatch(r"([0-9][0-9.]*)VNĐ", price):
            rent, currency = float(m[1].replace(".", "")), "VND"
        else:
            continue
        m = re.fullmatch(r"([0-9]+)m2", re.sub(r"\s", "", info.get("Diện tích") or ""))
        area = int(m[1]) if m else 0
        for name in ("Quận", "Phòng ngủ"):
            groups[name, info.get(name), currency].append((rent, rent / area if area else None))
    return {key: (len(v), median(r for r, _ in v), median(per) if (per := [p for _, p in v if p is not None]) else None)
            for key, v in groups.items()}


def _report(df):
    return {(r.attribute, r.value, r.currency): (r.listings, r.median_rent, r.median_per_m2) for r in df.collect()}


def test_rents_of_odd_prices(spark):
    rows = [("$ 1,200/tháng", {"Quận": "Tây Hồ", "Diện tích": "100 m2"}), ("$800", {"Quận": "Tây Hồ"}),
            ("30.000.000\u00a0VNĐ", {"Quận": "Tây Hồ", "Diện tích": "0 m2"}), ("Liên hệ", {"Quận": "Tây Hồ"}),
            ("1200", None), (None, None), ("$5", None), ("$,5", None)]
    current = spark.createDataFrame(rows, "price string, property_info map<string,string>")
    out = _report(reports.rental_price_report(current))
    assert out["Quận", "Tây Hồ", "USD"] == (2, 1000.0, 12.0)
    assert out["Quận", "Tây Hồ", "VND"] == (1, 30_000_000.0, None)
    assert out["Quận", None, "USD"] == (1, 5.0, None)
    assert out == _expected(current.collect())


def test_audit_names_the_first_missing_stage(spark, sf001):
    rows = report_jobs.audit_listing_stages(spark, sf001).collect()
    ok = Counter(r.id for r in common.ok_messages(spark, sf001).select("id").collect())
    vectors = Counter(r.estate_id for r in common.index(spark, sf001).where("vector is not null").collect())
    assert len({r.id for r in rows}) == len(rows)
    assert {r.id: r.messages for r in rows if r.messages} == ok
    assert {r.id: r.searchable for r in rows if r.searchable} == vectors
    for r in rows:
        assert r.searchable <= r.messages and r.stored <= r.wanted <= 3
        stages = [("crawl", not r.crawled), ("feed", not r.messages), ("index", not r.searchable),
                  ("pictures", r.stored < r.wanted)]
        assert r.missing == next((name for name, lost in stages if lost), None)
    assert len({r.missing for r in rows}) > 1
