"""The line parser against a plain-Python reading of the same rules, on the test tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.conftest import data_root
from tidemark.plans import loading
from tidemark.sources.tables import Tables

LABELS = {
    "Price": "price", "Assessment": "assessment", "Condo Fee": "condo_fee", "List Date": "list_date",
    "Sq. Footage": "sqft_mla", "Total Fin Sq. Footage": "sqft_tla", "Prov. Parcel Size": "parcel_size",
    "Bedrooms:": "bedrooms", "Bathrooms:": "bathrooms", "Building Age:": "building_age",
    "Sewer:": "sewer", "Water:": "water", "Lising Size:": "listing_size", "Listing Size:": "listing_size",
    "Heating:": "heating", "Land Features:": "land_features", "Status:": "status", "MLS® #": "mls_no",
    "PID": "pid", "Lot Size": "lot_size", "Listed By": "agent", "Garage Type:": "garage_type",
    "Fuel Type:": "fuel_type", "Type": "type", "Building Style": "building_style", "Style": "style",
    "Foundation:": "foundation", "Basement:": "basement", "Driveway/Pkg:": "driveway", "Utilities:": "utilities",
    "Features:": "features", "Roof:": "roof", "Flooring:": "flooring", "Garage:": "garage",
    "Waterfront:": "waterfront", "Rental Equipment:": "rental_equipment", "Exterior:": "exterior",
    "Elementary School:": "school_elem", "Jr High School:": "school_jrhigh", "High School:": "school_high",
    "Compliments of:": "compliments_of",
}
POSTAL = re.compile(r"[A-Za-z]\d[A-Za-z][ -]?\d[A-Za-z]\d")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def repair(v: str) -> str:
    v = v.replace('"', "")
    if "\t" in v:
        return v
    v = re.sub(r"([0-9]{2}\.[0-9]{6}),", "\\1\t", v)
    v = re.sub(r",(https)", "\t\\1", v)
    return re.sub(r",([A-Z,])", "\t\\1", v)


def leftmost_label(field: str):
    best = None
    for lab in LABELS:
        i = field.find(lab)
        if i >= 0 and (best is None or i < best[0] or (i == best[0] and len(lab) > len(best[1]))):
            best = (i, lab)
    return best[1] if best else None


def value_of(field: str, lab: str):
    v = field.replace(lab, "", 1).strip()
    return None if v in ("", "N/A", "None") else v


def parse(value: str):
    line = repair(value)
    if not re.search("[A-Za-z]", line):
        return None
    f = line.split("\t")
    if f[-1] == "":
        f = f[:-1]
    if not TS.match(f[0]) or len(f) < 2 or not f[1].strip():
        return None
    try:
        ts = dt.datetime.fromisoformat(f[0])
    except ValueError:
        return None
    title = f[1]
    m = POSTAL.search(title)
    if m:
        i = title.find(m.group(0))
        address = (re.sub(r",?\s*$", "", title[:i]) + title[i + len(m.group(0)):]).strip()
        code = re.sub("[ -]", "", m.group(0)).upper()
        postal = code[:3] + " " + code[3:6]
    else:
        address, postal = title.strip(), None
    um = re.match(r"^Unit ([0-9]+) (?=)", address) or re.match(r"^([0-9]+)-", address)
    unit = um.group(1) if um else None
    address = re.sub(r"^(Unit [0-9]+ |[0-9]+-)", "", address)
    last = {}
    for field in f[4:]:
        lab = leftmost_label(field)
        if lab:
            last[LABELS[lab]] = (lab, field)
    price = None
    if "price" in last:
        pm = re.search(r"\$\d*,?\d*,*\d+", last["price"][1])
        if pm:
            price = int(pm.group(0).replace("$", "").replace(",", ""))
            price = price * 100 if price < 10000 else price

    def text(col):
        return value_of(last[col][1], last[col][0]) if col in last else None

    list_date = None
    if "list_date" in last:
        dm = re.search(r"20\d{2}-\d{2}-\d{2}", last["list_date"][1])
        if dm:
            try:
                list_date = dt.date.fromisoformat(dm.group(0))
            except ValueError:
                list_date = None
    sq = None
    if "sqft_mla" in last:
        nm = re.search(r"\d*,?\d*,*\d+\.*\d*", last["sqft_mla"][1])
        sq = int(float(nm.group(0).replace(",", ""))) if nm else None
    garage = {"Yes": True, "No": False}.get(text("garage"))
    mls, pid = text("mls_no"), text("pid")
    return (
        ts, address, unit, postal, f[2].replace("&print=1", "") if len(f) > 2 else None, f[3] if len(f) > 3 else None,
        text("status"), price, int(mls) if mls and mls.isdigit() else None, int(pid) if pid and pid.isdigit() else None,
        list_date, (ts.date() - list_date).days if list_date else None, sq, text("type"), garage,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, folder):
    root = str(data_root() / folder)
    lines = Tables(spark, root).scrape_lines.collect()
    want = {}
    for r in lines:
        if not re.match(r"^listings_[0-9]+\.csv$", r.source_file.rsplit("/", 1)[-1]):
            continue
        p = parse(r.value)
        if p is not None:
            want[(r.source_file, r.line_no)] = p
    got = {}
    for r in loading.parse_observations(spark, root).collect():
        got[(r.source_file, r.line_no)] = (
            r.datetime, r.address, r.unit, r.postal, r.url, r.description, r.status, r.price, r.mls_no, r.pid,
            r.list_date, r.days_on_market, r.sqft_mla, r.type, r.garage,
        )
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_property_ids_follow_the_rules(spark, sf001):
    t = Tables(spark, sf001)
    keys = set()
    for r in t.scrape_lines.collect():
        if not re.match(r"^listings_[0-9]+\.csv$", r.source_file.rsplit("/", 1)[-1]):
            continue
        p = parse(r.value)
        if p is not None:
            keys.add((p[1], p[8]))
    stored: dict = {}
    max_id = 0
    for r in t.property_records.collect():
        if r.prop_id is None:
            continue
        max_id = max(max_id, r.prop_id)
        k = (r.address, r.mls_no)
        stored[k] = min(stored.get(k, r.prop_id), r.prop_id)
    new = sorted((k for k in keys if k not in stored), key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or 0))
    want = {k: (stored[k], False) for k in keys if k in stored}
    want.update({k: (max_id + i + 1, True) for i, k in enumerate(new)})
    got = {(r.address, r.mls_no): (r.prop_id, r.is_new) for r in loading.assign_property_ids(spark, sf001).collect()}
    assert got == want
