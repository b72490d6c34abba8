"""The label dimension against a plain-Python model built from the same tables."""

from __future__ import annotations

import ipaddress
import json

from linkloom.operators import enrich
from linkloom.tables import Lookups, read_table
from tests import psl_model


def python_dimension(spark, root):
    rules = psl_model.parse_rules([r["line"] for r in read_table(spark, root, "suffix_list_lines").orderBy("line_no").collect()])
    ads = set(json.loads("\n".join(r["line"] for r in read_table(spark, root, "ad_list_file").orderBy("line_no").collect())))
    patterns = list(json.loads("\n".join(r["line"] for r in read_table(spark, root, "category_rules_file").orderBy("line_no").collect())).items())
    directory = {}
    for r in read_table(spark, root, "company_directory").collect():
        if r["category"]:
            directory[r["domain"]] = r["category"]
    dns = {r["domain"]: r["ip"] for r in read_table(spark, root, "dns_answers").collect()}
    blocks = [(r["ip_start"], r["ip_end"], r["country"]) for r in read_table(spark, root, "ip_blocks").collect()]

    def category(d):
        if d in directory:
            return directory[d]
        for p, c in patterns:
            if p in d:
                return c
        if d.endswith(".edu"):
            return "Education"
        if d.endswith(".gov"):
            return "Government"
        if d.endswith(".org"):
            return "Non-Profit"
        if "shop" in d or "store" in d:
            return "E-Commerce"
        if "blog" in d:
            return "Blog"
        if "news" in d:
            return "News"
        return None

    def country(d):
        ip = d if psl_model.IPV4.match(d) else dns.get(d)
        if ip is None:
            return None
        v = int(ipaddress.IPv4Address(ip))
        hits = sorted((e - s, s, c or "") for s, e, c in blocks if s <= v <= e)
        if not hits:
            return None
        best = [h for h in hits if h[0] == hits[0][0] and h[1] == hits[0][1]]
        return best[0][2] or None

    first = {}
    for r in read_table(spark, root, "stored_links").select("link_id", "target_domain", "target_url").collect():
        cur = first.get(r["target_domain"])
        if cur is None or r["link_id"] < cur[0]:
            first[r["target_domain"]] = (r["link_id"], r["target_url"])
    out = {}
    for label, (_, url) in first.items():
        reg = psl_model.label_of(psl_model.host_of(url), rules)[1]
        if reg is None:
            out[label] = (url, None, None, None, False)
        else:
            out[label] = (url, reg, country(reg), category(reg), reg in ads)
    return out


def test_dimension_matches_model(spark, sf001):
    expected = python_dimension(spark, sf001)
    got = {
        r["target_domain"]: (r["sample_url"], r["registered_domain"], r["country"], r["category"], r["is_ad_based"])
        for r in enrich.domain_dimension(read_table(spark, sf001, "stored_links"), Lookups.from_tables(spark, sf001)).collect()
    }
    assert got == expected
