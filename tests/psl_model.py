"""A plain-Python model of public-suffix labelling, used as a brute-force check."""

from __future__ import annotations

import re
from urllib.parse import urlparse

IPV4 = re.compile(r"^((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$")


def parse_rules(lines: list[str]) -> dict[str, set[str]]:
    rules = {"normal": set(), "wildcard": set(), "exception": set()}
    section = None
    for raw in lines:
        t = raw.strip()
        if "===BEGIN ICANN DOMAINS===" in t:
            section = "icann"
        elif "===END ICANN DOMAINS===" in t:
            section = None
        elif "===BEGIN PRIVATE DOMAINS===" in t:
            section = "private"
        elif not t or t.startswith("//") or section != "icann":
            continue
        elif t.startswith("!"):
            rules["exception"].add(t[1:].lower())
        elif t.startswith("*."):
            rules["wildcard"].add(t[2:].lower())
        else:
            rules["normal"].add(t.lower())
    return rules


def host_of(url: str) -> str:
    m = re.match(r"^(?:[A-Za-z0-9+.\-]+:)?//([^/?#]*)", url)
    authority = m.group(1) if m else re.match(r"^([^/?#]*)", url).group(1)
    h = authority.rsplit("@", 1)[-1]
    h = re.sub(r":[0-9]*$", "", h).strip()
    return h[:-1] if h.endswith(".") else h


def label_of(host: str, rules) -> tuple[str, str | None]:
    """(label, registered_domain) of a host."""
    if IPV4.match(host):
        return host, host
    parts = host.split(".")
    low = [p.lower() for p in parts]
    n = len(parts)
    best = 0
    exc = None
    for k in range(1, n + 1):
        cand = ".".join(low[n - k:])
        if cand in rules["exception"]:
            exc = k - 1
        if cand in rules["normal"]:
            best = max(best, k)
        if cand in rules["wildcard"] and n >= k + 1:
            best = max(best, k + 1)
    s = exc if exc is not None else best
    if s >= n:
        return "", None
    label = parts[n - s - 1]
    if label == "":
        return "", None
    suffix = ".".join(low[n - s:]) if s else ""
    return label, (label.lower() + "." + suffix) if suffix else label.lower()


def path_of(url: str) -> str:
    return urlparse(url).path
