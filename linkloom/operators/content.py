"""Categories of sites by what their pages say."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.labels import SuffixRules
from linkloom.sources import warc


def content_category(responses: DataFrame, patterns: DataFrame, suffix: SuffixRules) -> DataFrame:
    """``domain, pages, category, matches``: the category whose patterns a site's pages hold most often.

    ``responses`` are ``html_responses`` rows, ``patterns`` the rules of a category file
    (``priority, pattern, category``). Patterns match anywhere in a piece of text, inside
    words and overlapping too, whatever the case. On a tie the category named first wins;
    a site without matches has none. All patterns are found in one pass over a page by an
    automaton that each task builds from the rule file.
    """
    rules = patterns.where("pattern != ''").orderBy("priority").collect()  # a configuration file
    names = list(dict.fromkeys(r["category"] for r in rules))
    places = [(r["pattern"].lower(), names.index(r["category"])) for r in rules]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        found, automaton = {}, ahocorasick.Automaton()
        for pattern, place in places:
            found.setdefault(pattern, []).append(place)
        for pattern, own in found.items():
            automaton.add_word(pattern, own)
        if found:
            automaton.make_automaton()
        for pages in batches:
            counts = []
            for html in pages["html"]:
                text = "\0".join(warc.texts_of(html)).lower()
                counts.append(Counter(place for _, own in automaton.iter(text) for place in own) if found and text else {})
            yield pd.DataFrame({"domain": pages["domain"], "found": [list(c.items()) for c in counts]})

    labelled = suffix.add_url_labels(responses.select("target_uri", "html"), "target_uri", prefix="_u_").where("_u_label != ''")
    pages = labelled.select(F.col("_u_label").alias("domain"), "html").mapInPandas(count, "domain string, found array<struct<place: int, n: long>>")
    each = pages.select("domain", F.posexplode_outer("found").alias("at", "hit"))
    per_category = each.groupBy("domain", "hit.place").agg(F.sum("hit.n").alias("n"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("pages"))
    best = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("less"), "place"))).alias("best")
    category = F.get(F.array(*map(F.lit, names)).cast("array<string>"), F.col("best.place"))
    return per_category.groupBy("domain").agg(F.sum("pages").alias("pages"), best).select(
        "domain", "pages", category.alias("category"), F.coalesce(-F.col("best.less"), F.lit(0)).alias("matches")
    )
