"""linkloom: link analytics over web-crawl archives, written as Spark DataFrame jobs.

The library reads crawl listings, WAT metadata lines and WARC records, extracts the
links that leave a site, labels target domains (public-suffix label, country,
category, ad flag) and computes link metrics, top-k rankings and daily per-domain
degree counts. Every operator is a ``DataFrame -> DataFrame`` function or a
``Column`` expression; sinks and jobs compose them.
"""

__version__ = "0.1.0"
