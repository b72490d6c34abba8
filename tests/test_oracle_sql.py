"""Each query that has DuckDB SQL beside it returns the same rows as that SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from linkloom.plans import catalog
from tests.conftest import normalize, rows_of

SQL_DIR = Path(catalog.__file__).parent / "sql"
TABLES = [
    "crawl_manifest", "wat_lines", "warc_records", "stored_links", "domain_metrics", "site_registry",
    "suffix_list_lines", "ad_list_file", "category_rules_file", "company_directory", "dns_answers", "ip_blocks",
]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    result = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in result), key=repr)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_query_matches_sql(spark, sf001, name):
    expected = duck_rows(sf001, (SQL_DIR / f"{name}.sql").read_text())
    got = rows_of(getattr(catalog, name)(spark, sf001))
    assert len(got) == len(expected)
    assert got == expected
