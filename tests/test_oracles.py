"""Every job that has reference SQL beside it returns what its DuckDB
statement returns, over the given tables and over the odd-rows copy."""

import math
from collections import Counter

import duckdb
import pytest

from voxtally.plans import (
    messages,
    messages_sql,
    preparation,
    preparation_sql,
    reporting,
    reporting_sql,
    scoring,
    scoring_sql,
    text,
    text_sql,
)

TABLES = ["raw_posts", "post_messages", "scored_posts", "candidate_codes", "entity_aliases",
          "sentiment_lexicon", "sentiment_modifiers", "text_lines", "scored_sentences"]

PAIRS = [(jobs, sql) for jobs, sql in [(reporting, reporting_sql), (preparation, preparation_sql),
                                        (scoring, scoring_sql), (text, text_sql),
                                        (messages, messages_sql)]]
CASES = sorted(
    (name[:-4].lower(), getattr(sql, name), jobs)
    for jobs, sql in PAIRS for name in dir(sql)
    if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()))
# Statements kept beside another module's jobs.
CASES += [("compare_own_scorer_to_facts", scoring_sql.COMPARE_OWN_SCORER_TO_FACTS_SQL, reporting)]


def norm(v):
    if isinstance(v, float):
        # Exact halves of the last digit would round either way; the offset parts them.
        return "nan" if math.isnan(v) else round(v + 3e-9, 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name,sql,jobs", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, con, name, sql, jobs):
    got = Counter(tuple(norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect())
    want = Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
